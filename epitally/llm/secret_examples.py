"""Labelled findings to bootstrap secret detection for teams with no reviewed findings yet.

All values are synthetic. Each is derived from a row number and formatted as either a credential or
a harmless string that resembles one.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    format_string,
    from_json,
    initcap,
    inline,
    left,
    lit,
    lower,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    struct,
    translate,
    unhex,
    upper,
    when,
)

_PASSWORD_KEYS = (
    "password=",
    "password: ",
    'password = "',
    "DB_PASSWORD=",
    "pwd=",
    "passwd: '",
)
_TOKEN_KEYS = (
    'token = "',
    "api_key=",
    '"secret": "',
    "AUTH_TOKEN=",
    "client_secret: ",
    "apiKey='",
)
_URL_USERS = ("postgres://app:", "https://deploy:", "amqp://worker:")
_HEADERS = ("Authorization: Bearer ", "Authorization: Basic ", "Bearer ")
_PROSE_KEYS = (
    "one key: ",
    "a secret: ",
    "Key: ",
    "no token: ",
    "Donkey: ",
    "a password: ",
)
_FIELD_KEYS = ("key=", '"key": "', "key: '", "sort_key = ", 'key="', "token=", "auth=")
_HARMLESS_KEYS = (
    "commit ",
    "sha256: ",
    "md5 ",
    "checksum = ",
    "rev ",
    '"integrity": "',
    "id ",
)
_PROSE = (
    "",
    "",
    "and then ",
    "of the ",
    "which was ",
    "see ",
    "und die ",
    "de la ",
    "\n",
)
_ENDINGS = ("", "\n", '"\n', " and the", " to be", ", which", '" in a', " en el", ";")
_WORDS = (
    "user",
    "config",
    "service",
    "client",
    "default",
    "value",
    "manager",
    "request",
    "data",
)
_PLAIN_WORDS = (
    *(
        "although",
        "listening",
        "simplicity",
        "strength",
        "whatever",
        "Friendship",
        "through",
    ),
    *(
        "responsibility",
        "nobody",
        "Exercise",
        "quickly",
        "knowledge.",
        "rhythm",
        "however,",
    ),
    *(
        "International",
        "always",
        "Vertrauen",
        "natürlich",
        "wichtig",
        "después",
        "confianza",
    ),
    *(
        "beaucoup",
        "qualité",
        "travail.",
        "NOTHING",
        "well-being",
        "there's",
        "people",
        "improve",
    ),
)
_TOKEN_PREFIXES = ("ghp_", "sk_live_", "sk-", "npm_", "hf_", "AIza")
_NAMES = (
    "Winter",
    "dragon",
    "Sunshine",
    "hunter",
    "Tr0ub4dor",
    "maverick",
    "Qwerty",
    "m0nkey",
)
_PLACEHOLDERS = (
    *(
        "changeme",
        "your_api_key_here",
        "YOUR_PASSWORD",
        "xxxxxxxxxxxx",
        "********",
        "required",
    ),
    *(
        "${DB_PASSWORD}",
        "{{secret_value}}",
        "os.environ.get(",
        "example-token",
        "placeholder",
    ),
    *(
        "config.password",
        "self.token",
        "get_secret()",
        "[REDACTED]",
        "string",
        "undefined",
    ),
)
_PLAIN_PATHS = ("", "", "web", "crawl/7", "src/app/main.py", "lib/client.js")
_CONFIG_PATHS = (".env", "deploy/secrets.yaml", "config/production.json")
_SAMPLE_PATHS = (
    "docs/setup.md",
    "tests/test_login.py",
    "examples/demo.js",
    "package-lock.json",
)


def generate_seed_findings(spark: SparkSession, n_rows: int = 6000) -> DataFrame:
    """Generate findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""

    def randint(salt: int, low: int, high: int) -> Column:
        return expr(f"int({low} + pmod(xxhash64(id, {salt}), {high - low + 1}))")

    def pick(salt: int, options: Sequence[str]) -> Column:
        values = from_json(lit(json.dumps(options)), "array<string>")
        return values[randint(salt, 0, len(options) - 1)]

    digest = col("hexes")
    alnum = col("mixed")
    base64 = col("base64")
    words = [pick(salt, _WORDS) for salt in range(10, 14)]
    plain_word = pick(8, _PLAIN_WORDS)
    prefix = pick(9, _TOKEN_PREFIXES)
    suffixes = ("", "size", "Width", "label)", "0))")
    letters = lower(regexp_replace(alnum, "[0-9]", ""))
    password_assignment_ctx = (
        tuple(key for key in _PASSWORD_KEYS if key != "password: ") + _URL_USERS
    )
    password_ctx = _PASSWORD_KEYS + _URL_USERS
    credential_ctx = _PASSWORD_KEYS + _TOKEN_KEYS
    token_ctx = _PROSE + _TOKEN_KEYS[:3]
    id_ctx = _PROSE + _HARMLESS_KEYS
    uuid = regexp_replace(
        left(digest, lit(32)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
    pem_template = "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----"
    # Each template is (is_secret, value expression, possible preceding contexts).
    templates = [
        (True, left(digest, randint(1, 8, 64)), credential_ctx),
        (True, left(digest, randint(1, 12, 40)), credential_ctx),
        (True, left(alnum, randint(1, 8, 48)), credential_ctx + _URL_USERS),
        (True, left(base64, randint(1, 24, 64)), _TOKEN_KEYS + _HEADERS * 2),
        (
            True,
            left(translate(base64, "+/aeiAEI", "!#$%^*@?"), randint(1, 8, 24)),
            password_ctx,
        ),
        (True, left(letters, randint(1, 12, 32)), credential_ctx),
        (True, lower(pick(1, _NAMES)), password_assignment_ctx),
        (True, uuid, _TOKEN_KEYS),
        (
            True,
            concat(pick(1, _NAMES), randint(2, 1, 2030), pick(3, ("", "!", "#"))),
            password_ctx,
        ),
        (True, format_string("AKIA%.16s", upper(alnum)), token_ctx),
        (True, concat(prefix, left(alnum, randint(1, 35, 70))), token_ctx),
        (
            True,
            format_string("xoxb-%d-%.24s", randint(1, 10**8, 10**9), alnum),
            token_ctx,
        ),
        (
            True,
            format_string("eyJ%.17s.eyJ%s.%.43s", alnum, reverse(alnum), digest),
            token_ctx,
        ),
        (True, format_string(pem_template, repeat(base64, randint(1, 1, 20))), _PROSE),
        (False, pick(1, _PLACEHOLDERS), credential_ctx + _URL_USERS),
        (False, pick(2, _PLACEHOLDERS), credential_ctx),
        (False, format_string("%s.%s_%s", *words[:3]), credential_ctx),
        (False, plain_word, _PROSE_KEYS),
        (
            False,
            concat(plain_word, pick(1, ("", "_", "-", ".", "(")), pick(2, suffixes)),
            _FIELD_KEYS,
        ),
        (False, format_string("%s%s_%s_%s_%s", prefix, *words), token_ctx),
        (
            False,
            concat(prefix, repeat(pick(1, ("x", "X", "0")), randint(2, 20, 48))),
            token_ctx,
        ),
        (False, left(digest, pick(1, ("32", "40", "64")).cast("int")), id_ctx),
        (False, left(base64, randint(1, 24, 76)), _HARMLESS_KEYS),
        (False, uuid, id_ctx),
        (
            False,
            format_string("get%s%s%sV%d", *map(initcap, words[:3]), randint(1, 1, 9)),
            id_ctx,
        ),
        (
            False,
            format_string("%s/%s/v%d/%s_%s", *words[:2], randint(1, 1, 9), *words[2:]),
            id_ctx,
        ),
        (
            False,
            format_string("%d-%s-%s-%s", randint(1, 1990, 2030), *words[:3]),
            _PROSE,
        ),
        (
            False,
            format_string("IMG_%d_%d", randint(1, 10**7, 10**8), randint(2, 1, 10**9)),
            id_ctx,
        ),
    ]
    findings = [
        struct(
            value.alias("value"),
            pick(4, ctx).alias("lead"),
            lit(label).alias("is_secret"),
        )
        for label, value, ctx in templates
    ]
    # Secrets appear in all file types, but more often in config files than in sample files.
    paths = _PLAIN_PATHS * 2 + _CONFIG_PATHS + _SAMPLE_PATHS
    path = when(col("is_secret"), pick(5, paths + _CONFIG_PATHS * 2))
    return (
        spark.range(n_rows, numPartitions=1)
        .withColumn("hexes", sha2(col("id").cast("string"), 512))
        .withColumn("base64", left(F.base64(unhex(digest)), lit(76)))
        .withColumn("mixed", translate(base64, "+/", "7q"))
        .select(
            "id", inline(F.slice(array(*findings), randint(0, 1, len(templates)), 1))
        )
        .select(
            "value",
            concat(pick(6, _PROSE), "lead").alias("before"),
            pick(7, _ENDINGS).alias("after"),
            path.otherwise(pick(5, paths + _SAMPLE_PATHS * 2)).alias("path"),
            "is_secret",
        )
    )
