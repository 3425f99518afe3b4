"""Detect secrets in text with high-recall regexes and a random forest to filter false positives.

The classifier follows Saha et al., "Secrets in Source Code: Reducing False Positives Using Machine
Learning" (COMSNETS 2020). Each document is scanned by a single Spark expression, so no Python UDF
or shuffle is needed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    element_at,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    left,
    lit,
    log2,
    lower,
    reduce,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from epitally.llm.corpus import let, read_corpus, stored, sanitize_text
from epitally.llm.forest import Forest
from epitally.llm.secret_examples import generate_seed_findings

MASK = "[REDACTED]"

# Match a private key through its END line or, if it is truncated, through its last Base64 line.
_KEY_BODY = r"(?:[\s\S]{0,16384}?-----END [A-Z ]+-----|(?:\s++[A-Za-z0-9+/=]{20,}+)++)"
_TOKEN_PREFIX = (
    r"gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|hf_|npm_|pypi-"
)

# Publicly documented credential formats, keyed by finding kind.
_FORMATS = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----" + _KEY_BODY,
    "cloud_key": r"(?:(?:AKIA|ASIA)[0-9A-Z]{16}\b|AIza[\w-]{35,}+)",
    "service_token": rf"(?:{_TOKEN_PREFIX}|SG\.[\w-]{{22}}\.)[\w-]{{20,}}+",
    "web_token": r"eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*+",
}
_KEY_NAME = "pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth"
_URL_USER = r"://[^\s:/@]{1,64}+:"
_ASSIGNMENT = r"""[=:][=>]?[ \t]{0,8}+["']?"""

# Each alternative fails immediately on the most common characters, which keeps matching fast.
_CANDIDATE = "|".join(
    (
        _URL_USER + r"[^\s/@]{4,256}+(?=@)",
        rf"""(?=[=:])(?<=(?i:{_KEY_NAME})["']?[ \t]{{0,8}}){_ASSIGNMENT}[^\s"'`,;&<>]{{6,}}+""",
        r"(?<![\w+/-])(?=[\w+/.-]{10})(?:"
        + "|".join(_FORMATS.values())
        + r"|(?=[A-Za-z_+/-]*+\d)(?=[\d_+/-]*+[A-Za-z])[\w+/-]{20,}+={0,2}+(?!\w))",
    )
)

# Words that are common in identifiers and placeholders but unlikely in random values.
_DICTIONARY = """
    access account admin api app application auth base build cache change class client code config
    connection content context create data database default demo development dummy env environ error
    example false file format get handler here host http image index insert item key list load local
    login manager message model name new none null number object optional pass password path
    placeholder private process project property public read redacted replace request required
    response sample secret self server service session set settings string system test text the this
    token true type undefined update user value version your
""".split()
_DICTIONARY_WORD = "|".join(sorted(_DICTIONARY, key=len, reverse=True))

_CREDENTIAL_WORD = (
    f"(?i)(?:{_KEY_NAME}|bearer|authorization(?:: basic)?)(?![a-z])|{_URL_USER}"
)
_PASSWORD_SETTING = rf"""(?i)(?:(?:passw(?:or)?d|pwd)(?:=|\W*["'])|{_URL_USER})\z"""
_CREDENTIAL_NAME = (
    r"(?i)(?:api|access|auth|client|secret)[_ -]?(?:key|token|secret)\W*\z"
)
_HARMLESS_WORD = (
    r"(?i)\b(?:commit|sha\d*|md5|hash|checksum|digest|integrity|revision|uuid|id)\b"
)
_CONFIG_PATH = r"(?i)\.env|secret|credential|config|settings|deploy"
_SAMPLE_PATH = r"(?i)test|example|sample|demo|docs?/|\.md$|lock"

# Size of the context window on each side of a candidate, in characters.
_CONTEXT_CHARS = 32


def features(value: Column, before: Column, after: Column, path: Column) -> Column:
    """Build a candidate's feature vector from its value, surrounding text and file path."""

    def count(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    length = greatest(F.length(value), lit(1))
    before = right(before, lit(_CONTEXT_CHARS))
    after = left(after, lit(_CONTEXT_CHARS))
    feature_cols = {
        "length": length,
        "class transitions": count(value, r"\p{Ll}+|\p{Lu}+|\d+|[^\p{Ll}\p{Lu}\d]+")
        / length,
        "consonants before a vowel": count(value, "(?i)[b-df-hj-np-tv-z][aeiouy]")
        / length,
        "consonants before two more": count(value, "(?i)(?=[b-df-hj-np-tv-xz]{3})")
        / length,
        "rare letters": count(value, "(?i)[jkqvwxz]") / length,
        "repeated characters": count(value, r"(.)(?=\1)") / length,
        "digits": count(value, "[0-9]") / length,
        "punctuation": count(value, r"[^\pL\d]") / length,
        "dictionary coverage": 1
        - F.length(regexp_replace(lower(value), _DICTIONARY_WORD, "")) / length,
        "published format": value.rlike(f"^(?:{'|'.join(_FORMATS.values())})"),
        "configuration path": path.rlike(_CONFIG_PATH),
        "sample path": path.rlike(_SAMPLE_PATH),
        "follows a credential word": before.rlike(rf"(?:{_CREDENTIAL_WORD})\W*\z"),
        "follows the name of a credential": before.rlike(_CREDENTIAL_NAME),
        "is set as a password": before.rlike(_PASSWORD_SETTING),
        "follows a colon as in prose": before.rlike(r"(?<!\S)\pL+: \z"),
        "credential words before": count(before, _CREDENTIAL_WORD),
        "harmless words around": count(concat_ws(" ", before, after), _HARMLESS_WORD),
    }
    return array(*(feature.cast("double") for feature in feature_cols.values()))


def fit_forest(
    findings: DataFrame,
    max_findings: int = 200_000,
    num_trees: int = 40,
    max_depth: int = 10,
) -> Forest:
    """Train on labelled findings: ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Samples at most ``max_findings`` rows by hash. Rows with a null value or label are dropped,
    and other nulls are treated as empty strings. Raises ``ValueError`` if no rows remain.
    """
    input_cols = [sanitize_text(name) for name in ("value", "before", "after", "path")]
    train_df = findings.dropna(subset=["value", "is_secret"])
    train_df = train_df.orderBy(xxhash64(*input_cols, "is_secret")).limit(max_findings)
    label = col("is_secret").cast("boolean").alias("label")
    examples = stored(
        train_df.select(features(*input_cols).alias("features"), label), "findings"
    )
    if examples.isEmpty():
        raise ValueError("there is no labelled finding to learn from")
    return Forest.fit(examples, num_trees, max_depth, seed=0)


def _scan_text(text: Column, path: Column, forest: Forest, threshold: float) -> Column:
    """Scan the text and return a struct of its ``findings`` and the ``redacted`` text."""

    def process_matches(segments: Column) -> Column:
        # Segments alternate: gap 0, match 0, gap 1, etc. Each match is a prefix plus the value.
        matches = segments["matches"]
        gaps = segments["gaps"]
        ends = _prefix_sums(
            transform(matches, lambda m, i: F.length(gaps[i]) + F.length(m))
        )

        def build_candidate(end: Column, i: Column) -> Column:
            value = regexp_replace(matches[i], f"^(?:{_URL_USER}|{_ASSIGNMENT})", "")
            prefix = left(matches[i], F.length(matches[i]) - F.length(value))
            vec = features(value, concat(gaps[i], prefix), gaps[i + 1], path)
            return struct(
                end.alias("end"),
                prefix.alias("lead"),
                value.alias("value"),
                vec.alias("features"),
            )

        def classify(candidate: Column) -> Column:
            value = candidate["value"]
            kinds = [
                when(value.rlike(f"^{pattern}"), kind)
                for kind, pattern in _FORMATS.items()
            ]
            default_kind = when(candidate["lead"] == "", "random_string").otherwise(
                "credential"
            )
            return struct(
                (candidate["end"] - F.length(value)).alias("start"),
                F.length(value).alias("length"),
                coalesce(*kinds, default_kind).alias("kind"),
                forest.votes(candidate["features"]).alias("score"),
            )

        def with_redacted(findings: Column) -> Column:
            def redact_segment(finding: Column, i: Column) -> Column:
                prefix = left(matches[i], F.length(matches[i]) - finding["length"])
                masked = when(finding["score"] >= threshold, concat(prefix, lit(MASK)))
                return concat(gaps[i], masked.otherwise(matches[i]))

            redacted = concat_ws(
                "", transform(findings, redact_segment), element_at(gaps, -1)
            )
            return struct(findings.alias("findings"), redacted.alias("redacted"))

        return let(transform(transform(ends, build_candidate), classify), with_redacted)

    def with_gaps(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, _CANDIDATE)).otherwise(array(text))
        return struct(matches.alias("matches"), gaps.alias("gaps"))

    return let(
        let(regexp_extract_all(text, lit(_CANDIDATE), 0), with_gaps), process_matches
    )


def _prefix_sums(values: Column) -> Column:
    """Compute an array's inclusive prefix sums, doubling the stride each pass (Hillis-Steele)."""

    def compute_sums(numbers: Column) -> Column:
        def add_shifted(sums: Column, exponent: Column) -> Column:
            stride = F.pow(2, exponent).cast("int")
            return transform(
                sums, lambda n, i: n + coalesce(get(sums, i - stride), lit(0))
            )

        exponents = sequence(lit(0), floor(log2(size(numbers) + 1)))
        return reduce(exponents, numbers, add_shifted)

    return let(values, compute_sums)


def _path(col_name: str | None) -> Column:
    return sanitize_text(col_name) if col_name else lit("")


def scan(
    documents: DataFrame,
    forest: Forest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, candidate and secret counts, findings and ``redacted`` text.

    Each finding has a zero-based ``start`` and a ``length`` in characters, a ``kind`` and a
    ``score``, the fraction of trees that classify it as a secret. Findings that score at least
    ``threshold`` count as secrets. ``path`` names the source path column; null paths are treated
    as empty. Null or empty text is returned unchanged with no findings; all other text is scanned
    in full. Null IDs and duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    findings = col("scanned.findings")
    scanned = _scan_text(sanitize_text(), _path(path), forest, threshold).alias(
        "scanned"
    )
    return documents.select("doc_id", isnull("text").alias("no_text"), scanned).select(
        "doc_id",
        size(findings).alias("n_candidates"),
        size(F.filter(findings, lambda x: x["score"] >= threshold)).alias("n_secrets"),
        findings,
        when(~col("no_text"), col("scanned.redacted")).alias("redacted"),
    )


def redact(
    documents: DataFrame,
    forest: Forest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret in ``text`` with ``MASK``, preserving all other columns."""
    redacted = _scan_text(sanitize_text(), _path(path), forest, threshold)["redacted"]
    return documents.withColumn("text", when(isnotnull("text"), redacted))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate and secret counts, JSON findings and a redacted-text CRC32 per document."""
    forest = fit_forest(generate_seed_findings(spark))
    return scan(read_corpus(spark, data_dir), forest, path="source").select(
        "doc_id",
        "n_candidates",
        "n_secrets",
        to_json("findings").alias("findings"),
        crc32(col("redacted").cast("binary")).alias("redacted_crc32"),
    )
