"""Classify URLs with host and path rules, falling back to keyword matching if no rule applies.

An Aho-Corasick automaton matches all terms of a weighted vocabulary in a single pass over each URL,
regardless of vocabulary size. Rows are classified independently, so frequent hosts cause no skew.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from epitally.llm.corpus import read_corpus, sanitize_text

# Both are capped because they are serialized with every task, and rules are scanned linearly.
MAX_TERMS, MAX_RULES = 1_000_000, 10_000

_HITS_TYPE = pa.struct(
    {
        "strict_hits": pa.int32(),
        "soft_hits": pa.int32(),
        "soft_weight": pa.float64(),
        "terms": pa.string(),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """Blocklist terms and thresholds for URL filtering.

    A single strict term blocks a URL. Soft terms block it if at least ``min_soft_terms`` distinct
    terms match and their total weight is at least ``min_soft_weight``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 1.5


# A small vocabulary for adult content, gambling, online pharmacies, spam and tracking.
VOCABULARY = Vocabulary(
    strict=(
        "porn",
        "porno",
        "xxx",
        "hentai",
        "adult-x",
        "viagra",
        "cialis",
        "warez",
        "keygen",
    ),
    soft={
        **dict.fromkeys(("adult", "sex", "nude", "escort", "webcam"), 1.0),
        **dict.fromkeys(
            ("casino", "poker", "bet", "bets", "betting", "slots", "jackpot"), 1.0
        ),
        **dict.fromkeys(
            ("pills", "pharmacy", "payday", "replica", "crack", "torrent"), 1.0
        ),
        **dict.fromkeys(("spam", "ads", "adserver", "popunder", "backlinks"), 1.0),
        **dict.fromkeys(("free", "cheap", "buy", "win", "bonus", "hot", "loans"), 0.5),
        **dict.fromkeys(("track", "tracker", "click", "farm"), 0.5),
    },
)

# Each rule is (verdict, host, path prefix).
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def match_terms(url: Column, vocabulary: Vocabulary) -> Column:
    """Return a URL's distinct strict and soft term counts, total soft weight and matched terms.

    The URL is percent-decoded and matched case-insensitively. A term matches only if it has no
    adjacent letter, so ``sex`` matches in ``sex-shop`` and ``sex24`` but not in ``essex``.
    """
    strict_terms = {term.lower() for term in vocabulary.strict if term}
    soft_weights = {
        term.lower(): weight for term, weight in vocabulary.soft.items() if term
    }
    if not 0 < len(strict_terms) + len(soft_weights) <= MAX_TERMS:
        raise ValueError(f"the vocabulary must have between 1 and {MAX_TERMS} terms")

    def match_url(
        automaton: ahocorasick.Automaton, raw_url: str
    ) -> tuple[int, int, float, str]:
        text = f" {unquote(raw_url).lower()} "
        matches = {
            term
            for end_index, term in automaton.iter(text)
            if not (
                text[end_index - len(term)].isalpha() or text[end_index + 1].isalpha()
            )
        }
        weights = [soft_weights[term] for term in sorted(matches - strict_terms)]
        return (
            len(matches) - len(weights),
            len(weights),
            sum(weights),
            ",".join(sorted(matches)),
        )

    @arrow_udf(from_arrow_type(_HITS_TYPE))
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in (*strict_terms, *soft_weights):
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            yield pa.array(
                [match_url(automaton, raw_url) for raw_url in urls.to_pylist()],
                _HITS_TYPE,
            )

    return find_terms(url)


def _find_longest_matching_rule(
    host: Column, path: Column, rules: Sequence[tuple[str, str, str]]
) -> Column:
    if len(rules) > MAX_RULES or any(
        rule[0] not in ("allow", "block") for rule in rules
    ):
        raise ValueError(f"there may be {MAX_RULES} rules, which either allow or block")
    ranked_rules = sorted(
        (
            (verdict, rule_host.lower(), path_prefix)
            for verdict, rule_host, path_prefix in rules
        ),
        key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0] == "block"),
        reverse=True,
    )

    def matches_rule(rule: Column) -> Column:
        host_matches = (host == rule[1]) | host.endswith(concat(lit("."), rule[1]))
        return host_matches & path.startswith(rule[2])

    return get(
        F.filter(
            from_json(lit(json.dumps(ranked_rules)), "array<array<string>>"),
            matches_rule,
        ),
        0,
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]] = (),
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Return the host, path, matching rule, verdict and term hits for each ``page_id`` and ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path runs from there to the next ``?`` or ``#``. Both are empty if the URL is
    null or has no ``://``.

    A rule matches its host and all subdomains when the path starts with its path prefix. The
    longest rule wins, with ties broken by the longer host and then in favour of ``block``. If no
    rule matches, the vocabulary is applied to the full, untruncated URL, and null URLs are allowed.

    Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    url, url_pattern = sanitize_text("url"), "://([^/?#]*)([^?#]*)"
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parsed_df = pages.select(
        "page_id",
        translate(
            regexp_extract(url, url_pattern, 1), uppercase, uppercase.lower()
        ).alias("host"),
        regexp_extract(url, url_pattern, 2).alias("path"),
        match_terms(url, vocabulary).alias("hits"),
    )
    rule, hits = col("rule"), col("hits")
    blocked_by_terms = (hits["strict_hits"] > 0) | (
        (hits["soft_hits"] >= vocabulary.min_soft_terms)
        & (hits["soft_weight"] >= vocabulary.min_soft_weight)
    )
    return parsed_df.withColumn(
        "rule", _find_longest_matching_rule(col("host"), col("path"), rules)
    ).select(
        "page_id",
        "host",
        "path",
        concat(rule[1], rule[2]).alias("rule"),
        coalesce(rule[0], when(blocked_by_terms, "block").otherwise("allow")).alias(
            "verdict"
        ),
        "hits.*",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the allow or block verdict for each page's URL, with the matching rule and terms."""
    return classify_urls(read_corpus(spark, data_dir, "pages"), SITE_RULES)


URL_VERDICTS_SQL = rf"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, SITE_RULES))}),
vocabulary(term, weight) AS (
    VALUES {", ".join(map(str, VOCABULARY.soft.items()))}
    UNION ALL SELECT unnest({list(VOCABULARY.strict)}), NULL
), parsed AS (
    SELECT page_id,
        translate(regexp_extract(whole, '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(whole, '://[^/?#]*([^?#]*)', 1) AS path,
        lower(url_decode(whole)) AS plain
    FROM (SELECT page_id, coalesce(url, '') AS whole FROM pages)
), ruled AS (
    SELECT *, (
        SELECT arg_max(r, length(r.host || r.path)) FROM rules r
        WHERE ends_with('.' || parsed.host, '.' || r.host) AND starts_with(parsed.path, r.path)
    ) AS best, (
        SELECT struct_pack(
            strict_hits := (count(*) - count(weight))::INT,
            soft_hits := count(weight)::INT,
            soft_weight := coalesce(sum(weight), 0)::DOUBLE,
            terms := coalesce(string_agg(term, ',' ORDER BY term), ''))
        FROM vocabulary
        WHERE CASE WHEN contains(plain, term)
            THEN regexp_matches(plain, '(^|\PL)' || term || '(\PL|$)') END
    ) AS hits
    FROM parsed
)
SELECT page_id, host, path, best.host || best.path AS rule,
    coalesce(best.verdict, if(
        hits.strict_hits > 0 OR hits.soft_hits >= {VOCABULARY.min_soft_terms}
            AND hits.soft_weight >= {VOCABULARY.min_soft_weight},
        'block', 'allow')) AS verdict,
    unnest(hits)
FROM ruled
"""
