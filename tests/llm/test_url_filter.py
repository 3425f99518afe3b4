"""Tests for URL filtering against reference SQL and individual cases. All URLs are fictitious."""

import pytest

from epitally.llm import url_filter
from tests.building import make_df
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm.building import PAGES_SCHEMA, run_duckdb_sql, with_conflicting_columns

# Each case is a URL followed by its expected host, path, matching rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("http://Example.COM/en/a?b#c", "example.com", "/en/a", "example.com/en/", "block"),
    (
        "x://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("x://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("x://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("x://example.com?to=x://net/es/", "example.com", "", None, "allow"),
    ("x://net:80/es/", "net:80", "/es/", None, "allow"),
    ("x://É.net/fr/\nx", "É.net", "/fr/\nx", "net/fr/", "block"),
    ("x://xxx.com/", "xxx.com", "/", "com/", "allow"),
    ("x://a.org/XXX1", "a.org", "/XXX1", None, "block"),
    ("x://a.org/?q=%76iagra", "a.org", "/", None, "block"),
    (
        "x://specialist.org/essex-alphabet",
        "specialist.org",
        "/essex-alphabet",
        None,
        "allow",
    ),
    ("x://casino.org/casino/casino", "casino.org", "/casino/casino", None, "allow"),
    ("x://casino-win.org/", "casino-win.org", "/", None, "block"),
    ("x://cheap.org/buy", "cheap.org", "/buy", None, "allow"),
    ("x://cheap.org/buy/free", "cheap.org", "/buy/free", None, "block"),
    ("x://a.org/#" + "long/" * 50_000 + "warez", "a.org", "/", None, "block"),
]


def test_applies_rule_precedence_word_boundaries_and_term_cooccurrence(spark):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(i or None, case[0], None) for i, case in enumerate(CASES)],
    )
    pages_df = with_conflicting_columns(pages_df.union(pages_df))
    actual = [
        row[1:5]
        for row in to_sorted_tuples(
            url_filter.classify_urls(pages_df, url_filter.SITE_RULES)
        )
    ]
    assert actual == [case[1:] for case in CASES for _ in range(2)]


def test_block_rule_overrides_equally_specific_allow_rule(spark):
    rules = [("allow", "A.org", "/"), ("block", "a.org", "/")]
    pages_df = make_df(spark, PAGES_SCHEMA, [(1, "x://a.org/", None)])
    assert url_filter.classify_urls(pages_df, rules).first().verdict == "block"
    assert url_filter.classify_urls(pages_df).first().verdict == "allow"
    assert not to_sorted_tuples(url_filter.classify_urls(pages_df.limit(0)))
    with pytest.raises(ValueError, match="allow or block"):
        url_filter.classify_urls(pages_df, [("deny", "a.org", "/")])


def test_query_matches_reference_sql(spark, medium_data):
    expected = run_duckdb_sql(url_filter.URL_VERDICTS_SQL, medium_data)
    verdicts_df = url_filter.url_verdicts(spark, medium_data)
    assert_same_rows(verdicts_df, expected)
    assert not verdicts_df.filter("rule IS NULL AND verdict = 'block'").isEmpty()
