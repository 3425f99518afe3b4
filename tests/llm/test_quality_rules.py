"""Tests for quality signals against reference SQL and cutoff risk bounds against exact arithmetic."""

import math
import random

import pytest
from pyspark.sql.functions import avg, col, lit

from epitally.llm import quality_rules as rules
from epitally.llm.corpus import read_corpus
from tests.building import make_df
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm.building import (
    LABELS_SCHEMA,
    run_duckdb_sql,
    documents,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)

SIGNALS_SCHEMA = "doc_id bigint, stratum string, part bigint"
RULE = rules.Rule("share", "part", "whole", tuple(step / 20 for step in range(1, 20)))


def binomial_cdf(k, n, p):
    return sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))


def test_query_signals_match_reference_sql(spark, small_data):
    expected = run_duckdb_sql(rules.BASE_SIGNALS_SQL, small_data)
    assert_same_rows(
        rules.quality_verdicts(spark, small_data).select(expected.column_names),
        expected,
    )


def test_signals_match_reference_sql_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b\n", "#& ", "\n", " \n", "\r\n", "é\t"]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(100)]
    texts += ["a " * count for count in (7, 8, 9)] + [
        f"{make_random_text(1, 9)} {make_random_text(2, 42)} {make_random_text(1, 9)}"
    ]
    docs_df = documents(spark, [*make_edge_case_rows(), *enumerate(texts, 100)])
    expected = run_duckdb_sql(rules.BASE_SIGNALS_SQL, documents=docs_df)
    labels_df = make_df(spark, LABELS_SCHEMA, [(5, 1), (5, 0), (None, 1), (6, None)])
    verdicts_df = rules.evaluate_quality(with_conflicting_columns(docs_df), labels_df)
    assert_same_rows(verdicts_df.select(expected.column_names), expected)
    assert verdicts_df.filter("kept IS DISTINCT FROM (NOT base_failed)").isEmpty()


def test_binomial_tails_and_bounds_are_exact(spark):
    cases_df = make_df(
        spark, "k bigint, n bigint", [(0, 1), (0, 200), (3, 200), (40, 1000), (4, 5)]
    )
    k, n = col("k"), col("n")
    result_cols = rules.binomial_tail(
        k, n, lit(0.05)
    ), rules.clopper_pearson_upper_bound(k, n, 0.01)
    for events, trials, tail_prob, upper_bound in cases_df.select(
        k, n, *result_cols
    ).collect():
        assert tail_prob == pytest.approx(binomial_cdf(events, trials, 0.05), rel=1e-9)
        assert 0.00999 < binomial_cdf(events, trials, upper_bound) <= 0.01


def test_selects_strictest_cutoff_per_stratum_under_bonferroni_correction(spark):
    rng = random.Random(2)
    # Good ratios are uniform up to the stratum's limit. Bad ratios overlap them at much higher density.
    strata = {"narrow": (1000, 500), "wide": (1000, 900), "tiny": (25, 500)}
    rows = [
        (
            name,
            rng.randrange(limit) if is_good else limit + rng.randrange(-200, 100),
            is_good,
        )
        for name, (count, limit) in strata.items()
        for is_good in (0, 1) * count
    ]
    signals_df = make_df(
        spark, SIGNALS_SCHEMA, [(doc_id, *row[:2]) for doc_id, row in enumerate(rows)]
    )
    signals_df = signals_df.selectExpr(
        "*", "1000 AS whole", "0 AS text_hash", "false AS base_failed"
    )
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, row[2]) for doc_id, row in enumerate(rows)]
    )
    calibration_rows = rules.calibrate(
        signals_df, labels_df, [RULE], rules.RiskGuarantee(0.2, 0.9)
    ).collect()

    assert {row.stratum for row in calibration_rows} == {"narrow", "wide"}
    for row in calibration_rows:
        count, limit = strata[row.stratum]
        good_ratios = [
            numerator / 1000
            for name, numerator, is_good in rows
            if name == row.stratum and is_good
        ]
        valid_cutoffs = [
            cutoff
            for cutoff in RULE.cutoffs
            if binomial_cdf(sum(ratio > cutoff for ratio in good_ratios), count, 0.2)
            <= 0.1 / 3 / 20
        ]
        assert row.cutoffs == [min(valid_cutoffs)]
        assert 0 < 1 - 1000 * row.cutoffs[0] / limit <= row.risk_bound <= 0.2


def test_rejects_low_quality_and_keeps_high_quality_held_out_documents(
    spark, medium_data
):
    labels_df = read_corpus(spark, medium_data, "labels")
    docs_df = read_corpus(spark, medium_data).repartition(8)
    verdicts_df = rules.evaluate_quality(
        docs_df, labels_df.filter("doc_id % 4 > 0")
    ).filter("NOT base_failed")
    held_out_df = verdicts_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[0] < 0.05 and keep_rates[1] > 0.99


def test_empty_input_returns_no_verdicts(spark):
    assert not to_sorted_tuples(
        rules.evaluate_quality(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    )


def test_signals_plan_has_no_python_udf_or_shuffle_and_tokenizes_once(
    spark, tiny_data, capsys
):
    rules.compute_text_signals(read_corpus(spark, tiny_data)).explain("formatted")
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count(r"[^\x20\x09-\x0D]+, 0)") == 1
