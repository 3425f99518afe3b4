"""Test that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from epitally.plans.trends import sketches
from epitally.sources.inputs import feed_records, read_table
from epitally.streaming.heavy_countries import approx_heavy_countries
from tests.building import parse_utc
from tests.comparing import connect_duckdb, expected_table, to_sorted_tuples

EPOCH = datetime(1970, 1, 1)


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_expected_rows(sql_name, data_dir, *columns):
    return to_sorted_tuples(expected_table(sql_name, data_dir).select(columns))


def group_by_continent_and_window(rows, data_dir, days):
    """Group ``(code, timestamp, ...)`` rows by continent and window, skipping null timestamps."""
    continent_by_code = dict(
        connect_duckdb(data_dir).sql("FROM continent_map").fetchall()
    )
    groups = defaultdict(list)
    for code, timestamp, *rest in rows:
        if timestamp is not None:
            start = timestamp - (timestamp - EPOCH) % timedelta(days=days)
            groups[continent_by_code.get(code, "Other"), start].append(
                (code, timestamp, *rest)
            )
    return groups


def get_non_null_records(data_dir):
    records = get_expected_rows(
        "feed_records", data_dir, "country_code", "extracted_timestamp"
    )
    return [record for record in records if None not in record]


def assert_estimates(actual, records):
    record_count, approx_countries, approx_reports = actual
    assert record_count == len(records)
    assert approx_countries == pytest.approx(
        len({code for code, _ in records}), rel=0.05, abs=2
    )
    assert approx_reports == pytest.approx(len(set(records)), rel=0.05, abs=2)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = group_by_continent_and_window(
        get_non_null_records(data_dir), data_dir, days=7
    )
    for (continent, _), records in list(groups.items()):
        groups[continent, None] += records
    for continent, start, *actual in to_sorted_tuples(
        sketches.approx_reporting_countries(spark, data_dir)
    ):
        assert_estimates(actual, groups.pop((continent, start)))
    assert not groups


def test_weekly_sketches_merge_over_date_range_and_ignore_duplicates(
    spark, medium_data
):
    start, end = "2024-04-04", "2024-07-04"
    records = feed_records(spark, medium_data)

    def estimate_counts(df):
        weekly = sketches.weekly_sketches(
            df, read_table(spark, medium_data, "continent_map")
        )
        in_range = weekly.filter(
            (weekly.window_start >= parse_utc(start))
            & (weekly.window_start < parse_utc(end))
        )
        return in_range.agg(*sketches.sketch_estimate_columns()).first()

    actual = estimate_counts(records)
    expected_records = [
        row for row in get_non_null_records(medium_data) if start <= str(row[1]) < end
    ]
    assert_estimates(actual, expected_records)
    assert estimate_counts(records.union(records).repartition(5))[1:] == actual[1:]


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    reports = get_expected_rows(
        "archived_reports", data_dir, "country_code", "report_time", "new_confirmed"
    )
    groups = group_by_continent_and_window(
        [row for row in reports if row[2] is not None], data_dir, 30
    )
    for continent, start, count, *actual in to_sorted_tuples(
        sketches.approx_case_quantiles(spark, data_dir)
    ):
        values = sorted(cases for *_, cases in groups.pop((continent, start)))
        assert count == len(values)
        assert actual == sorted(actual)
        for quantile, value in zip((0.5, 0.9, 0.99), actual, strict=True):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )
    assert not groups


def test_heavy_hitters_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    exact_counts = Counter()
    for code, cases in get_expected_rows(
        "feed_records", data_dir, "country_code", "country_new_confirmed"
    ):
        if code is not None:
            exact_counts[code] += max(cases or 0, 0)
    total = exact_counts.total()
    actual = dict(approx_heavy_countries(spark, data_dir).collect())
    assert {code for code in exact_counts if exact_counts[code] >= 0.01 * total} <= set(
        actual
    )
    for code, cases in actual.items():
        assert exact_counts[code] >= 0.005 * total
        assert abs(cases - exact_counts[code]) <= 0.0025 * total
