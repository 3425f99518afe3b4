"""Test that table maintenance jobs are idempotent, atomic and rewrite only affected partitions."""

import json
from unittest import mock

import pytest
from pyspark.sql import functions as F

from epitally import model
from epitally.formats import feed_lines
from epitally.plans.maintenance.backfill import run_backfill
from epitally.plans.maintenance.compaction import CompactCountryTable
from epitally.plans.maintenance.incremental import IncrementalWeeklyTable
from epitally.plans.maintenance.merges import CountryHistory, WeeklyResults
from epitally.plans.quality.feed import ValidatedFeed
from epitally.sources.inputs import feed_records, read_table
from tests.building import parse_utc, feed_line, make_df, message, report
from tests.comparing import assert_same_rows, expected_table, to_sorted_tuples

SQL_NAME_BY_RESULT = {
    model.GLOBAL_METRICS: "global_metrics",
    model.COUNTRY_METRICS: "country_metrics",
    model.CONTINENT_METRICS: "continent_weekly",
    model.WEEKLY_METRICS: "country_weekly",
    model.TOP_COUNTRIES_METRICS: "top_countries",
}


def test_backfill_overwrites_all_result_tables_with_full_schema(
    spark, tmp_path, tiny_data, awkward_data
):
    for data_dir in (tiny_data, awkward_data):
        inputs = [
            read_table(spark, data_dir, name)
            for name in ("feed_messages", "continent_map")
        ]
        tables = run_backfill(*inputs, str(tmp_path))
    for result, sql_name in SQL_NAME_BY_RESULT.items():
        assert_same_rows(tables[result], expected_table(sql_name, awkward_data))


def test_every_message_is_either_clean_or_quarantined(spark, tmp_path, awkward_data):
    messages = read_table(spark, awkward_data, "feed_messages")
    feed = ValidatedFeed(spark, str(tmp_path))
    feed.rebuild(messages)
    clean = feed.clean()
    rejected = feed.quarantine().select("message_id", "payload")
    accepted = feed_records(spark, awkward_data).join(rejected, "message_id", "anti")
    assert_same_rows(clean, accepted.select(*clean.columns))
    assert_same_rows(
        rejected, messages.join(clean, "message_id", "anti").select(*rejected.columns)
    )


def test_compaction_is_idempotent_and_accounts_for_every_line(
    spark, tmp_path, awkward_data
):
    lines = read_table(spark, awkward_data, "landed_lines")
    for _ in range(2):
        table = CompactCountryTable(spark, str(tmp_path))
        table.rebuild(lines)
    compacted = table.rows.read()
    assert_same_rows(compacted, expected_table("compact_country_table", awkward_data))
    assert set(table.rows.folders) == {
        str(row[1].date()) for row in to_sorted_tuples(compacted)
    }
    processed_count = (
        compacted.agg(F.sum("line_count")).first()[0] + table.set_aside.read().count()
    )
    assert processed_count == lines.filter("folder = 'country_metrics'").count()


def test_history_merge_is_idempotent_and_skips_unaffected_partitions(spark, tmp_path):
    archive = [
        report("AA", parse_utc(day), 1)
        for day in ("2024-01-31", "2024-02-01", "2024-02-02")
    ]
    messages = [
        message(feed_line("AA", day, 5)) for day in ("2024-02-02", "2024-03-01")
    ]
    history = CountryHistory(spark, str(tmp_path))
    history.rebuild(make_df(spark, "country_reports", archive))
    january_partition = history.table.folders["2024-01-01"]
    for _ in range(2):
        history.merge(feed_lines.parse(make_df(spark, "feed_messages", messages)))
        merged = (
            history.read()
            .orderBy("report_time")
            .select("new_confirmed", "origin")
            .collect()
        )
        assert merged == [(1, "archive"), (1, "archive"), (5, "both"), (5, "feed")]
    assert history.table.folders["2024-01-01"] == january_partition


def test_weekly_merge_is_idempotent_and_atomic(spark, tmp_path):
    week = "2024-01-04 00:00:00"

    def make_result_message(message_id, code, cases):
        row = {"Country_code": code, "Country_name": "L", "window_start": week}
        payload = json.dumps({**row, "Weekly_New_Cases": cases}).encode()
        return (message_id, "weekly_metrics", payload, parse_utc("2024-01-12"))

    def read_weekly_rows():
        df = WeeklyResults(spark, str(tmp_path)).read()
        return to_sorted_tuples(
            df.select("country_code", "weekly_new_cases", "outcome")
        )

    landed_lines = [
        (
            line_id,
            "weekly_metrics",
            "part",
            parse_utc("2024-01-11"),
            f"{code},L,2.5,1,0,{week},{week},0",
        )
        for line_id, code in enumerate(["AA", "BB"])
    ]
    weekly = WeeklyResults(spark, str(tmp_path))
    weekly.rebuild(make_df(spark, "landed_lines", landed_lines))
    messages = [
        make_result_message(2, "BB", 7),
        make_result_message(1, "BB", 6),
        make_result_message(3, "CC", 8),
    ]
    changes = make_df(spark, "result_messages", messages)
    with (
        mock.patch("epitally.sources.files.move", side_effect=OSError("disk full")),
        pytest.raises(OSError, match="disk full"),
    ):
        weekly.merge(changes)
    assert read_weekly_rows() == [("AA", 1, "kept"), ("BB", 1, "kept")]
    for _ in range(2):
        weekly.merge(changes)
        assert read_weekly_rows() == [
            ("AA", 1, "kept"),
            ("BB", 7, "replaced"),
            ("CC", 8, "inserted"),
        ]


def test_refresh_recomputes_only_affected_weeks_and_resumes_after_failure(
    spark, tmp_path
):
    messages = [
        message(feed_line("AA", "2024-01-04", 1), arrival="2024-01-04"),
        message(feed_line("AA", "2024-01-11", 2), arrival="2024-01-11"),
        message(feed_line("AA", "2024-01-11", 30), arrival="2024-02-20"),
        message(feed_line("AA", "2024-03-07", 4), arrival="2024-03-07"),
    ]

    def run_refresh(message_count):
        table = IncrementalWeeklyTable(spark, str(tmp_path))
        table.refresh(make_df(spark, "feed_messages", messages[:message_count]))
        return table.weekly

    unaffected_partition = run_refresh(2).folders["2024-01-04"]
    failing_table = IncrementalWeeklyTable(spark, str(tmp_path))
    with (
        mock.patch.object(
            failing_table.weekly, "replace_partitions", side_effect=OSError("disk full")
        ),
        pytest.raises(OSError, match="disk full"),
    ):
        failing_table.refresh(make_df(spark, "feed_messages", messages))

    weekly = run_refresh(4)
    assert weekly.version == failing_table.weekly.version + 2
    assert weekly.folders["2024-01-04"] == unaffected_partition
    assert [(row[3], row[5].month) for row in to_sorted_tuples(weekly.read())] == [
        (1, 1),
        (30, 2),
        (4, 3),
    ]
    assert run_refresh(4).version == weekly.version


def test_refresh_includes_late_messages_at_or_before_high_watermark(spark, tmp_path):
    def make_feed_message(code, arrival):
        return message(feed_line(code, "2024-01-04", 1), arrival)

    first_batch = [
        make_feed_message("AA", "2024-01-05"),
        make_feed_message("BB", "2024-01-20"),
    ]
    second_batch = [
        make_feed_message("CC", "2024-01-20"),
        make_feed_message("DD", "2024-01-06"),
        make_feed_message("AA", "2024-02-01"),
    ]
    incremental, full_load = (
        IncrementalWeeklyTable(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    for table, messages in [
        (incremental, first_batch),
        (incremental, first_batch + second_batch),
        (full_load, first_batch + second_batch),
    ]:
        table.refresh(make_df(spark, "feed_messages", messages))
    assert incremental.records.read().count() == 5
    assert_same_rows(incremental.weekly.read(), full_load.weekly.read())
