"""Test the daily run: table registration, record counts, the HTML report and stage retries."""

from pathlib import Path
from unittest import mock

import pytest

from epitally import model
from epitally.plans.reporting.daily import run_daily
from epitally.plans.reporting.tables import generate_database_name
from epitally.sources.text_tables import TextTables
from tests.building import make_df

LINES = [
    ("global_metrics", "1234567,\\N,-1000,9,9,9,2024-03-02 10:00:00"),
    ("global_metrics", "9999999,9,9,9,9,9,2024-03-01 10:00:00"),
    ("country_metrics", "AA,Alpha,1,2500,1,1.5,2.5,2024-03-02 10:00:00"),
    ("country_metrics", "BB,Beta,1,0,1,1.5,2.5,2024-03-02 10:00:00"),
    ("country_metrics", ""),
]


def add_lines(tables, lines, delivery):
    tables.add_lines(
        make_df(tables.spark, "folder string, line_text string", lines), delivery
    )


@pytest.fixture
def tables(spark, tmp_path):
    tables = TextTables(spark, f"{tmp_path}/tables")
    add_lines(tables, LINES, "first")
    return tables


def test_daily_run_records_counts_and_writes_html_report(tables, tmp_path):
    run = run_daily(tables, generate_database_name(), f"{tmp_path}/out")
    assert dict(run.counts.select("table_name", "record_count").collect()) == {
        "Global Metrics": 2,
        "Country Metrics": 3,
        "Continent Metrics": 0,
        "Weekly Metrics": 0,
        "Top Countries Metrics": 0,
    }
    assert Path(run.page_path).read_text() == (
        "<h2>Daily Update Report</h2><p><strong>Report Date:</strong> 2024-03-02 10:00:00</p>"
        "<h3>Global Daily Numbers:</h3><ul><li>New Cases: 1,234,567</li><li>New Deaths: None</li>"
        "<li>New Recoveries: -1,000</li></ul><h3>Top 3 Countries (New Cases):</h3>"
        "<ul><li>Alpha: +2,500 new cases</li></ul>"
    )


def test_html_report_is_skipped_without_global_metrics(spark, tmp_path):
    run = run_daily(
        TextTables(spark, f"{tmp_path}/tables"),
        generate_database_name(),
        f"{tmp_path}/out",
    )
    assert (run.counts.count(), run.report.count(), run.page_path) == (5, 0, None)


def test_reregistering_exposes_new_lines_without_modifying_files(spark, tables):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in Path(tables.root).rglob("*")}

    database = generate_database_name()
    tables.register(database)
    add_lines(tables, LINES[:1], "second")
    mtimes_before = get_file_mtimes()
    assert tables.register(database)[model.GLOBAL_METRICS].count() == 3
    assert get_file_mtimes() == mtimes_before
    assert (
        spark.catalog.getTable(f"{database}.global_metrics_lines").tableType
        == "EXTERNAL"
    )
    assert (
        spark.sql(f"SELECT max(death_rate) FROM {database}.country_metrics").first()[0]
        == 1.5
    )


def test_failed_stage_is_retried_once(tables, tmp_path):
    side_effects = [
        OSError("catalog is down"),
        tables.register(generate_database_name()),
    ]
    with mock.patch.object(TextTables, "register", side_effect=side_effects):
        assert run_daily(tables, "unused", f"{tmp_path}/out", retry_delay=0).page_path


def test_failed_retry_aborts_downstream_stages(tables, tmp_path):
    error = OSError("catalog is down")
    with (
        mock.patch.object(TextTables, "register", side_effect=error) as register,
        pytest.raises(OSError, match="catalog is down"),
    ):
        run_daily(tables, "unused", f"{tmp_path}/out", retry_delay=0)
    assert register.call_count == 2
    assert not (tmp_path / "out").exists()
