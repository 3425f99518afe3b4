"""Daily job that registers the tables, records their row counts and writes the report."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from epitally.model import COUNTRY_METRICS, GLOBAL_METRICS, Result
from epitally.plans.reporting.report import render_report
from epitally.plans.reporting.tables import (
    count_rows,
    restore_tables,
    generate_database_name,
)
from epitally.sources import files
from epitally.sources.inputs import read_table
from epitally.sources.snapshots import SnapshotTable
from epitally.sources.text_tables import TextTables
from epitally.sources.workspace import new_run_folder

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 120

T = TypeVar("T")


@dataclass(frozen=True)
class DailyRun:
    """Outputs of a daily run. Without global metrics there is no report row or HTML page."""

    tables: Mapping[Result, DataFrame]
    counts: DataFrame
    report: DataFrame
    page_path: str | None


def run_daily(
    text_tables: TextTables,
    database: str,
    output_dir: str,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> DailyRun:
    """Run the register, validate and report stages in order, retrying each once on failure.

    The report is written but not sent. An empty table gets a count of 0 and does not fail the run.
    """
    spark = text_tables.spark

    def run_with_retry(stage: str, action: Callable[[], T]) -> T:
        try:
            return action()
        except Exception:
            log.exception(
                "Stage %s failed; trying once more in %s s", stage, retry_delay
            )
        time.sleep(retry_delay)
        return action()

    tables = run_with_retry("register", lambda: text_tables.register(database))
    counts = run_with_retry(
        "validate", lambda: _record_counts(spark, tables, output_dir)
    )
    report, page_path = run_with_retry(
        "report", lambda: _write_report(spark, tables, output_dir)
    )
    return DailyRun(tables, counts, report, page_path)


def _record_counts(
    spark: SparkSession, tables: Mapping[Result, DataFrame], output_dir: str
) -> DataFrame:
    counts_table = SnapshotTable(spark, f"{output_dir}/counts")
    counts_table.replace(
        count_rows(tables).withColumn("counted_at", current_timestamp())
    )
    return counts_table.read()


def _write_report(
    spark: SparkSession, tables: Mapping[Result, DataFrame], output_dir: str
) -> tuple[DataFrame, str | None]:
    report_table = SnapshotTable(spark, f"{output_dir}/report")
    report_table.replace(render_report(tables[GLOBAL_METRICS], tables[COUNTRY_METRICS]))
    report = report_table.read()
    row = report.first()
    if row is None:
        return report, None
    page = files.write_text(
        spark,
        f"{output_dir}/pages",
        f"report-{report_table.version:06d}.html",
        row.html,
    )
    return report, page.path


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the landed lines and return the report."""
    run_dir = new_run_folder(spark, "daily-report")
    tables = restore_tables(
        read_table(spark, data_dir, "landed_lines"), f"{run_dir}/tables"
    )
    return run_daily(tables, generate_database_name(), run_dir, retry_delay=0).report
