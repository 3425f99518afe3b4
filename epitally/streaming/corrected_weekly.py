"""Weekly aggregates in which a correction replaces the original record, however late it arrives.

A running aggregate cannot retract a minimum or maximum, so the latest version of each record is
stored in a table, and each batch recomputes only the affected countries and weeks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_sum

from epitally.formats import feed_lines
from epitally.functions import measures, utc
from epitally.operators.versions import (
    REPORT_KEY,
    as_reports,
    filter_complete_keys,
    get_current_versions,
)
from epitally.sources.inputs import stream_table
from epitally.sources.snapshots import KeyedTable
from epitally.sources.topics import BatchId
from epitally.sources.workspace import cached, new_run_folder
from epitally.streaming.jobs import Job, Sink

_WEEK_KEY = ["country_code", "window_start"]
_FIGURES = ("new_confirmed", "new_deaths", "window_start")


class CorrectedWeeklyTable:
    """Maintains the ``weekly`` aggregate table and the current ``records`` it is derived from."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        week = utc.week_of("report_time")
        month = utc.month_of("window_start")
        self.records = KeyedTable(
            spark, f"{path}/records", REPORT_KEY, week, gather=True, order=REPORT_KEY
        )
        self.weekly = KeyedTable(spark, f"{path}/weekly", _WEEK_KEY, month)
        self._checkpoint = f"{path}/checkpoint"

    def job(self, messages: DataFrame) -> Job:
        """Build a job that upserts into both tables from a stream of feed messages."""
        reports = filter_complete_keys(as_reports(feed_lines.parse(messages))).select(
            *REPORT_KEY,
            "report_id",
            "new_confirmed",
            "new_deaths",
            utc.week_start("report_time").alias("window_start"),
        )
        self.records.create(reports.schema)
        self.weekly.create(_aggregate_weekly(reports).schema)
        return Job(reports, Sink(self._apply, self.records.has), self._checkpoint)

    def _apply(self, reports: DataFrame, batch_id: BatchId) -> None:
        # Commit the records table last so that a retry after a failure reads the same records.
        with cached(get_current_versions(reports, *_FIGURES)) as incoming:
            partitions = self.records.partitions_holding(incoming)
            with cached(
                self.records.read_sharing(partitions, incoming, _WEEK_KEY)
            ) as existing:
                updates = _drop_superseded(incoming, existing)
                recomputed = _aggregate_weekly(
                    get_current_versions(existing.unionByName(updates), *_FIGURES)
                )
                self.weekly.upsert(
                    recomputed.subtract(_aggregate_weekly(existing)), batch_id
                )
                self.records.upsert(updates, batch_id)


def _drop_superseded(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    existing_ids = existing.select(*REPORT_KEY, col("report_id").alias("known_id"))
    return (
        incoming.join(existing_ids, list(REPORT_KEY), "left")
        .filter("known_id IS NULL OR report_id > known_id")
        .drop("known_id")
    )


def _aggregate_weekly(reports: DataFrame) -> DataFrame:
    growth_rate = measures.growth_rate(F.min("new_confirmed"), F.max("new_confirmed"))
    return reports.groupBy(*_WEEK_KEY).agg(
        count("*").alias("record_count"),
        try_sum("new_confirmed").alias("weekly_new_cases"),
        try_sum("new_deaths").alias("weekly_new_deaths"),
        growth_rate.alias("weekly_growth_rate"),
    )


def stream_weekly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corrected weekly table from the feed and return it."""
    tables = CorrectedWeeklyTable(spark, new_run_folder(spark, "corrected-weekly"))
    tables.job(stream_table(spark, data_dir, "feed_messages")).run()
    return tables.weekly.read()
