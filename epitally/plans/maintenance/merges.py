"""Upsert changes into stored tables, rewriting only the affected monthly partitions.

A merge unions the changes with the existing rows of those partitions, then deduplicates in a single
aggregation that keeps the highest-precedence version of each key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, when

from epitally.formats import result_messages, stored_lines
from epitally.functions import utc
from epitally.model import COUNTS, WEEKLY_METRICS
from epitally.operators.versions import (
    REPORT_KEY,
    as_reports,
    filter_complete_keys,
    get_latest_per_key,
)
from epitally.sources.inputs import feed_records, read_table
from epitally.sources.snapshots import SnapshotTable
from epitally.sources.workspace import cached, new_run_folder, staged


def _union_with_affected_partitions(
    changes: DataFrame, table: SnapshotTable
) -> DataFrame:
    """Union the changes with the table's existing rows in the affected partitions."""
    return table.read(table.partitions_holding(changes)).unionByName(changes)


class WeeklyResults:
    """A table of the current weekly result per country code, country name and week.

    Each row stores its provenance, so replaying the same or older messages is a no-op.
    """

    # Messages take precedence over landed lines; within each source, the latest version is kept.
    _RANK = ("is_sent", "written_at", "written_id")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(spark, path, utc.month_of("window_start"))

    def rebuild(self, landed_lines: DataFrame) -> None:
        """Overwrite the table with the last landed line for each key."""
        lines = stored_lines.parse_folder(landed_lines, WEEKLY_METRICS)
        self.table.replace(
            self._winners(self._versions(lines, False, "landed_at", "line_id"))
        )

    def merge(self, messages: DataFrame) -> None:
        """Upsert the latest message for each key, replacing the entire row."""
        parsed_messages = result_messages.parse(messages, WEEKLY_METRICS)
        with cached(
            self._versions(parsed_messages, True, "broker_time", "message_id")
        ) as changes:
            self.table.replace_partitions(
                self._winners(_union_with_affected_partitions(changes, self.table))
            )

    def read(self) -> DataFrame:
        """Return each row with its merge ``outcome`` relative to the landed table."""
        outcome = (
            when(~col("is_sent"), "kept")
            .when(col("was_landed"), "replaced")
            .otherwise("inserted")
        )
        return self.table.read().select(
            *WEEKLY_METRICS.columns, outcome.alias("outcome")
        )

    def _versions(
        self, df: DataFrame, is_sent: bool, time_col: str, id_col: str
    ) -> DataFrame:
        return (
            df.dropna(subset=list(WEEKLY_METRICS.key))
            .select(
                *WEEKLY_METRICS.columns,
                lit(is_sent),
                time_col,
                id_col,
                lit(not is_sent)
            )
            .toDF(*WEEKLY_METRICS.columns, *self._RANK, "was_landed")
        )

    def _winners(self, versions: DataFrame) -> DataFrame:
        return get_latest_per_key(
            versions, WEEKLY_METRICS.key, self._RANK, was_landed=bool_or("was_landed")
        )


class CountryHistory:
    """A table of current report versions from the archive and the feed, partitioned by month."""

    _FIGURES = ("country_name", *COUNTS)

    # Feed records take precedence over the archive; within each source, the highest ID is kept.
    _RANK = ("in_feed", "report_id")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(spark, path, utc.month_of("report_time"))

    def rebuild(self, reports: DataFrame) -> None:
        """Overwrite the table with the current version of each archived report."""
        self.table.replace(self._winners(self._versions(reports, in_feed=False)))

    def merge(self, records: DataFrame) -> None:
        """Upsert feed records, replacing archived rows and rows with lower message IDs."""
        with staged(
            self._winners(self._versions(as_reports(records), in_feed=True))
        ) as changes:
            self.table.replace_partitions(
                self._winners(_union_with_affected_partitions(changes, self.table))
            )

    def read(self) -> DataFrame:
        """Return one row per country and report time; ``origin`` shows which sources have the key."""
        origin = (
            when(~col("in_feed"), "archive")
            .when(col("in_archive"), "both")
            .otherwise("feed")
        )
        return self.table.read().select(
            *REPORT_KEY, *self._FIGURES, origin.alias("origin")
        )

    def _versions(self, reports: DataFrame, in_feed: bool) -> DataFrame:
        versions = filter_complete_keys(reports).select(
            *REPORT_KEY, "report_id", *self._FIGURES
        )
        return versions.withColumns(
            {"in_feed": lit(in_feed), "in_archive": lit(not in_feed)}
        )

    def _winners(self, versions: DataFrame) -> DataFrame:
        return get_latest_per_key(
            versions, REPORT_KEY, self._RANK, in_archive=bool_or("in_archive")
        )


def upsert_weekly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly table from landed lines, upsert the weekly messages, and return it."""
    weekly = WeeklyResults(spark, new_run_folder(spark, "weekly-results"))
    weekly.rebuild(read_table(spark, data_dir, "landed_lines"))
    messages = read_table(spark, data_dir, "result_messages")
    weekly.merge(messages.filter(col("topic") == WEEKLY_METRICS.name))
    return weekly.read()


def merge_feed_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into a table, upsert the feed, and return each country's full history."""
    history = CountryHistory(spark, new_run_folder(spark, "country-history"))
    history.rebuild(read_table(spark, data_dir, "country_reports"))
    history.merge(feed_records(spark, data_dir))
    return history.read()
