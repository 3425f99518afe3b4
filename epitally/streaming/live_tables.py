"""Dashboard tables that are continuously updated from the feed.

Each class stores its ``table`` and its checkpoint under the given path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct, unix_seconds
from pyspark.sql.types import StructType

from epitally.formats import feed_lines
from epitally.functions import measures, utc
from epitally.model import MEASURES
from epitally.operators.tallies import MERGE_AGGREGATES
from epitally.operators.versions import filter_countries, get_latest_per_key
from epitally.sources.inputs import read_table, stream_table
from epitally.sources.snapshots import KeyedTable, SnapshotTable, get_batch_progress
from epitally.sources.topics import BatchId
from epitally.sources.workspace import cached, new_run_folder
from epitally.streaming.continent_tallies import ContinentAggregates
from epitally.streaming.jobs import Job, Sink, upsert_sink

_SLIDING_SCHEMA = (
    "continent string, window_start timestamp, window_end timestamp, "
    "record_count bigint, new_cases bigint, new_deaths bigint"
)


def _parse_timestamped_records(messages: DataFrame) -> DataFrame:
    return feed_lines.parse(messages).filter(col("extracted_timestamp").isNotNull())


class LatestRecords:
    """The latest record per country by event time. A late record never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, f"{path}/table", ["country_code"])
        self._checkpoint = f"{path}/checkpoint"

    def job(self, messages: DataFrame) -> Job:
        """Build a job that upserts the latest record for the countries in each feed batch."""
        records = filter_countries(_parse_timestamped_records(messages)).select(
            "country_code",
            "message_id",
            "country_name",
            "extracted_timestamp",
            *[f"country_total_{measure}" for measure in MEASURES],
        )
        death_rate = measures.outcome_rate(
            "country_total_deaths", "country_total_confirmed"
        )
        latest_records = get_latest_per_key(
            records, self.table.key, ["extracted_timestamp", "message_id"]
        )
        output_df = latest_records.withColumn("death_rate", death_rate)
        self.table.create(output_df.schema)
        return Job(output_df, upsert_sink(self.table), self._checkpoint, mode="update")


class SlidingSums:
    """Per-continent sums over sliding windows of ``days`` days, one starting every midnight.

    The stream first pre-aggregates records to one row per continent and calendar day. Only those
    daily sums are expanded into the overlapping windows.
    """

    def __init__(self, spark: SparkSession, path: str, days: int = 14) -> None:
        self.table = SnapshotTable(spark, f"{path}/table")
        self._path = path
        self._days = days

    def job(self, messages: DataFrame, continents: DataFrame) -> Job:
        """Build a job that overwrites the table after each batch of feed messages."""
        count_columns = ("country_new_confirmed", "country_new_deaths")
        records = _parse_timestamped_records(messages).select(
            "country_code", "extracted_timestamp", *count_columns, lit(1).alias("one")
        )
        daily_aggs = ContinentAggregates(
            continents, f"{self._path}/days", 1, [*count_columns, "one"]
        )
        self.table.create(StructType.fromDDL(_SLIDING_SCHEMA))

        def refresh_table(batch_df: DataFrame, batch_id: BatchId) -> None:
            self.table.replace(
                self._slide(daily_aggs.add(batch_df, batch_id)),
                get_batch_progress(batch_id),
            )

        return Job(
            records, Sink(refresh_table, self.table.has), f"{self._path}/checkpoint"
        )

    def _slide(self, daily_df: DataFrame) -> DataFrame:
        sums = map(
            MERGE_AGGREGATES.total,
            ("one", "country_new_confirmed", "country_new_deaths"),
        )
        window = F.window("extracted_timestamp", f"{self._days} days", "1 day")
        return (
            daily_df.groupBy("continent", window)
            .agg(struct(*sums).alias("sums"))
            .select("continent", "window.*", "sums.*")
            .toDF(*StructType.fromDDL(_SLIDING_SCHEMA).names)
        )


class StaleCountries:
    """Registry countries with no record, or none within ``limit_days`` of the feed's latest one."""

    def __init__(self, spark: SparkSession, path: str, limit_days: int = 7) -> None:
        self.table = SnapshotTable(spark, f"{path}/table")
        self._checkpoint = f"{path}/checkpoint"
        self._limit_days = limit_days

    def job(self, messages: DataFrame, registry: DataFrame) -> Job:
        """Build a job that refreshes the table after each batch, with one state row per country code."""
        last_reports = (
            _parse_timestamped_records(messages)
            .groupBy("country_code")
            .agg(F.max("extracted_timestamp").alias("last_report"))
        )

        def refresh_table(state_df: DataFrame, batch_id: BatchId) -> None:
            with cached(state_df):
                self.table.replace(
                    self._silent(state_df, registry), get_batch_progress(batch_id)
                )

        if not self.table.version:
            null_columns = (
                "timestamp(NULL) AS last_report",
                "int(NULL) AS silent_days",
            )
            self.table.replace(registry.selectExpr("*", *null_columns))
        return Job(
            last_reports,
            Sink(refresh_table, self.table.has),
            self._checkpoint,
            mode="complete",
        )

    def _silent(self, last_reports: DataFrame, registry: DataFrame) -> DataFrame:
        max_event_time = last_reports.agg(F.max("last_report")).scalar()
        lag_days = (
            unix_seconds(max_event_time) - unix_seconds("last_report")
        ) / utc.SECONDS_PER_DAY
        return (
            registry.join(last_reports, "country_code", "left")
            .withColumn("silent_days", lag_days)
            .filter(
                col("last_report").isNull() | (col("silent_days") > self._limit_days)
            )
            .withColumn("silent_days", floor("silent_days").cast("int"))
        )


def stream_latest_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the latest record for each country."""
    latest_records = LatestRecords(spark, new_run_folder(spark, "latest-records"))
    latest_records.job(stream_table(spark, data_dir, "feed_messages")).run()
    return latest_records.table.read()


def stream_sliding_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return per-continent sums over 14-day windows with a one-day slide."""
    sliding_sums = SlidingSums(spark, new_run_folder(spark, "sliding-sums"))
    messages = stream_table(spark, data_dir, "feed_messages")
    sliding_sums.job(messages, read_table(spark, data_dir, "continent_map")).run()
    return sliding_sums.table.read()


def stream_silent_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the countries that stopped reporting or never reported."""
    stale_countries = StaleCountries(spark, new_run_folder(spark, "silent-countries"))
    messages = stream_table(spark, data_dir, "feed_messages")
    stale_countries.job(messages, read_table(spark, data_dir, "country_registry")).run()
    return stale_countries.table.read()
