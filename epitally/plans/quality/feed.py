"""Detect data quality issues in the feed and measure their impact on the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from epitally.formats import feed_lines
from epitally.functions import utc
from epitally.functions.measures import percent, sum_or_zero
from epitally.model import COUNTS, FEED_FIELDS
from epitally.operators.analyses import select_country_metrics
from epitally.operators.lookups import with_continent
from epitally.operators.versions import (
    as_reports,
    filter_countries,
    get_current_versions,
)
from epitally.sources.inputs import feed_records, read_table
from epitally.sources.snapshots import SnapshotTable
from epitally.sources.workspace import new_run_folder


class ValidatedFeed:
    """A clean table and a quarantine table stored under ``path``.

    Both are written in one pass and committed atomically, so every message is in exactly one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        status = when(col("reason").isNull(), "clean").otherwise("quarantine")
        self._tables = SnapshotTable(spark, path, partition=status)

    def rebuild(self, messages: DataFrame) -> None:
        """Validate the messages and overwrite both tables."""
        rejected_payload = when(col("reason").isNotNull(), col("payload"))
        validated = feed_lines.validate(messages.select("message_id", "payload"))
        self._tables.replace(validated.withColumn("payload", rejected_payload))

    def clean(self) -> DataFrame:
        """Return the valid records with typed columns."""
        return self._tables.read(["clean"]).select("message_id", *FEED_FIELDS)

    def quarantine(self) -> DataFrame:
        """Return the rejected messages with their rejection reason and raw payload."""
        rejected = self._tables.read(["quarantine"])
        return rejected.select("message_id", "reason", "field_count", "payload")


def count_deliveries(records: DataFrame) -> DataFrame:
    """Return each distinct country record with the number of messages that delivered it."""
    metrics = select_country_metrics(records)
    return metrics.groupBy(*metrics.columns).agg(F.count("*").alias("deliveries"))


def summarize_missing_timestamps(records: DataFrame) -> DataFrame:
    """Sum the cases excluded from and included in windows, per country with null timestamps."""
    missing_timestamp = col("extracted_timestamp").isNull()
    cases = col("country_new_confirmed")
    return (
        records.groupBy("country_code")
        .agg(
            F.count("*").alias("record_count"),
            count_if(missing_timestamp).alias("untimed_count"),
            sum_or_zero(when(missing_timestamp, cases)).alias("untimed_cases"),
            sum_or_zero(when(~missing_timestamp, cases)).alias("windowed_cases"),
        )
        .filter("untimed_count > 0")
    )


def find_code_coverage_gaps(
    records: DataFrame, registry: DataFrame, continents: DataFrame
) -> DataFrame:
    """Return country codes missing from at least one of the feed, registry and continent lookup."""
    all_codes = records.selectExpr(
        "country_code", "'feed' AS place", "country_new_confirmed"
    )
    for source, table in (("registry", registry), ("map", continents)):
        source_codes = table.select("country_code", lit(source).alias("place"))
        all_codes = all_codes.unionByName(source_codes, allowMissingColumns=True)
    return (
        all_codes.filter(col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(
            bool_or(col("place") == "registry").alias("in_registry"),
            bool_or(col("place") == "map").alias("in_map"),
            count_if(col("place") == "feed").alias("record_count"),
            sum_or_zero("country_new_confirmed").alias("new_cases"),
        )
        .filter("NOT (in_registry AND in_map AND record_count > 0)")
    )


def measure_duplicate_inflation(records: DataFrame, continents: DataFrame) -> DataFrame:
    """Compare raw and deduplicated case counts per continent and week."""
    reports = get_current_versions(
        as_reports(records),
        "new_confirmed",
        messages=F.count("*"),
        raw=F.sum("new_confirmed"),
    )
    excess = col("raw_cases") - col("standing_cases")
    return (
        with_continent(reports, continents)
        .groupBy("continent", utc.week_start("report_time").alias("window_start"))
        .agg(
            F.sum("messages").alias("message_count"),
            F.count("*").alias("standing_count"),
            sum_or_zero("raw").alias("raw_cases"),
            sum_or_zero("new_confirmed").alias("standing_cases"),
        )
        .withColumn("inflation_percent", percent(excess, "standing_cases"))
    )


def find_global_mismatches(records: DataFrame) -> DataFrame:
    """Return each timestamp and measure whose global count differs from the sum over countries.

    The global count comes from the latest deduplicated record for that timestamp.
    """
    global_columns = [f"global_{count}" for count in COUNTS]
    checks = [
        struct(
            lit(count).alias("measure"),
            max_by(f"global_{count}", "report_id").alias("stated_global"),
            sum_or_zero(count).alias("country_sum"),
        )
        for count in COUNTS
    ]
    return (
        get_current_versions(
            filter_countries(as_reports(records, *global_columns)),
            *COUNTS,
            *global_columns,
        )
        .groupBy(col("report_time").alias("extracted_timestamp"))
        .agg(array(*checks).alias("checks"), F.count("*").alias("country_count"))
        .select("extracted_timestamp", inline("checks"), "country_count")
        .filter("stated_global <> country_sum")
    )


def quarantine_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into clean and quarantine tables and return the rejected messages."""
    validated = ValidatedFeed(spark, new_run_folder(spark, "validated-feed"))
    validated.rebuild(read_table(spark, data_dir, "feed_messages"))
    return validated.quarantine().drop("payload")


def feed_replay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many times each distinct country record was delivered."""
    return count_deliveries(feed_records(spark, data_dir))


def untimed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per country, the records that windowed results drop for invalid timestamps."""
    return summarize_missing_timestamps(feed_records(spark, data_dir))


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes that default to the continent ``Other``, are unregistered, or never report."""
    return find_code_coverage_gaps(
        feed_records(spark, data_dir),
        read_table(spark, data_dir, "country_registry"),
        read_table(spark, data_dir, "continent_map"),
    )


def replay_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much replays and corrections inflate the continent metrics."""
    return measure_duplicate_inflation(
        feed_records(spark, data_dir), read_table(spark, data_dir, "continent_map")
    )


def check_global_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find global counts in the feed that differ from the sum over its countries."""
    return find_global_mismatches(feed_records(spark, data_dir))
