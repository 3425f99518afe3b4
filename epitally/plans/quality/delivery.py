"""Delivery reliability checks: failed polls, lost messages, and late or corrected records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    max_by,
    sha2,
    shiftright,
    unhex,
    unix_micros,
    unix_seconds,
    when,
)

from epitally.formats import summary_documents
from epitally.functions import utc
from epitally.functions.measures import sum_or_zero
from epitally.operators import ordered
from epitally.operators.versions import REPORT_KEY, as_reports, filter_complete_keys
from epitally.sources.inputs import feed_records, read_table
from epitally.sources.workspace import materialize

# A topic has few partitions, so offsets are scanned in blocks of 2 ** 16 for more parallelism.
_OFFSET_BLOCK_BITS = 16

# Maps each output column to its as-of cutoff, in days after the end of the week.
_AS_OF_OFFSET_DAYS = {"cases_at_end": 0, "cases_after_7d": 7, "cases_after_30d": 30}


def summarize_source_health(polls: DataFrame) -> DataFrame:
    """Count the usable, not-ready, broken and duplicate polls per source."""
    is_usable = col("status") == "usable"
    # Compare bodies by SHA-256 digest to shuffle 32 bytes instead of the whole document.
    digest = when(is_usable, unhex(sha2("response_body", 256)))
    return (
        summary_documents.parse(polls)
        .groupBy("source_id")
        .agg(
            count("*").alias("poll_count"),
            count_if(is_usable).alias("usable_count"),
            count_if(col("status") == "not_ready").alias("not_ready_count"),
            count_if(col("status") == "broken").alias("broken_count"),
            (count_if(is_usable) - count_distinct(digest)).alias("repeat_count"),
            F.max(when(is_usable, col("polled_at"))).alias("last_usable_at"),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each partition's missing offset ranges and the broker times before and after them."""
    offsets = messages.groupBy("topic_partition", "topic_offset").agg(
        F.min("broker_time").alias("first_time"),
        F.max("broker_time").alias("last_time"),
    )
    return ordered.adjacent_pairs(
        offsets,
        ["topic_partition"],
        "topic_offset",
        block=shiftright("topic_offset", _OFFSET_BLOCK_BITS),
        where=expr("topic_offset > previous.topic_offset + 1"),
    ).selectExpr(
        "topic_partition",
        "previous.topic_offset + 1 AS first_missing",
        "topic_offset - 1 AS last_missing",
        "topic_offset - previous.topic_offset - 1 AS missing_count",
        "previous.last_time AS time_before",
        "first_time AS time_after",
    )


def compute_daily_lateness(records: DataFrame) -> DataFrame:
    """Summarize, per arrival day, how far records lag the maximum event time seen on arrival."""
    arrivals = materialize(
        records.filter(col("extracted_timestamp").isNotNull())
        .groupBy("broker_time", unix_seconds("extracted_timestamp").alias("second"))
        .agg(count("*").alias("records")),
        "arrivals",
    )
    # A replayed backlog arrives in a burst, so fixed-duration blocks would be skewed.
    bucketed = ordered.with_quantile_blocks(arrivals, unix_micros("broker_time"))
    max_event_time = ordered.greatest("second")
    lag = col("newest_second") - col("second")

    def count_late_records(days: int) -> Column:
        return sum_or_zero(when(lag > days * utc.SECONDS_PER_DAY, col("records")))

    return (
        ordered.with_running_aggregates(
            bucketed, [], "broker_time", col("block"), newest_second=max_event_time
        )
        .groupBy(utc.day_of("broker_time").alias("arrival_day"))
        .agg(
            F.sum("records").alias("record_count"),
            count_late_records(0).alias("behind_count"),
            count_late_records(utc.WEEK_DAYS).alias("over_7d_count"),
            count_late_records(utc.PERIOD_DAYS).alias("over_30d_count"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def compute_point_in_time_cases(records: DataFrame) -> DataFrame:
    """Return weekly cases per country as of week end, 7 and 30 days later, and the final count."""
    week = utc.week_start("report_time")

    def get_cases_as_of(offset_days: int) -> Column:
        before_cutoff = col("broker_time") < utc.plus_days(
            week, utc.WEEK_DAYS + offset_days
        )
        return max_by("new_confirmed", when(before_cutoff, col("report_id")))

    as_of_columns = {
        name: get_cases_as_of(days) for name, days in _AS_OF_OFFSET_DAYS.items()
    }
    as_of_columns["cases_final"] = max_by("new_confirmed", "report_id")
    return (
        filter_complete_keys(as_reports(records, "broker_time"))
        .groupBy(*REPORT_KEY)
        .agg(*[cases.alias(name) for name, cases in as_of_columns.items()])
        .groupBy("country_code", week.alias("window_start"))
        .agg(*[sum_or_zero(name).alias(name) for name in as_of_columns])
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's counts of usable, not-ready, broken and duplicate polls."""
    return summarize_source_health(read_table(spark, data_dir, "summary_polls"))


def feed_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offsets missing from the feed topic, which the streaming jobs skip silently."""
    return find_offset_gaps(read_table(spark, data_dir, "feed_messages"))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure record lateness to show what a 7-day or 30-day watermark would drop."""
    return compute_daily_lateness(feed_records(spark, data_dir))


def weekly_cases_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each week's case count changed as late records and corrections arrived."""
    return compute_point_in_time_cases(feed_records(spark, data_dir))
