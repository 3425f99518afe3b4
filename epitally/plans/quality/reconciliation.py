"""Reconcile the inputs and outputs of pipeline stages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from epitally.formats import stored_lines, summary_documents
from epitally.functions import utc
from epitally.model import COUNTRY_METRICS, COUNTS, WEEKLY_METRICS
from epitally.operators.versions import (
    REPORT_KEY,
    filter_countries,
    filter_complete_keys,
    get_last_landed,
    get_latest_per_key,
)
from epitally.sources.inputs import feed_records, read_table
from epitally.sources.workspace import materialize


def _compare(
    sides: dict[str, DataFrame], join_keys: Sequence[str], is_match: Column
) -> DataFrame:
    """Full outer join two named DataFrames with unique keys and add a ``status`` for each key."""
    left, right = sides
    tagged = [df.withColumn(f"in_{name}", lit(True)) for name, df in sides.items()]
    status = (
        when(col(f"in_{right}").isNull(), f"only_{left}")
        .when(col(f"in_{left}").isNull(), f"only_{right}")
        .when(is_match, "same")
        .otherwise("different")
    )
    return (
        tagged[0].join(tagged[1], list(join_keys), "full").withColumn("status", status)
    )


def compare_polls_with_feed(polls: DataFrame, records: DataFrame) -> DataFrame:
    """Compare the latest poll entry and feed record per report key in their shared time range."""

    def to_reports(df: DataFrame, side: str, *order_by: str) -> DataFrame:
        counts = struct(*[f"country_{count}" for count in COUNTS]).alias(side)
        time = col("extracted_timestamp").alias("report_time")
        return filter_complete_keys(
            filter_countries(df.select("country_code", time, counts, *order_by))
        )

    poll_order = ("poll_id", "entry_index")
    polled = materialize(
        to_reports(summary_documents.flatten(polls), "polled", *poll_order), "polled"
    )
    clamped_feed = _collapse_out_of_range(
        to_reports(records, "feed", "message_id"), *_get_time_bounds(polled)
    )
    feed = materialize(
        get_latest_per_key(clamped_feed, REPORT_KEY, ["message_id"]), "feed"
    )
    time = col("report_time")
    sides = {
        "polled": get_latest_per_key(
            polled.filter(time.between(*_get_time_bounds(feed))), REPORT_KEY, poll_order
        ),
        "feed": filter_complete_keys(feed),
    }
    return _compare(sides, REPORT_KEY, col("polled") == col("feed")).selectExpr(
        *REPORT_KEY,
        "status",
        "polled.country_new_confirmed AS polled_cases",
        "feed.country_new_confirmed AS feed_cases",
    )


def _get_time_bounds(reports: DataFrame) -> list[Column]:
    """Return the min and max report times as literals, which are null if there are no reports."""
    bounds = reports.agg(
        *[unix_micros(agg_fn("report_time")) for agg_fn in (F.min, F.max)]
    ).first()
    return [timestamp_micros(lit(micros).cast("long")) for micros in bounds]


def _collapse_out_of_range(reports: DataFrame, start: Column, end: Column) -> DataFrame:
    """Replace out-of-range reports with copies of a sentinel row just before or after the range.

    The copies add almost no shuffle cost, but still show that the data extends beyond the range.
    """
    time = col("report_time")
    clamped = least(
        greatest(time, utc.plus_seconds(start, -1)), utc.plus_seconds(end, 1)
    )
    masked = {
        name: when(time.between(start, end), col(name)) for name in reports.columns
    }
    return reports.withColumns({**masked, "report_time": clamped})


def compare_weekly_with_daily(landed_lines: DataFrame) -> DataFrame:
    """Compare each country's landed weekly cases with the sum of its landed daily rows."""
    join_keys = ("country_code", "window_start")
    country_rows = stored_lines.parse_folder(landed_lines, COUNTRY_METRICS)
    weekly_rows = stored_lines.parse_folder(landed_lines, WEEKLY_METRICS)
    daily_keys = ("country_code", "extracted_timestamp")
    daily = (
        get_last_landed(country_rows, daily_keys, ["country_new_confirmed"])
        .groupBy(
            "country_code", utc.week_start("extracted_timestamp").alias("window_start")
        )
        .agg(F.sum("country_new_confirmed").alias("daily_cases"))
    )
    weekly = get_last_landed(weekly_rows, join_keys, ["weekly_new_cases"]).toDF(
        *join_keys, "weekly_cases"
    )
    is_match = col("daily_cases").eqNullSafe(col("weekly_cases"))
    compared = _compare({"daily": daily, "weekly": weekly}, join_keys, is_match)
    return compared.select(*join_keys, "status", "daily_cases", "weekly_cases")


def reconcile_polls_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the entries polled from the sources reached the feed unchanged."""
    polls = read_table(spark, data_dir, "summary_polls")
    return compare_polls_with_feed(polls, feed_records(spark, data_dir))


def reconcile_landed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the landed weekly table with the landed country table."""
    return compare_weekly_with_daily(read_table(spark, data_dir, "landed_lines"))
