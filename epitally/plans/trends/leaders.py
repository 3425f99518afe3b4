"""Top countries by new cases, per day and per 30-day window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    count_if,
    desc,
    expr,
    nullifzero,
    posexplode,
)

from epitally.functions import utc
from epitally.functions.measures import percent
from epitally.operators import series
from epitally.operators.lookups import lookup
from epitally.operators.ranking import top_n_per_group
from epitally.operators.versions import filter_countries
from epitally.sources.inputs import read_table


def get_top_countries_by_period(reports: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each 30-day window's top countries with their case share and previous-window rank.

    Avoids fully sorting any window. A country's previous rank, even outside the top N, is computed
    by counting the countries that ranked at or above it in the previous window.
    """
    totals = series.with_previous_window(
        series.window_cases(reports, utc.PERIOD_DAYS, "total_cases"),
        utc.PERIOD_DAYS,
        "total_cases",
    )
    order_by = [desc("total_cases"), asc("country_code")]
    top_df = top_n_per_group(totals, "window_start", order_by, top_n)
    # Each total is used twice: for shares in its own window and for previous ranks in the next.
    window_starts = array(
        "window_start", utc.plus_days("window_start", utc.PERIOD_DAYS)
    )
    comparison_df = totals.select(
        posexplode(window_starts).alias("windows_ago", "window_start"),
        col("country_code").alias("rival_code"),
        col("total_cases").alias("rival_cases"),
    )
    was_ranked_at_or_above = expr(
        "windows_ago = 1 AND (rival_cases > previous_cases"
        " OR rival_cases = previous_cases AND rival_code <= country_code)"
    )
    return (
        # Safe to broadcast: at most ``top_n`` rows per calendar window, regardless of input size.
        comparison_df.join(broadcast(top_df), "window_start")
        .groupBy("window_start", "place", "country_code", "total_cases")
        .agg(
            F.sum(expr("if(windows_ago = 0, rival_cases, 0)")).alias("window_cases"),
            nullifzero(count_if(was_ranked_at_or_above))
            .cast("int")
            .alias("previous_place"),
        )
        .withColumn("window_cases", percent("total_cases", "window_cases"))
        .withColumnRenamed("window_cases", "share_percent")
    )


def get_top_countries_by_day(
    reports: DataFrame, registry: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each day's top countries by new cases, with registry names and the global total."""
    daily_df = series.daily_counts(filter_countries(reports))
    global_df = daily_df.groupBy("report_day").agg(
        F.sum("daily_cases").alias("global_new_cases")
    )
    order_by = [desc("daily_cases"), asc("country_code")]
    top_df = top_n_per_group(
        daily_df.filter("daily_cases > 0"), "report_day", order_by, top_n
    )
    return lookup(
        top_df.join(global_df, "report_day"), registry, "country_code"
    ).selectExpr(
        "report_day",
        "place",
        "country_code",
        "country_name",
        "daily_cases AS new_cases",
        "global_new_cases",
    )


def top_countries_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten countries with the most cases in each 30-day window."""
    return get_top_countries_by_period(read_table(spark, data_dir, "country_reports"))


def daily_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report's top countries and global total for every day in the archive."""
    reports = read_table(spark, data_dir, "country_reports")
    return get_top_countries_by_day(
        reports, read_table(spark, data_dir, "country_registry")
    )
