"""Build daily and weekly time series of counts per country.

A country's series has at most one row per calendar day, regardless of its report volume.
Per-country windows and arrays are therefore safe on these series, but not on the raw reports.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from epitally.functions import utc
from epitally.functions.measures import sum_or_zero
from epitally.operators.versions import get_current_versions


def by_day() -> WindowSpec:
    """Return a per-country window spec ordered by day. Range frames are measured in days."""
    return Window.partitionBy("country_code").orderBy(unix_date("report_day"))


def by_window() -> WindowSpec:
    """Return a per-country window spec ordered by ``window_start``."""
    return Window.partitionBy("country_code").orderBy("window_start")


def daily_counts(reports: DataFrame) -> DataFrame:
    """Sum current report versions into ``daily_cases`` and ``daily_deaths`` per country and day."""
    return (
        get_current_versions(reports, "new_confirmed", "new_deaths")
        .groupBy("country_code", utc.day_of("report_time").alias("report_day"))
        .agg(
            sum_or_zero("new_confirmed").alias("daily_cases"),
            sum_or_zero("new_deaths").alias("daily_deaths"),
        )
    )


def window_cases(reports: DataFrame, days: int, cases_col: str) -> DataFrame:
    """Sum new cases from current report versions into ``cases_col`` per country and time window."""
    return (
        get_current_versions(reports, "new_confirmed")
        .groupBy(
            "country_code", utc.window_start("report_time", days).alias("window_start")
        )
        .agg(sum_or_zero("new_confirmed").alias(cases_col))
    )


def with_previous_window(df: DataFrame, days: int, cases_col: str) -> DataFrame:
    """Add ``previous_cases`` to ``window_cases`` output; null if the prior window has no report."""
    window = by_window()
    is_adjacent = utc.plus_days(lag("window_start").over(window), days) == col(
        "window_start"
    )
    return df.withColumn(
        "previous_cases", when(is_adjacent, lag(cases_col).over(window))
    )


def weekly_cases(reports: DataFrame) -> DataFrame:
    """Return ``weekly_cases`` and ``previous_cases`` per country and week with a current report."""
    weekly = window_cases(reports, utc.WEEK_DAYS, "weekly_cases")
    return with_previous_window(weekly, utc.WEEK_DAYS, "weekly_cases")


def fill_missing_days(daily: DataFrame) -> DataFrame:
    """Fill date gaps in ``daily_counts`` output with zero counts and ``reported`` set to false."""
    fill_end = coalesce(date_sub(lead("report_day").over(by_day()), 1), "report_day")
    is_reported = col("_day") == col("report_day")
    return (
        daily.withColumn("_days", sequence("report_day", fill_end))
        .withColumn("_day", explode("_days"))
        .select(
            "country_code",
            col("_day").alias("report_day"),
            is_reported.alias("reported"),
            when(is_reported, col("daily_cases")).otherwise(0).alias("daily_cases"),
            when(is_reported, col("daily_deaths")).otherwise(0).alias("daily_deaths"),
        )
    )


def distribute_over_gaps(daily: DataFrame) -> DataFrame:
    """Spread each ``daily_counts`` row's cases evenly over its day and the missing days before it.

    Returns one row per calendar day, with ``reported_cases`` null on missing days. ``spread_cases``
    holds integers that preserve the total, with the remainder assigned to the latest days.
    """
    days_since_previous = datediff("report_day", lag("report_day").over(by_day()))
    return (
        daily.withColumn("days_covered", coalesce(days_since_previous, lit(1)))
        .selectExpr("*", "explode(sequence(0, days_covered - 1)) AS back")
        .selectExpr(
            "country_code",
            "date_sub(report_day, back) AS report_day",
            "if(back = 0, daily_cases, NULL) AS reported_cases",
            "daily_cases div days_covered"
            " + if(back < abs(daily_cases % days_covered), int(sign(daily_cases)), 0)"
            " AS spread_cases",
            "days_covered",
        )
    )


def collect_series(daily: DataFrame, value_col: str) -> DataFrame:
    """Return one row per country with sorted ``days`` since 1970-01-01 and matching ``values``."""
    point = struct(unix_date("report_day").alias("day"), col(value_col).alias("value"))
    return (
        daily.groupBy("country_code")
        .agg(sort_array(collect_list(point)).alias("points"))
        .selectExpr("country_code", "points.day AS days", "points.value AS values")
    )
