"""Week-over-week changes in cases per country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from epitally.functions import utc
from epitally.functions.measures import percent
from epitally.operators import series
from epitally.sources.inputs import read_table


def compute_weekly_changes(reports: DataFrame) -> DataFrame:
    """Compute the percent change in cases from the prior week, with no fallback to older weeks."""
    prev_cases = col("previous_cases")
    pct_change = when(
        prev_cases > 0, percent(col("weekly_cases") - prev_cases, prev_cases)
    )
    return series.weekly_cases(reports).withColumn("change_percent", pct_change)


def find_growth_streaks(reports: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Find streaks of at least ``min_weeks`` consecutive week-over-week increases in cases."""
    # Gaps and islands: week start minus the running count of growth weeks is constant per streak.
    streak_id = utc.plus_days(
        "window_start", -utc.WEEK_DAYS * count("*").over(series.by_window())
    )
    return (
        series.weekly_cases(reports)
        .filter("weekly_cases > previous_cases")
        .withColumn("spell", streak_id)
        .groupBy("country_code", "spell")
        .agg(
            F.min("window_start").alias("first_week"),
            F.max("window_start").alias("last_week"),
            count("*").cast("int").alias("rising_weeks"),
            F.min("previous_cases").alias("cases_before"),
            F.max("weekly_cases").alias("cases_last"),
        )
        .filter(col("rising_weeks") >= min_weeks)
        .drop("spell")
    )


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's weekly cases with the change from the previous week."""
    return compute_weekly_changes(read_table(spark, data_dir, "country_reports"))


def growth_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks in which a country's cases rose for at least three consecutive weeks."""
    return find_growth_streaks(read_table(spark, data_dir, "country_reports"))
