"""Daily trends per country: rolling averages, smoothing, spike detection and doubling times."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count_if,
    get,
    inline,
    max_by,
    shiftright,
    size,
    sort_array,
)

from epitally.functions import sequences, utc
from epitally.functions.values import evaluate_once
from epitally.operators import series
from epitally.operators.versions import get_current_versions
from epitally.sources.inputs import read_table


def compute_trailing_averages(reports: DataFrame) -> DataFrame:
    """Compute trailing 7-day averages of cases and deaths, counting missing days as 0."""
    window = series.by_day().rowsBetween(1 - utc.WEEK_DAYS, 0)
    return series.fill_missing_days(series.daily_counts(reports)).select(
        "country_code",
        "report_day",
        "daily_cases",
        (F.sum("daily_cases").over(window) / utc.WEEK_DAYS).alias("avg_cases_7d"),
        (F.sum("daily_deaths").over(window) / utc.WEEK_DAYS).alias("avg_deaths_7d"),
        count_if("reported").over(window).cast("int").alias("reported_days"),
    )


def smoothed_cases(reports: DataFrame, span_days: int = 7) -> DataFrame:
    """Compute the full-history exponential moving average of cases, counting missing days as 0."""
    ema_udf = sequences.make_array_udf(
        partial(sequences.smooth_exponentially, weight=2 / (span_days + 1)),
        "array<double>",
    )
    return (
        series.collect_series(
            series.fill_missing_days(series.daily_counts(reports)), "daily_cases"
        )
        .withColumn("smoothed", ema_udf("values"))
        .select("country_code", inline(arrays_zip("days", "values", "smoothed")))
        .selectExpr(
            "country_code",
            "date_from_unix_date(days) AS report_day",
            "values AS daily_cases",
            "smoothed AS smoothed_cases",
        )
    )


def detect_spikes(
    reports: DataFrame,
    lookback_days: int = 28,
    min_baseline_days: int = 14,
    factor: float = 3,
) -> DataFrame:
    """Find days whose cases exceed ``factor`` times the median of recent prior reported days."""
    lookback_window = series.by_day().rangeBetween(-lookback_days, -1)
    lower_median = get("baseline", shiftright(col("baseline_days") - 1, 1))
    upper_median = get("baseline", shiftright("baseline_days", 1))
    median = col("baseline_median")
    return (
        series.daily_counts(reports)
        .withColumn("baseline", collect_list("daily_cases").over(lookback_window))
        .withColumn("baseline_days", size("baseline"))
        .filter(col("baseline_days") >= min_baseline_days)
        .withColumn("baseline", evaluate_once(sort_array("baseline")))
        .withColumn("baseline_median", lower_median / 2 + upper_median / 2)
        .filter((median > 0) & (col("daily_cases") > factor * median))
        .select(
            "country_code",
            "report_day",
            "daily_cases",
            "baseline_days",
            "baseline_median",
        )
    )


def doubling_days(reports: DataFrame) -> DataFrame:
    """For each day's last positive total, find the latest prior day with at most half of it."""
    daily_totals = (
        get_current_versions(reports, "total_confirmed")
        .filter("total_confirmed > 0")
        .groupBy("country_code", utc.day_of("report_time").alias("report_day"))
        .agg(max_by("total_confirmed", "report_time").alias("total"))
    )
    half_days_udf = sequences.make_array_udf(sequences.last_at_most_half, "array<int>")
    return (
        series.collect_series(daily_totals, "total")
        .withColumn("half_days", half_days_udf("days", "values"))
        .select("country_code", inline(arrays_zip("days", "values", "half_days")))
        .selectExpr(
            "country_code",
            "date_from_unix_date(days) AS report_day",
            "values AS total_confirmed",
            "date_from_unix_date(half_days) AS half_day",
            "days - half_days AS doubling_days",
        )
    )


def rolling_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's daily cases with trailing 7-day averages."""
    return compute_trailing_averages(read_table(spark, data_dir, "country_reports"))


def smooth_daily_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's daily cases, exponentially smoothed with a 7-day span."""
    return smoothed_cases(read_table(spark, data_dir, "country_reports"))


def spread_catch_up_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's daily cases, distributing catch-up reports over the preceding gap."""
    reports = read_table(spark, data_dir, "country_reports")
    return series.distribute_over_gaps(series.daily_counts(reports))


def spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a country's reported cases far exceed its baseline."""
    return detect_spikes(read_table(spark, data_dir, "country_reports"))


def doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the doubling time of cumulative cases, in days, for each country and day."""
    return doubling_days(read_table(spark, data_dir, "country_reports"))
