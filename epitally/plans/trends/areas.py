"""Continent-level and global metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    lag,
    lead,
    max_by,
    row_number,
    sequence,
    when,
)

from epitally.functions import utc
from epitally.functions.measures import or_zero, outcome_rate
from epitally.model import MEASURES
from epitally.operators import series
from epitally.operators.lookups import with_continent
from epitally.operators.versions import filter_countries, get_current_versions
from epitally.sources.inputs import read_table

_NEW_COUNTS = {
    "new_cases": "new_confirmed",
    "new_deaths": "new_deaths",
    "new_recovered": "new_recovered",
}
_TOTALS = [f"total_{measure}" for measure in MEASURES]


def build_monthly_rollup(reports: DataFrame, continents: DataFrame) -> DataFrame:
    """Aggregate new counts by calendar month at the country, continent and world levels."""
    country_monthly = (
        get_current_versions(filter_countries(reports), *_NEW_COUNTS.values())
        .groupBy(utc.month_of("report_time").alias("month_start"), "country_code")
        .agg(*[F.sum(count).alias(name) for name, count in _NEW_COUNTS.items()])
    )
    group_keys = ["month_start", "continent", "country_code"]
    level = (
        when(col("country_code").isNotNull(), "country")
        .when(col("continent").isNotNull(), "continent")
        .otherwise("world")
    )
    sums = [F.sum(name).alias(name) for name in _NEW_COUNTS]
    return (
        with_continent(country_monthly, continents)
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(*sums, F.count("*").alias("country_count"))
        .select(
            group_keys[0],
            level.alias("area_level"),
            *group_keys[1:],
            *_NEW_COUNTS,
            "country_count",
        )
    )


def active_cases(reports: DataFrame, continents: DataFrame) -> DataFrame:
    """Return daily cumulative and active cases per continent, forward-filling country totals.

    To avoid generating a row for every country and day, this sums country *deltas* per continent
    and day, then takes their running total.
    """
    metric_columns = ["country_count", *_TOTALS]
    deltas = (
        with_continent(_daily_changes(reports), continents)
        .groupBy("continent", "report_day")
        .agg(*[F.sum(name).alias(name) for name in metric_columns])
    )
    # From here on there is at most one row per continent and calendar day.
    window = Window.partitionBy("continent").orderBy("report_day")
    valid_to = coalesce(date_sub(lead("report_day").over(window), 1), "last_day")
    return (
        deltas.withColumn("last_day", F.max("report_day").over(Window.partitionBy()))
        .select(
            "continent",
            sequence("report_day", valid_to).alias("days"),
            *[F.sum(name).over(window).alias(name) for name in metric_columns],
        )
        .select(
            "continent",
            explode("days").alias("report_day"),
            *metric_columns,
            expr("total_confirmed - total_deaths - total_recovered").alias(
                "active_cases"
            ),
            outcome_rate("total_deaths", "total_confirmed").alias("death_rate"),
        )
    )


def _daily_changes(reports: DataFrame) -> DataFrame:
    """Return the deltas in totals and in the country count for each country and report day."""
    window = series.by_day()
    return (
        get_current_versions(filter_countries(reports), *_TOTALS)
        .filter(col("total_confirmed").isNotNull())
        .groupBy("country_code", utc.day_of("report_time").alias("report_day"))
        .agg(*[or_zero(max_by(total, "report_time")).alias(total) for total in _TOTALS])
        .select(
            "country_code",
            "report_day",
            (row_number().over(window) == 1).cast("long").alias("country_count"),
            *[
                (col(total) - lag(total, 1, 0).over(window)).alias(total)
                for total in _TOTALS
            ],
        )
    )


def monthly_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's monthly drill-down table, from world to country level."""
    reports = read_table(spark, data_dir, "country_reports")
    return build_monthly_rollup(reports, read_table(spark, data_dir, "continent_map"))


def continent_active_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative and active cases per continent and day."""
    reports = read_table(spark, data_dir, "country_reports")
    return active_cases(reports, read_table(spark, data_dir, "continent_map"))
