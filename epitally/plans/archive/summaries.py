"""Rates, aggregates and latest counts computed from the report archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, when

from epitally.functions import measures
from epitally.model import COUNTS, GLOBAL_CODE, MEASURES
from epitally.operators import analyses, ordered
from epitally.operators.lookups import with_continent, with_group_aggregates
from epitally.operators.versions import (
    REPORT_KEY,
    filter_countries,
    filter_complete_keys,
    get_latest_per_key,
    report_block,
    get_current_versions,
)
from epitally.sources.inputs import read_table


def _count_sums() -> list[Column]:
    return [F.sum(col_name).alias(col_name) for col_name in COUNTS]


def enrich(reports: DataFrame, continents: DataFrame) -> DataFrame:
    """Return the continent, death rate and recovery rate for each report."""
    return with_continent(analyses.with_rates(reports, prefix=""), continents).select(
        "report_id", *REPORT_KEY, "continent", "death_rate", "recovery_rate"
    )


def count_slug_collisions(registry: DataFrame) -> DataFrame:
    """Return each country's slug and how many countries use it; more than one is a collision."""
    slugs = registry.withColumn("slug", measures.slug("country_name"))
    slug_counts = with_group_aggregates(
        slugs, ["slug"], count("*").alias("countries_with_slug")
    )
    return slug_counts.select(
        "country_code", "country_name", "slug", "countries_with_slug"
    )


def aggregate_global_counts(reports: DataFrame) -> DataFrame:
    """Sum the six counts across countries per report time, using each report's current version."""
    return (
        get_current_versions(filter_countries(reports), *COUNTS)
        .groupBy("report_time")
        .agg(count("*").alias("country_count"), *_count_sums())
    )


def get_latest_with_global_total(reports: DataFrame) -> DataFrame:
    """Return the latest report for each country, plus a total row with the code ``Global``."""
    latest_reports = get_latest_per_key(
        filter_complete_keys(filter_countries(reports)),
        ["country_code"],
        ["report_time", "report_id"],
    )
    return (
        latest_reports.rollup("country_code")
        .agg(
            when(grouping("country_code") == 0, F.max("country_name")).alias(
                "country_name"
            ),
            F.max("report_time").alias("report_time"),
            *_count_sums(),
        )
        .filter(col("report_time").isNotNull())
        .fillna({"country_code": GLOBAL_CODE})
    )


def compute_running_totals(reports: DataFrame) -> DataFrame:
    """Compute running totals of new counts per country, using each report's current version."""
    aggs = {
        f"running_{measure}": ordered.total(f"new_{measure}") for measure in MEASURES
    }
    new_counts = get_current_versions(reports, *[agg.column for agg in aggs.values()])
    totals = ordered.with_running_aggregates(
        new_counts, ["country_code"], "report_time", report_block(), **aggs
    )
    return totals.select(*REPORT_KEY, *aggs)


def enrich_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each archived report with its continent and rates."""
    reports = read_table(spark, data_dir, "country_reports")
    return enrich(reports, read_table(spark, data_dir, "continent_map"))


def country_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered country's slug and the number of countries that share it."""
    return count_slug_collisions(read_table(spark, data_dir, "country_registry"))


def country_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sums and means per country and 30-day window, without deduplicating the archive."""
    reports = read_table(spark, data_dir, "country_reports")
    return analyses.aggregate_country_periods(analyses.select_report_metrics(reports))


def global_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global counts for each report time."""
    return aggregate_global_counts(read_table(spark, data_dir, "country_reports"))


def current_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report for each country, plus the global total."""
    return get_latest_with_global_total(read_table(spark, data_dir, "country_reports"))


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute cumulative cases, deaths and recoveries from the new counts."""
    return compute_running_totals(read_table(spark, data_dir, "country_reports"))
