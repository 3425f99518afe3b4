"""Approximate distinct counts and quantiles per continent, using mergeable fixed-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from epitally.functions import utc
from epitally.operators.lookups import with_continent
from epitally.operators.versions import REPORT_KEY, as_reports, filter_complete_keys
from epitally.sources.inputs import feed_records, read_table
from epitally.sources.snapshots import SnapshotTable
from epitally.sources.workspace import new_run_folder

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def weekly_sketches(records: DataFrame, continents: DataFrame) -> DataFrame:
    """Count records and build HLL sketches of country codes and reports per continent and week."""
    # Hash the values first because a sketch takes a single column and ignores empty strings.
    return (
        with_continent(filter_complete_keys(as_reports(records)), continents)
        .groupBy("continent", utc.week_start("report_time").alias("window_start"))
        .agg(
            count("*").alias("record_count"),
            hll_sketch_agg(xxhash64("country_code"), _REGISTER_BITS).alias("countries"),
            hll_sketch_agg(xxhash64(*REPORT_KEY), _REGISTER_BITS).alias("reports"),
        )
    )


def sketch_estimate_columns() -> list[Column]:
    """Return aggregates that estimate counts over ``weekly_sketches`` rows, e.g. several weeks."""

    def estimate_distinct(name: str) -> Column:
        # A sketch's running estimate depends on insertion order. A self-union makes the estimate
        # use only the registers, which are deterministic across replays and partitionings.
        merged = hll_union_agg(name)
        return hll_sketch_estimate(hll_union(merged, merged)).alias(f"approx_{name}")

    return [
        F.sum("record_count").alias("record_count"),
        estimate_distinct("countries"),
        estimate_distinct("reports"),
    ]


def estimate_case_quantiles(reports: DataFrame, continents: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of new cases per report, by continent and 30-day window."""
    valid_reports = reports.filter(
        "report_time IS NOT NULL AND new_confirmed IS NOT NULL"
    )
    window_start = utc.window_start("report_time", utc.PERIOD_DAYS)
    quantiles = percentile_approx(
        "new_confirmed", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_continent(valid_reports, continents)
        .groupBy("continent", window_start.alias("window_start"))
        .agg(
            count("*").alias("row_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def approx_reporting_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store weekly sketches and estimate distinct countries and reports per week and overall."""
    continents = read_table(spark, data_dir, "continent_map")
    sketch_table = SnapshotTable(spark, new_run_folder(spark, "weekly-sketches"))
    sketch_table.replace(weekly_sketches(feed_records(spark, data_dir), continents))
    keys = ["continent", "window_start"]
    return (
        sketch_table.read()
        .groupingSets([keys, keys[:1]], *keys)
        .agg(*sketch_estimate_columns())
    )


def approx_case_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of new cases per report, by continent and 30-day window."""
    reports = read_table(spark, data_dir, "country_reports")
    return estimate_case_quantiles(
        reports, read_table(spark, data_dir, "continent_map")
    )
