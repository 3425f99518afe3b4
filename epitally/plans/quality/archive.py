"""Completeness and consistency checks for the report archive."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    date_add,
    date_sub,
    datediff,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    zip_with,
)

from epitally.functions import utc
from epitally.model import COUNTS, MEASURES
from epitally.operators import ordered
from epitally.operators.monotone import longest_non_decreasing
from epitally.operators.versions import REPORT_KEY, report_block, get_current_versions
from epitally.sources.inputs import read_table


def find_total_mismatches(reports: DataFrame) -> DataFrame:
    """Return each report and measure whose total is not the previous total plus the new count."""
    checks = [
        struct(
            lit(measure).alias("measure"),
            col("previous.report_time").alias("previous_time"),
            col(f"total_{measure}").alias("stated_total"),
            expr(f"previous.total_{measure} + new_{measure}").alias("expected_total"),
        )
        for measure in MEASURES
    ]
    mismatch_conditions = [
        check.stated_total != check.expected_total for check in checks
    ]
    mismatched_pairs = ordered.adjacent_pairs(
        get_current_versions(reports, *COUNTS).drop("report_id"),
        ["country_code"],
        "report_time",
        block=report_block(),
        where=reduce(lambda left, right: left | right, mismatch_conditions),
    )
    return (
        mismatched_pairs.select(*REPORT_KEY, inline(array(*checks)))
        .withColumn("difference", col("stated_total") - col("expected_total"))
        .filter("difference <> 0")
    )


def find_reporting_gaps(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each registered country's reporting gaps within the archive's date range."""
    days = reports.select("country_code", utc.day_of("report_time").alias("day"))
    reported = days.groupBy("country_code").agg(
        sort_array(collect_set("day")).alias("days")
    )
    # Sentinel dates just outside the date range capture leading and trailing gaps.
    start_pad = array(days.agg(date_sub(F.min("day"), 1)).scalar())
    end_pad = array(days.agg(date_add(F.max("day"), 1)).scalar())
    dates = coalesce("days", array())

    def build_gap(prev_day: Column, next_day: Column) -> Column:
        return struct(
            date_add(prev_day, 1).alias("gap_start"),
            date_sub(next_day, 1).alias("gap_end"),
            (datediff(next_day, prev_day) - 1).alias("gap_days"),
        )

    return (
        registry.join(reported, "country_code", "left")
        .withColumns(
            {"starts": concat(start_pad, dates), "ends": concat(dates, end_pad)}
        )
        .select("country_code", inline(zip_with("starts", "ends", build_gap)))
        .filter("gap_days > 0")
    )


def flag_monotonic_totals(reports: DataFrame) -> DataFrame:
    """Flag each country's longest non-decreasing subsequence of total cases as ``kept``."""
    totals = get_current_versions(reports, "total_confirmed").filter(
        "total_confirmed IS NOT NULL"
    )
    return longest_non_decreasing(
        totals, *REPORT_KEY, "total_confirmed", block=report_block()
    )


def check_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported totals that differ from the previous total plus the new count."""
    return find_total_mismatches(read_table(spark, data_dir, "country_reports"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a registered country sent no report."""
    reports = read_table(spark, data_dir, "country_reports")
    return find_reporting_gaps(reports, read_table(spark, data_dir, "country_registry"))


def repair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the fewest reports to drop so that no country's cumulative cases decrease."""
    return flag_monotonic_totals(read_table(spark, data_dir, "country_reports"))
