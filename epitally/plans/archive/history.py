"""Track changes to reports, country names and country codes over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, max_by, min_by, struct, width_bucket

from epitally.functions.measures import or_zero
from epitally.model import COUNTS
from epitally.operators import ordered
from epitally.operators.components import connected_components
from epitally.operators.lookups import skew_aware_join, with_group_aggregates
from epitally.operators.versions import (
    REPORT_KEY,
    filter_complete_keys,
    report_block,
    get_current_versions,
)
from epitally.sources.inputs import read_table
from epitally.sources.workspace import materialize

# Target rows per block when splitting a report's id range. Each block is processed by one task.
_ROWS_PER_BLOCK = 100_000


def find_revised_reports(reports: DataFrame) -> DataFrame:
    """Return the reports whose counts changed between consecutive versions."""
    counts_df = filter_complete_keys(reports).select(
        *REPORT_KEY, "report_id", struct(*COUNTS).alias("counts")
    )
    # Few reports have multiple versions, and only those need sorting.
    resent_keys = (
        counts_df.groupBy(*REPORT_KEY)
        .agg(
            F.min("report_id").alias("first_id"),
            F.max("report_id").alias("last_id"),
            ceil(count("*") / _ROWS_PER_BLOCK).alias("blocks"),
        )
        .filter("first_id < last_id")
    )
    block = or_zero(width_bucket("report_id", "first_id", "last_id", "blocks"))
    resent_reports = skew_aware_join(counts_df, resent_keys, REPORT_KEY, "inner")
    versions = resent_reports.select(
        *counts_df.columns, block.alias("block")
    ).distinct()
    return (
        ordered.run_length_encode(
            versions, REPORT_KEY, "report_id", col("block"), "counts"
        )
        .groupBy(*REPORT_KEY)
        .agg(
            F.sum("run_length").alias("version_count"),
            (count("*") - 1).alias("revision_count"),
            min_by("counts.new_confirmed", "run_start").alias("first_cases"),
            max_by("counts.new_confirmed", "run_start").alias("last_cases"),
        )
        .filter("revision_count > 0")
        .withColumn("case_change", col("last_cases") - col("first_cases"))
    )


def build_name_history(reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history per country code. The latest row has a null ``valid_to``."""
    named = get_current_versions(reports, "country_name").filter(
        col("country_name") != ""
    )
    periods = ordered.run_length_encode(
        named, ["country_code"], "report_time", report_block(), "country_name"
    )
    return periods.selectExpr(
        "country_code",
        "run_start AS valid_from",
        "next_start AS valid_to",
        "country_name",
        "run_length AS report_count",
    )


def group_connected_codes(reports: DataFrame) -> DataFrame:
    """Find connected components of codes linked by shared names, keyed by their smallest code."""
    aliases = materialize(
        reports.filter("country_code <> '' AND country_name <> ''")
        .select("country_code", "country_name")
        .distinct(),
        "aliases",
    )
    # Link each code to the smallest code with the same name to avoid generating all pairs.
    edges = with_group_aggregates(
        aliases, ["country_name"], F.min("country_code").alias("smallest")
    )
    roots = connected_components(edges.select("country_code", "smallest"))
    members = (
        aliases.selectExpr("country_code AS node", "country_code AS root")
        .union(roots)
        .groupBy(col("node").alias("country_code"))
        .agg(F.min("root").alias("group_code"))
    )
    with_sizes = with_group_aggregates(
        members, ["group_code"], count("*").alias("group_size")
    )
    return with_sizes.select("country_code", "group_code", "group_size")


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports corrected by their sources, with the change in new cases."""
    return find_revised_reports(read_table(spark, data_dir, "country_reports"))


def country_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's name history. A name change splits a country's windowed results."""
    return build_name_history(read_table(spark, data_dir, "country_reports"))


def country_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes that identify the same country across renames, code changes and misspellings."""
    return group_connected_codes(read_table(spark, data_dir, "country_reports"))
