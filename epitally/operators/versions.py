"""Deduplicate replayed and corrected rows by selecting the current version.

A *report* is identified by its country code and report time. Sources resend or correct it under a
higher id, and the version with the highest id is the *current* one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from epitally.functions import utc
from epitally.model import COUNTS, GLOBAL_CODE

REPORT_KEY = ("country_code", "report_time")


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the latest row for each key, ranked by the ``order`` columns.

    Each of ``extra_aggs`` is computed over all rows of the key and adds or replaces a column.

    Uses an aggregation rather than a window, so each task reduces its rows before the shuffle and
    a key with many versions causes no skew. The ``order`` columns must not be null, and rows with
    the same key and ``order`` values must be exact duplicates.
    """
    value_cols = [name for name in df.columns if name not in {*key, *extra_aggs}]
    sortable_row = struct(*order, *[name for name in value_cols if name not in order])
    # The aggregation sorts by key. Put timestamps first, since the input is nearly time-ordered.
    dtypes = dict(df.dtypes)
    latest = df.groupBy(*sorted(key, key=lambda name: dtypes[name] != "timestamp")).agg(
        F.max(sortable_row).alias("_row"),
        *[agg.alias(name) for name, agg in extra_aggs.items()],
    )
    return latest.select(*key, *[f"_row.{name}" for name in value_cols], *extra_aggs)


def as_reports(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Map feed records to the archived report schema, using the message id as ``report_id``."""
    return records.selectExpr(
        "message_id AS report_id",
        "country_code",
        "country_name",
        "extracted_timestamp AS report_time",
        *[f"country_{count_col} AS {count_col}" for count_col in COUNTS],
        *extra_cols,
    )


def filter_complete_keys(reports: DataFrame) -> DataFrame:
    """Keep reports with a non-null country code and report time."""
    return reports.filter("country_code IS NOT NULL AND report_time IS NOT NULL")


def get_current_versions(
    reports: DataFrame, *columns: str, **extra_aggs: Column
) -> DataFrame:
    """Return the id and ``columns`` of the highest-id version per country code and report time.

    ``extra_aggs`` are computed over all versions and may reference those columns.
    """
    versions = filter_complete_keys(reports).select(*REPORT_KEY, "report_id", *columns)
    return get_latest_per_key(versions, REPORT_KEY, ["report_id"], **extra_aggs)


def report_block() -> Column:
    """Return the report week, used as the block when ordering a country's current reports.

    Source timestamps have one-second precision and each has one current version, so a block holds
    at most 604,800 rows regardless of the country's report volume.
    """
    return utc.week_start("report_time")


def filter_countries(df: DataFrame) -> DataFrame:
    """Drop rows whose country code is null or is the code for global totals."""
    return df.filter(col("country_code") != GLOBAL_CODE)


def get_last_landed(
    lines: DataFrame, key: Sequence[str], columns: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return ``columns`` from the most recently landed line per key, dropping keys with nulls."""
    order = ("landed_at", "line_id")
    valid_lines = lines.select(*key, *columns, *order).dropna(subset=list(key))
    return get_latest_per_key(valid_lines, key, order, **extra_aggs).drop(*order)
