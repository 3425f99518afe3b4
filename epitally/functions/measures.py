"""Rates, sums and labels derived from the counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    lit,
    lower,
    replace,
    try_divide,
    when,
)


def or_zero(count: Column | str) -> Column:
    """Coalesce a null count to 0."""
    return coalesce(count, lit(0))


def sum_or_zero(count: Column | str) -> Column:
    """Sum a count column, treating nulls as 0."""
    return or_zero(F.sum(count))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return try_divide(numerator, denominator) * 100


def outcome_rate(outcome_col: str, confirmed_col: str) -> Column:
    """Return deaths or recoveries as a percentage of confirmed cases.

    The rate is 0 when there are no confirmed cases, even if the outcome count is null.
    """
    return when(col(confirmed_col) <= 0, 0.0).otherwise(
        percent(outcome_col, confirmed_col)
    )


def growth_rate(min_count: Column, max_count: Column) -> Column:
    """Return the percentage increase from a group's minimum count to its maximum."""
    return percent(max_count - min_count.cast("double"), min_count)


def slug(name: Column | str) -> Column:
    """Lowercase the name and replace spaces with hyphens, independently of the JVM locale."""
    lowercase_name = collate(lower(collate(name, "UNICODE")), "UTF8_BINARY")
    return replace(lowercase_name, lit(" "), lit("-"))
