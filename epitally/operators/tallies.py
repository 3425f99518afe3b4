"""Partial aggregates that can be stored, joined with a lookup table and merged.

A *tally* is a struct of a measure's sum, count, minimum and maximum. Pre-aggregating by country
code leaves one row per code, which removes skew on that key from downstream steps.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


class Aggregates(NamedTuple):
    """SQL templates for aggregating a measure, where ``{0}`` is the measure's column name."""

    total_sql: str
    count_sql: str
    least_sql: str
    greatest_sql: str
    rough_total_sql: str

    def total(self, measure: str) -> Column:
        """Return the sum. Overflow produces a null that propagates through later merges."""
        return expr(self.total_sql.format(measure))

    def mean(self, measure: str) -> Column:
        """Return the mean, which is available even if the exact sum overflows."""
        return expr(
            f"try_divide({self.rough_total_sql}, {self.count_sql})".format(measure)
        )

    def extremes(self, measure: str) -> tuple[Column, Column]:
        """Return the minimum and maximum."""
        return expr(self.least_sql.format(measure)), expr(
            self.greatest_sql.format(measure)
        )

    def tally(self, measure: str) -> Column:
        """Return all aggregates as one struct column named after the measure."""
        fields = (
            f"{sql} AS {field.removesuffix('_sql')}"
            for field, sql in self._asdict().items()
        )
        return expr(f"struct({', '.join(fields).format(measure)}) AS {measure}")


VALUE_AGGREGATES = Aggregates(
    "try_sum({0})", "count({0})", "min({0})", "max({0})", "sum(double({0}))"
)
MERGE_AGGREGATES = Aggregates(
    "if(bool_or({0}.total IS NULL AND {0}.count > 0), NULL, try_sum({0}.total))",
    "sum({0}.count)",
    "min({0}.least)",
    "max({0}.greatest)",
    "sum({0}.rough_total)",
)


def tally(
    df: DataFrame, key: Sequence[Column | str], measures: Sequence[str]
) -> DataFrame:
    """Compute the partial aggregates of each measure per key."""
    return df.groupBy(*key).agg(*map(VALUE_AGGREGATES.tally, measures))
