"""Top-N selections in which each task keeps only its local top rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order``, with a 1-based rank in ``place``."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn("place", row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, group_col: str, order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group by ``order``, with a 1-based rank in ``place``."""
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= n)
