"""Order-dependent operations that never put all rows of a key into one task.

A window partitioned by key alone sorts the busiest key on a single core. These operators cut each
key's rows into *blocks*, work inside the blocks in parallel, and then connect the blocks using at
most two rows from each. The caller supplies ``block``: an expression that is never null and never
decreases along ``order``, such as the week of a time, or the column that ``with_even_blocks`` adds.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from epitally.functions.measures import or_zero

# The bounds of even blocks go to every task, so their number is bounded.
_MAX_QUANTILE_BLOCKS = 10_000


class MergeableAggregate(NamedTuple):
    """An aggregate of a column, with the function that combines its values for two sets of rows."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def total(column: str) -> MergeableAggregate:
    """The sum, to which nulls add 0."""
    return MergeableAggregate(
        column, F.sum, lambda left, right: or_zero(left) + or_zero(right)
    )


def greatest(column: str) -> MergeableAggregate:
    """The maximum."""
    return MergeableAggregate(column, F.max, F.greatest)


def least(column: str) -> MergeableAggregate:
    """The minimum."""
    return MergeableAggregate(column, F.min, F.least)


def with_quantile_blocks(
    rows: DataFrame, position: Column, block_rows: int = 20_000
) -> DataFrame:
    """Add to stored rows a ``block`` cut at quantiles of a number, however that is distributed."""
    count = min(_MAX_QUANTILE_BLOCKS, rows.count() // block_rows)
    if count < 2:
        return rows.withColumn("block", lit(0))
    cutter = QuantileDiscretizer(
        numBuckets=count,
        relativeError=0.25 / count,
        inputCol="_position",
        outputCol="block",
    )
    placed = rows.withColumn("_position", position)
    blocked = cutter.fit(placed).transform(placed)
    return blocked.select(*rows.columns, col("block").cast("int"))


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: str,
    block: Column,
    **folds: MergeableAggregate,
) -> DataFrame:
    """Add each fold over the key's rows up to the row's ``order``, including those that tie.

    The key must not be null.
    """
    # The join would infer these filters for one side only, and the sides could then share no work.
    blocked = rows.withColumn("_block", block)
    for name in (*key, "_block"):
        blocked = blocked.filter(col(name).isNotNull())
    earlier = (
        Window.partitionBy(*key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = (
        blocked.groupBy(*key, "_block")
        .agg(*[fold.aggregate(fold.column).alias(name) for name, fold in folds.items()])
        .withColumns(
            {name: fold.aggregate(name).over(earlier) for name, fold in folds.items()}
        )
    )
    so_far = _block_window(key, order).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    combined = {
        name: fold.combine(col(name), fold.aggregate(fold.column).over(so_far))
        for name, fold in folds.items()
    }
    return (
        blocked.join(carried, [*key, "_block"], "left")
        .withColumns(combined)
        .drop("_block")
    )


def adjacent_pairs(
    rows: DataFrame, key: Sequence[str], order: str, block: Column, where: Column
) -> DataFrame:
    """The rows that meet ``where`` together with the row of their key just before them.

    That row is added as the struct ``previous``. ``order`` must be unique within a key. Only
    matches and the two edge rows of each block take part in the second shuffle.
    """
    row = struct(*[name for name in rows.columns if name not in key])
    in_block = _block_window(key, order)
    is_edge = lag(order).over(in_block).isNull() | lead(order).over(in_block).isNull()
    return (
        rows.withColumn("_block", block)
        .withColumns({"previous": lag(row).over(in_block), "_lane": _lane(is_edge)})
        .filter(col("_lane").isNull() | where)
        .withColumn(
            "previous", coalesce("previous", lag(row).over(_lane_window(key, order)))
        )
        .filter(col("previous").isNotNull() & where)
        .drop("_block", "_lane")
    )


def run_length_encode(
    rows: DataFrame, key: Sequence[str], order: str, block: Column, value: str
) -> DataFrame:
    """One row per longest run of a key's consecutive rows that have the same ``value``.

    Gives the key, the value, ``run_start``, ``run_length`` and ``next_start``, which is null for a
    key's last run. ``order`` must be unique within a key and ``value`` must not be null.
    """
    in_block = _block_window(key, order)
    whole_block = in_block.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_position = coalesce(lead("_position").over(in_block), col("_size") + 1)
    pieces = (
        rows.select(*key, order, value, block.alias("_block"))
        .select(
            "*",
            row_number().over(in_block).alias("_position"),
            F.count("*").over(whole_block).alias("_size"),
            lag(value).over(in_block).eqNullSafe(col(value)).alias("_continues"),
        )
        .filter("NOT _continues")
        .select(
            "*",
            (next_position - col("_position")).alias("_length"),
            lead(order).over(in_block).alias("_next"),
        )
        .withColumn("_lane", _lane(expr("_position = 1 OR _next IS NULL")))
    )
    # Only the first piece of a block can continue a run: that of the last piece before it.
    in_lane = _lane_window(key, order)
    continues = (col("_position") == 1) & lag(value).over(in_lane).eqNullSafe(
        col(value)
    )
    return (
        pieces.withColumns(
            {
                "_continues": continues,
                "_next": coalesce("_next", lead(order).over(in_lane)),
            }
        )
        .withColumn(
            "run_start", F.max(when(~col("_continues"), col(order))).over(in_lane)
        )
        .groupBy(*key, "_lane", "run_start", value)
        .agg(
            F.sum("_length").alias("run_length"),
            max_by("_next", order).alias("next_start"),
        )
        .drop("_lane")
    )


def _block_window(key: Sequence[str], order: str) -> WindowSpec:
    return Window.partitionBy(*key, "_block").orderBy(order)


def _lane(is_edge: Column) -> Column:
    """The edge rows of all of a key's blocks share the null lane; others stay with their block."""
    return when(~is_edge, col("_block"))


def _lane_window(key: Sequence[str], order: str) -> WindowSpec:
    return Window.partitionBy(*key, "_lane").orderBy(order)
