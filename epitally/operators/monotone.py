"""Compute the exact longest non-decreasing subsequence of each key's series in O(n log n).

Each series is sorted and packed into pages in parallel. It is then split into independent segments
at page boundaries where no earlier value exceeds a later one. The recurrence within a segment is
inherently sequential, so one task streams over its pages twice. The forward pass computes the
length of the longest subsequence ending at each value (patience sorting). It stores only the
smallest tail value for each length, which takes 8 bytes per kept row. The backward pass
reconstructs the subsequence by selecting the last row of each length, from longest to shortest.
"""

from array import array
from bisect import bisect_right
from collections.abc import Iterator, MutableSequence, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    arrays_zip,
    collect_list,
    count_if,
    desc,
    inline,
    size,
    sort_array,
    struct,
)

from epitally.operators.lookups import with_group_aggregates
from epitally.sources.workspace import materialize, staged

_PIECE_KEY = ("key", "piece")


def longest_non_decreasing(
    df: DataFrame, key: str, order: str, value_col: str, block: Column
) -> DataFrame:
    """Flag as ``kept`` the rows in a longest non-decreasing subsequence per key, along ``order``.

    Returns the key, order and value columns, ``kept`` and the subsequence length ``kept_count``.
    ``order`` must be unique within a key. ``block`` groups rows into pages and has the same
    requirements as in ``ordered.with_running_aggregates``.
    """
    points = df.select(key, order, value_col, block).toDF(
        "key", "order", "value", "block"
    )
    pages = (
        points.groupBy("key", "block")
        .agg(sort_array(collect_list(struct("order", "value"))).alias("points"))
        .selectExpr("key", "block", "points.order AS orders", "points.value AS values")
        .withColumns({"lowest": array_min("values"), "highest": array_max("values")})
    )
    with staged(pages) as staged_df:
        segments = staged_df.drop("lowest", "highest").join(
            _pieces(staged_df), ["key", "block"]
        )
        schema_ddl = segments.schema.toDDL()
        solved = (
            segments.repartition(*_PIECE_KEY)
            .sortWithinPartitions(*_PIECE_KEY, "block")
            .mapInArrow(_forward, f"{schema_ddl}, lengths array<long>, longest long")
            .sortWithinPartitions(*_PIECE_KEY, desc("block"))
            .mapInArrow(_run_backward_pass, f"{schema_ddl}, kept array<boolean>")
        )
        flagged = materialize(solved, "chains")
    kept_count = F.sum(size(array_remove("kept", False))).alias("kept_count")
    return (
        with_group_aggregates(flagged, ["key"], kept_count)
        .select("key", inline(arrays_zip("orders", "values", "kept")), "kept_count")
        .toDF(key, order, value_col, "kept", "kept_count")
    )


def _pieces(pages: DataFrame) -> DataFrame:
    """Assign each page a segment id, ``piece``, using only the per-page min and max values."""
    window = Window.partitionBy("key").orderBy("block")
    prefix_max = F.max("highest").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    suffix_min = F.min("lowest").over(Window.partitionBy("key").orderBy(desc("block")))
    return pages.withColumn("is_cut", prefix_max <= suffix_min).select(
        "key", "block", count_if("is_cut").over(window).alias("piece")
    )


def compute_subsequence_lengths(
    values: Sequence[int], tails: MutableSequence[int]
) -> list[int]:
    """Return the length of the longest non-decreasing subsequence ending at each value.

    ``tails`` holds the smallest tail value seen so far for each length and is updated in place.
    """
    lengths = []
    for value in values:
        index = bisect_right(tails, value)
        if index == len(tails):
            tails.append(value)
        else:
            tails[index] = value
        lengths.append(index + 1)
    return lengths


def backtrack_subsequence(lengths: Sequence[int], target_length: int) -> list[bool]:
    """Scan backwards, flagging the first row of ``target_length``, then of each shorter length."""
    mask = [False] * len(lengths)
    for index in reversed(range(len(lengths))):
        if lengths[index] == target_length:
            mask[index] = True
            target_length -= 1
    return mask


def _iter_pages(
    batch: pa.RecordBatch, column: str
) -> Iterator[tuple[tuple, list[int]]]:
    """Yield each page's segment key and ``column`` values, unpacking one page at a time."""
    segments = zip(*(batch[name].to_pylist() for name in _PIECE_KEY), strict=True)
    for segment, page in zip(segments, batch[column], strict=True):
        yield segment, page.values.to_numpy().tolist()


def _forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_segment, tails = None, array("q")
    for batch in batches:
        lengths = array("q")
        offsets = [0]
        max_lengths = []
        for segment, values in _iter_pages(batch, "values"):
            if segment != current_segment:
                current_segment, tails = segment, array("q")
            lengths.extend(compute_subsequence_lengths(values, tails))
            offsets.append(len(lengths))
            max_lengths.append(len(tails))
        flat = pa.Array.from_buffers(
            pa.int64(), len(lengths), [None, pa.py_buffer(lengths)]
        )
        with_lengths = batch.append_column(
            "lengths", pa.ListArray.from_arrays(offsets, flat)
        )
        yield with_lengths.append_column("longest", pa.array(max_lengths, pa.int64()))


def _run_backward_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_segment, target_length = None, 0
    for batch in batches:
        masks = []
        max_lengths = batch["longest"].to_pylist()
        for index, (segment, lengths) in enumerate(_iter_pages(batch, "lengths")):
            if segment != current_segment:
                current_segment = segment
                target_length = max_lengths[index]
            masks.append(backtrack_subsequence(lengths, target_length))
            target_length -= sum(masks[-1])
        pages = batch.drop_columns(["lengths", "longest"])
        yield pages.append_column("kept", pa.array(masks, pa.list_(pa.bool_())))
