"""Per-country time series recurrences that Spark built-ins cannot compute in linear time."""

from bisect import bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def make_array_udf(function: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a function that takes Python lists as an Arrow UDF over array columns."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            function(*(scalar.as_py() for scalar in row))
            for row in zip(*columns, strict=True)
        ]
        return pa.array(results, arrow_type)

    return arrow_udf(apply, return_type)


def smooth_exponentially(values: Sequence[int], weight: float) -> list[float]:
    """Compute an exponential moving average with alpha ``weight``, seeded with the first value."""
    return list(
        accumulate(map(float, values), lambda acc, x: weight * x + (1 - weight) * acc)
    )


def last_at_most_half(days: Sequence[int], totals: Sequence[int]) -> list[int | None]:
    """For each day, find the latest prior day with a positive total at most half the current one."""
    # Monotonic stack: a day can never match again once a later day has an equal or lower total.
    candidate_days: list[int] = []
    candidate_totals: list[int] = []
    matched_days = []
    for day, total in zip(days, totals, strict=True):
        match_count = bisect_right(candidate_totals, total // 2)
        matched_days.append(candidate_days[match_count - 1] if match_count else None)
        insert_index = bisect_right(candidate_totals, total - 1)
        candidate_days[insert_index:], candidate_totals[insert_index:] = [day], [total]
    return matched_days
