"""Count the events within a time range of each query timestamp without a range join.

A range join emits M * N rows for a key with M query timestamps and N events. Instead, each query
timestamp becomes two boundary rows, at the start and end of its range, which are sorted together
with the events. Time is bucketed into spans as long as the range, so every range is a suffix of one
span plus a prefix of the next. Running totals go backwards for the suffix and forwards for the
prefix.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, shiftright

from epitally.functions import utc
from epitally.operators import ordered

# Bursts of events for one key are aggregated in blocks of 2 ** 20 microseconds, about a second.
_BLOCK_BITS = 20


def count_nearby_events(
    query_times: DataFrame, events: DataFrame, key: Sequence[str], seconds: int
) -> DataFrame:
    """Count events with an ``event_time`` within ``seconds`` of each distinct ``moment``, per key.

    Returns ``event_count`` and ``first_event``, which is null if no event is in range.
    """
    radius_us = seconds * utc.MICROS_PER_SECOND
    bounds = _expand_directions(
        query_times.select(*key, "moment").distinct(), "moment", radius_us
    )
    counts = events.groupBy(*key, "event_time").agg(count("*").alias("events"))
    instant = col("instant")
    window_cols = {
        "span": instant - pmod(instant, 2 * radius_us),
        "place": col("direction") * instant,
    }
    timeline = bounds.unionByName(
        _expand_directions(counts, "event_time", 0), allowMissingColumns=True
    )
    return (
        ordered.with_running_aggregates(
            timeline.withColumns(window_cols),
            [*key, "direction", "span"],
            "place",
            block=shiftright("place", _BLOCK_BITS),
            found=ordered.total("events"),
            earliest=ordered.least("event_time"),
        )
        .filter("moment IS NOT NULL")
        .groupBy(*key, "moment")
        .agg(
            F.sum("found").alias("event_count"), F.min("earliest").alias("first_event")
        )
    )


def _expand_directions(df: DataFrame, time_col: str, radius_us: int) -> DataFrame:
    """Emit each row twice: ``radius_us`` earlier for the backward scan, later for the forward."""
    start = f"unix_micros({time_col}) - {radius_us}"
    end = f"unix_micros({time_col}) + {radius_us}"
    return df.selectExpr(
        "*", f"stack(2, -1, {start}, 1, {end}) AS (direction, instant)"
    )
