"""Running aggregates per continent and window, for streams that never drop late records.

Each batch is pre-aggregated by country code and window before the continent join. This reduces a
hot key to a few rows, regardless of when the skew appears or how large the lookup table is. The
state table has one row per continent and window, so its size is bounded by the time range covered.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, lit

from epitally.functions import utc
from epitally.operators.lookups import with_continent
from epitally.operators.tallies import MERGE_AGGREGATES, tally
from epitally.sources.snapshots import SnapshotTable, get_batch_progress
from epitally.sources.topics import BatchId

_EVENT_TIME_COLUMN = "extracted_timestamp"


class ContinentAggregates:
    """Running aggregates of ``measures`` over ``days``-day windows, stored at ``path``."""

    def __init__(
        self, continents: DataFrame, path: str, days: int, measures: Sequence[str]
    ):
        self._table = SnapshotTable(continents.sparkSession, path)
        self._continents = continents
        self._days = days
        self._measures = measures

    def add(self, records: DataFrame, batch_id: BatchId) -> DataFrame:
        """Merge a batch unless it has already been applied, and return all current aggregates.

        Each row's timestamp is its window start. ``changed`` flags the rows this batch updated.
        """
        if not self._table.has(batch_id):
            window = utc.window_start(_EVENT_TIME_COLUMN, self._days).alias(
                _EVENT_TIME_COLUMN
            )
            country_aggs = tally(
                records.dropna(subset=_EVENT_TIME_COLUMN),
                ["country_code", window],
                self._measures,
            )
            aggs = with_continent(country_aggs, self._continents).drop("country_code")
            aggs = aggs.withColumn("changed", lit(True))
            if self._table.version:
                aggs = aggs.unionByName(
                    self._table.read().withColumn("changed", lit(False))
                )
            merged = aggs.groupBy("continent", _EVENT_TIME_COLUMN).agg(
                *map(MERGE_AGGREGATES.tally, self._measures),
                bool_or("changed").alias("changed")
            )
            self._table.replace(merged, get_batch_progress(batch_id))
        return self._table.read()
