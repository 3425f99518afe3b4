"""An exact similarity join within regions, by recursive Voronoi partitioning.

Jaccard distance is a metric, and two sets are linked if they are within a radius ``r``.
The method follows Jacox and Samet, "Metric Space Similarity Joins" (TODS 2008), and Silva and Reed,
"Exploiting MapReduce-based Similarity Joins" (SIGMOD 2012).

A region has *queries* (the ``seeker`` column) and *candidates* (the ``partner`` column), and a set
may be both. The join must find every link from a query to a candidate. A few queries are chosen as
pivots and compared with all members. Every other query is assigned to the Voronoi cell of its
nearest pivot. By the triangle inequality it can only link to a candidate that is at most ``2r``
farther from this pivot than from the candidate's own nearest one, so that window of candidates is
replicated to the cell. Each cell becomes a new region. Regions are split by Spark while they are
far too large for a task, and then locally within tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.llm.corpus import stored
from epitally.llm.words import mix64, concat_ranges
from epitally.operators.lookups import skew_aware_join, with_group_aggregates

# Keeps floating-point error from narrowing a window. The link test itself uses integer arithmetic.
_EPSILON = 1e-9

# Fixed overhead per set, in shingles, which bounds the number of small sets in a task.
_SET_WEIGHT = 500

# Each row is either a link from ``set_id`` to ``other`` or a cell assignment.
_OUTPUT_SCHEMA = pa.schema(
    {
        "region": pa.int64(),
        "cell": pa.int64(),
        "set_id": pa.int64(),
        "other": pa.int64(),
        "n_shingles": pa.int64(),
        "seeker": pa.bool_(),
        "partner": pa.bool_(),
    }
)


@dataclass(frozen=True)
class JoinConfig:
    """Similarity threshold and partitioning settings. Only ``percent`` affects results."""

    percent: int = 80
    pivots: int = 8
    # Maximum shingles per task, applied separately to queries and candidates.
    task_shingles: int = 1_000_000
    # Maximum split depth. A region that is still too large is hash-partitioned into tiles.
    splits: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.pivots > 0 and self.task_shingles > 0):
            raise ValueError(
                "percent must lie from 1 to 100; pivots and task size be positive"
            )

    def is_link(self, overlap: Column | np.ndarray, size_sum: Column | np.ndarray):
        """Test the Jaccard threshold, given two sets' intersection size and summed sizes."""
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def tasks_for(self, has_role: Column) -> Column:
        """Return an aggregate for the number of tasks a region's members with this role need."""
        weight = F.sum(when(has_role, col("n_shingles") + _SET_WEIGHT))
        return least(ceil(weight / self.task_shingles), count_if(has_role))


class Tile:
    """The subset of a region's members processed by one task."""

    def __init__(self, table: pa.Table, config: JoinConfig, all_links: bool):
        table = table.sort_by("set_id")
        self._space, self._all_links = config, all_links
        self.ids = table["set_id"].to_numpy()
        self.sizes = table["n_shingles"].to_numpy()
        self.is_seeker, self.is_partner, self.is_pivot = (
            table[role].to_numpy() for role in ("seeker", "partner", "pivot")
        )
        encoded = table["shingles"].combine_chunks().flatten().dictionary_encode()
        self._shingles = encoded.indices.to_numpy().astype(np.int64)
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._in_pivot = np.zeros(len(encoded.dictionary), bool)
        self._component = np.arange(len(self.ids))
        self.links = [np.empty((2, 0), np.int64)]

    def join(self) -> None:
        """Find the tile's links by splitting it until no query is left to compare."""
        regions = [(np.arange(len(self.ids)), self.is_seeker, self.is_partner)]
        while regions:
            members, is_query, is_candidate = regions.pop()
            if (
                is_query.any()
                and is_candidate.any()
                and np.ptp(self._component[members])
            ):
                pivots = np.flatnonzero(is_query)[: self._space.pivots]
                regions += self.split(members, is_query, is_candidate, pivots).values()

    def split(
        self,
        members: np.ndarray,
        is_query: np.ndarray,
        is_candidate: np.ndarray,
        pivots: np.ndarray,
    ) -> dict[int, tuple[np.ndarray, ...]]:
        """Record the pivots' links, and return the members and role masks of each cell.

        Each Voronoi cell yields two regions: a core of queries linked to the pivot, and the rest.
        """
        distances, linked = self._compare(members, pivots)
        diameter = 2 * (1 - self._space.percent / 100) + _EPSILON
        min_distance = distances.min(axis=0)
        tie_breakers = (
            mix64((self.ids[members] ^ self.ids[members[pivots], None]).view(np.uint64))
            | 1
        )
        nearest_pivot = np.where(distances == min_distance, tie_breakers, 0).argmax(
            axis=0
        )
        nearest_pivot[pivots] = -1
        cells = {}
        for pivot_index, (distance, in_core) in enumerate(
            zip(distances, linked, strict=True)
        ):
            is_assigned = is_query & (nearest_pivot == pivot_index)
            in_window = (
                is_candidate
                & (nearest_pivot >= 0)
                & (distance <= min_distance + diameter)
            )
            # Two sets in the core are already connected through the pivot, linked or not.
            near_core = (
                in_window & (distance <= diameter) & (self._all_links | ~in_core)
            )
            for cell, queries, candidates in (
                (2 * pivot_index, is_assigned & in_core, near_core),
                (2 * pivot_index + 1, is_assigned & ~in_core, in_window),
            ):
                # A cell's queries and candidates may come from different tiles of the region.
                if (in_cell := queries | candidates).any():
                    cells[cell] = (
                        members[in_cell],
                        queries[in_cell],
                        candidates[in_cell],
                    )
        return cells

    def _compare(
        self, members: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Record the pivots' links, and return the pivot-to-member distances and link mask."""
        sizes = self.sizes[members]
        shingles = self._shingles[concat_ranges(self._starts[members], sizes)]
        starts = np.cumsum(sizes) - sizes
        overlaps = np.empty((len(pivots), len(members)), np.int64)
        for row, pivot in enumerate(pivots):
            pivot_shingles = shingles[starts[pivot] : starts[pivot] + sizes[pivot]]
            self._in_pivot[pivot_shingles] = True
            overlaps[row] = np.add.reduceat(
                self._in_pivot.take(shingles), starts, dtype=np.int64
            )
            self._in_pivot[pivot_shingles] = False
        size_sums = sizes + sizes[pivots, None]
        linked = self._space.is_link(overlaps, size_sums)
        for pivot, is_linked in zip(members[pivots], linked, strict=True):
            self._note_links(pivot, members[is_linked])
        return 1 - overlaps / (size_sums - overlaps), linked

    def _note_links(self, pivot: int, neighbours: np.ndarray) -> None:
        neighbours = neighbours[self._component[neighbours] != self._component[pivot]]
        if not self._all_links:
            components, first_indices = np.unique(
                self._component[neighbours], return_index=True
            )
            self._component[np.isin(self._component, components)] = self._component[
                pivot
            ]
            neighbours = neighbours[first_indices]
        self.links.append(
            self.ids[np.array([np.full_like(neighbours, pivot), neighbours])]
        )


def join_regions(
    members: DataFrame, sets: DataFrame, config: JoinConfig, all_links: bool
) -> DataFrame:
    """Return the links (``set_id``, ``other``) from queries to candidates in the same region.

    ``members`` has ``region``, ``set_id``, ``n_shingles``, ``seeker`` and ``partner``, and ``sets``
    has the ``shingles`` of each ``set_id``. Unless ``all_links`` is set, a link may be omitted when
    its two sets are already connected. The result may contain duplicates and other valid links.
    """

    def process_group(table: pa.Table) -> pa.Table:
        results = _process_tile(
            Tile(table, config, all_links), table["region"][0].as_py()
        )
        return pa.concat_tables(
            [_OUTPUT_SCHEMA.empty_table(), *results], promote_options="default"
        )

    links = []
    for depth in range(config.splits + 1):
        tiles = _assign_tiles(members, config, may_split=depth < config.splits)
        with_shingles = skew_aware_join(
            tiles, sets.select("set_id", "shingles"), ["set_id"], "left"
        )
        output = with_shingles.groupBy("region", "tile").applyInArrow(
            process_group, from_arrow_schema(_OUTPUT_SCHEMA)
        )
        output = stored(output, "regions")
        links.append(output.where("cell IS NULL").select("set_id", "other"))
        members = output.dropna(subset="cell").withColumn(
            "region", xxhash64("region", "cell")
        )
        if members.isEmpty():
            break
    return reduce(DataFrame.union, links)


def _process_tile(tile: Tile, region: int) -> Iterator[pa.Table]:
    """Split a tile by its region's pivots if it has any; otherwise join it locally."""
    if tile.is_pivot.any():
        all_members = np.arange(len(tile.ids))
        pivots = np.flatnonzero(tile.is_pivot)
        cells = tile.split(all_members, tile.is_seeker, tile.is_partner, pivots)
        for cell, (members, is_query, is_candidate) in cells.items():
            yield pa.table(
                {
                    "region": np.full_like(members, region),
                    "cell": np.full_like(members, cell),
                    "set_id": tile.ids[members],
                    "n_shingles": tile.sizes[members],
                    "seeker": is_query,
                    "partner": is_candidate,
                }
            )
    else:
        tile.join()
    yield pa.table(list(np.hstack(tile.links)), names=["set_id", "other"])


def _assign_tiles(members: DataFrame, config: JoinConfig, may_split: bool) -> DataFrame:
    """Assign each region's members to tiles of bounded size.

    Queries are hashed to the rows of a grid and candidates to its columns, so each query-candidate
    pair shares one tile. If that would replicate a candidate more often than a split can, the
    region is split instead: each member goes to one tile and the pivots are replicated to all.
    """

    def index_range(count: Column) -> Column:
        return sequence(lit(0), count - 1)

    is_query, is_candidate, n_rows, n_cols = map(
        col, ("seeker", "partner", "rows", "columns")
    )
    sample_keys = (
        when(is_query, xxhash64("set_id", lit(seed))) for seed in range(config.pivots)
    )
    with_region_stats = with_group_aggregates(
        members,
        ["region"],
        config.tasks_for(is_query).alias("rows"),
        config.tasks_for(is_candidate).alias("columns"),
        array(*(min_by("set_id", key) for key in sample_keys)).alias("pivots"),
    ).where((n_rows > 0) & (n_cols > 0))

    member_hash = xxhash64("region", "set_id")
    row = pmod(member_hash, n_rows)
    column = pmod(member_hash, n_cols)
    tile = col("tile")
    should_split = lit(may_split) & (n_rows > 2 * config.pivots)
    is_pivot = should_split & array_contains("pivots", col("set_id"))
    row_tiles = when(
        is_query, transform(index_range(n_cols), lambda j: row * n_cols + j)
    )
    column_tiles = when(
        is_candidate, transform(index_range(n_rows), lambda i: i * n_cols + column)
    )
    assigned_tiles = (
        when(is_pivot, index_range(n_rows + n_cols))
        .when(should_split, array(pmod(member_hash, n_rows + n_cols)))
        .otherwise(
            coalesce(array_union(row_tiles, column_tiles), row_tiles, column_tiles)
        )
    )
    return with_region_stats.withColumn("tile", explode(assigned_tiles)).select(
        "region",
        "tile",
        "set_id",
        "n_shingles",
        (is_query & (should_split | (floor(tile / n_cols) == row))).alias("seeker"),
        (is_candidate & (should_split | (tile % n_cols == column))).alias("partner"),
        is_pivot.alias("pivot"),
    )
