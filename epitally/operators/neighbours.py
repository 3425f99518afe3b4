"""Approximate nearest neighbours by cosine similarity, with a fixed comparison budget per vector.

Several random trees partition the vectors into small leaves, and each vector is compared with the
others in its leaves. Spark splits each tree's cells by random pivots until they fit in one task,
which splits them further by random projections (Dasgupta and Freund, STOC 2008). One pass over
two-hop neighbours then recovers most matches that every tree missed (Dong et al., WWW 2011).
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_min,
    array_position,
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    rint,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from epitally.operators.lookups import skew_aware_join, with_group_aggregates
from epitally.operators.ranking import top_n_per_group
from epitally.sources.workspace import materialize

_PIVOTS = 16


def nearest_neighbours(
    points: DataFrame,
    k: int,
    num_trees: int = 8,
    leaf_rows: int = 512,
    task_rows: int = 100_000,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each point.

    ``points`` must be materialized and have a string ``id`` and a unit ``vector``. Returns ``id``,
    ``neighbour``, their exact ``similarity`` and the rank ``place``. Increasing ``num_trees`` or
    ``leaf_rows`` improves recall.

    Only the first ``k + 1`` duplicates of a vector are searched. The rest can never rank in any
    point's top ``k``, and are assigned the first duplicates as their own neighbours.
    """
    if not 2 * k < leaf_rows <= task_rows:
        raise ValueError(
            "a leaf must hold over twice the count, and a task at least one leaf"
        )
    # Cast to single precision so vectors that differ only by rounding share a deduplication key.
    keyed = points.withColumn(
        "shape", col("vector").cast("array<float>").cast("string")
    )
    candidates = materialize(
        top_n_per_group(keyed, "shape", [asc("id")], k + 1), "points"
    )
    id_groups = candidates.groupBy("shape").agg(
        sort_array(collect_list("id")).alias("first_ids")
    )
    duplicate_matches = (
        skew_aware_join(
            keyed, id_groups.filter(size("first_ids") > k), ["shape"], "inner"
        )
        .filter(~array_contains("first_ids", col("id")))
        .select(
            "id", posexplode(F.slice("first_ids", 1, k)).alias("index", "neighbour")
        )
        .selectExpr("id", "neighbour", "1D AS similarity", "index + 1 AS place")
    )

    def search(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, 2 * k, leaf_rows)

    vectors = candidates.select("id", "vector")
    cells = _assign_cells(vectors, num_trees, task_rows, k + 1).groupBy("cell")
    leaf_matches = cells.applyInArrow(
        search, "id string, neighbour string, similarity double"
    )
    matches = materialize(_select_top_matches(leaf_matches, 2 * k), "neighbours")
    return _select_top_matches(
        matches.drop("place").union(_find_two_hop_matches(matches, vectors, k)), k
    ).union(duplicate_matches)


def _select_top_matches(matches: DataFrame, k: int) -> DataFrame:
    # Round so that duplicate vectors tie regardless of floating-point summation order.
    similarity = least(rint(F.max("similarity") * 1e12) / 1e12, lit(1.0))
    pairs = matches.repartition("id").groupBy("id", "neighbour")
    order = [desc("similarity"), asc("neighbour")]
    return top_n_per_group(pairs.agg(similarity.alias("similarity")), "id", order, k)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _assign_cells(
    vectors: DataFrame, num_trees: int, max_rows: int, min_rows: int
) -> DataFrame:
    """Assign each vector to one ``cell`` per tree.

    Given enough vectors, each cell has ``min_rows`` to ``max_rows`` rows. Oversized cells are split
    by nearest pivot. Undersized child cells are padded with ``min_rows`` vectors from their parent,
    so that even an outlier has enough candidates.
    """

    def sample_pivot(seed: int) -> Column:
        return min_by("vector", xxhash64("cell", "id", lit(seed)))

    def squared_distance(pivot: Column) -> Column:
        return _array_sum(zip_with("vector", pivot, lambda a, b: (a - b) * (a - b)))

    pending = vectors.withColumn(
        "cell", explode(sequence(lit(1).cast("long"), lit(num_trees)))
    )
    if vectors.count() <= max_rows:
        return pending
    finished = []
    while not pending.isEmpty():
        pivots = array(*map(sample_pivot, range(_PIVOTS))).alias("pivots")
        children = (
            with_group_aggregates(pending, ["cell"], pivots)
            .select(
                "id",
                "vector",
                "cell",
                transform("pivots", squared_distance).alias("distances"),
            )
            .withColumnRenamed("cell", "parent")
            .withColumn("nearest", array_position("distances", array_min("distances")))
            .selectExpr("id", "vector", "parent", "xxhash64(parent, nearest) AS cell")
        )
        children = materialize(children, "cells")
        with_sizes = with_group_aggregates(children, ["cell"], count("*").alias("size"))
        undersized = (
            with_sizes.filter(col("size") < min_rows)
            .select("parent", "cell")
            .distinct()
        )
        padding = top_n_per_group(
            children.drop("cell"), "parent", [asc("id")], min_rows
        )
        finished += [
            with_sizes.filter(col("size") <= max_rows),
            padding.join(undersized, "parent"),
        ]
        pending = with_sizes.filter(col("size") > max_rows).select(
            "id", "vector", "cell"
        )
    return reduce(
        DataFrame.union, [df.select("id", "vector", "cell") for df in finished]
    )


def _search_cell(cell: pa.Table, k: int, leaf_rows: int) -> pa.Table:
    """Bisect the cell by random projections and find each vector's top ``k`` within its leaf."""
    ids, indices = np.unique(cell["id"].to_numpy(), return_index=True)
    vectors = (
        cell["vector"]
        .take(indices)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(ids), -1)
    )
    rng = np.random.default_rng(abs(cell["cell"][0].as_py()))
    nodes, matches = [np.arange(len(ids))], []
    while nodes:
        members = nodes.pop()
        if len(members) > leaf_rows:
            pivot_a, pivot_b = vectors[rng.choice(members, 2, replace=False)]
            projection_order = np.argsort(
                vectors[members] @ (pivot_a - pivot_b), kind="stable"
            )
            nodes += map(np.sort, np.array_split(members[projection_order], 2))
            continue
        scores = vectors[members] @ vectors[members].T
        row_indices = np.arange(len(members))
        np.fill_diagonal(scores, -np.inf)
        for _ in range(min(k, len(members) - 1)):
            nearest = scores.argmax(axis=1)
            matches.append((members, members[nearest], scores[row_indices, nearest]))
            scores[row_indices, nearest] = -np.inf
    empty = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    queries, neighbours, similarities = map(
        np.concatenate, zip(empty, *matches, strict=True)
    )
    id_array = pa.array(ids, pa.string())
    return pa.table(
        {
            "id": id_array.take(queries),
            "neighbour": id_array.take(neighbours),
            "similarity": similarities,
        }
    )


def _find_two_hop_matches(matches: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Find new two-hop neighbours at least as similar as each vector's current k-th match."""
    second_hops = (
        skew_aware_join(
            matches, vectors.toDF("neighbour", "target"), ["neighbour"], "left"
        )
        .groupBy(col("id").alias("via"))
        .agg(collect_list(struct("neighbour", "target")).alias("onward"))
    )
    threshold = F.min(when(col("place") <= k, col("similarity"))).alias("bar")
    first_hops = (
        matches.groupBy("id")
        .agg(threshold, collect_list("neighbour").alias("known"))
        .join(vectors, "id", "left")
        .withColumn("via", explode("known"))
    )
    return (
        skew_aware_join(first_hops, second_hops, ["via"], "left")
        .select("id", "vector", "bar", "known", inline("onward"))
        .filter("id <> neighbour AND NOT array_contains(known, neighbour)")
        .withColumn(
            "similarity", _array_sum(zip_with("vector", "target", lambda a, b: a * b))
        )
        .filter("similarity >= bar")
        .select("id", "neighbour", "similarity")
    )
