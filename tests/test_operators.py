"""Test skew-handling operators against brute force, forcing key splits on small inputs."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, compress, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    floor,
    size,
    spark_partition_id,
)

from epitally.operators import ordered
from epitally.operators.components import connected_components
from epitally.operators.heavy_hitters import update_summary, find_heavy_hitters
from epitally.operators.lookups import (
    fits_broadcast,
    with_continent,
    with_group_aggregates,
)
from epitally.operators.monotone import (
    compute_subsequence_lengths,
    longest_non_decreasing,
    backtrack_subsequence,
)
from epitally.operators.nearby import count_nearby_events
from epitally.operators.neighbours import nearest_neighbours
from epitally.operators.versions import get_latest_per_key
from epitally.plans.quality.archive import repair_totals
from epitally.sources.continents import iso_continents
from epitally.sources.inputs import read_table, stream_table
from tests.building import parse_utc, make_df
from tests.comparing import assert_same_rows, expected_table, to_sorted_tuples

SERIES_SCHEMA = "key string, position bigint, value bigint"
BLOCK_WIDTHS = [1, 7, 1000]


def random_series(values):
    """Map each key to a list of (position, value) pairs of varying length, with position gaps."""
    rng = random.Random(2)
    return {
        key: [
            (position, rng.choice(values))
            for position in sorted(rng.sample(range(300), length))
        ]
        for key, length in {"long": 150, "sparse": 20, "pair": 2, "": 1}.items()
    }


def make_series_df(spark, series):
    return make_df(
        spark,
        SERIES_SCHEMA,
        [(key, *point) for key in series for point in series[key][::-1]],
    )


def blocks(width):
    return floor(col("position") / width)


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_running_sums_accumulate_across_blocks(spark, width):
    series = random_series([None, -4, 0, 1, 9])
    df = make_series_df(spark, series)
    actual = ordered.with_running_aggregates(
        df, ["key"], "position", blocks(width), total=ordered.total("value")
    )
    assert to_sorted_tuples(actual.select("key", "position", "total")) == sorted(
        (key, position, total)
        for key, points in series.items()
        for (position, _), total in zip(
            points, accumulate(v or 0 for _, v in points), strict=True
        )
    )


def test_running_max_includes_rows_with_equal_sort_keys(spark):
    points = [
        point for points in random_series(range(1000)).values() for point in points
    ]
    df = make_df(spark, "position bigint, value bigint", points)
    actual = ordered.with_running_aggregates(
        df, [], "position", blocks(7), high=ordered.greatest("value")
    )
    assert to_sorted_tuples(actual.select("position", "high")) == sorted(
        (position, max(value for other, value in points if other <= position))
        for position, _ in points
    )


def test_quantile_blocks_split_dense_ranges_and_preserve_order(spark):
    positions = [*range(-(10**9), 10**9, 10**7), *range(1, 801)]
    df = make_df(spark, "position bigint", [(position,) for position in positions])
    block_ids = [
        block
        for _, block in to_sorted_tuples(
            ordered.with_quantile_blocks(df, col("position"), 100)
        )
    ]
    assert len(block_ids) == len(positions)
    assert block_ids == sorted(block_ids)
    assert max(Counter(block_ids).values()) <= 150


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_adjacent_pairs_span_block_boundaries(spark, width):
    series = random_series([None, 1, 2, 3])
    is_decrease = expr("value < previous.value")
    actual = ordered.adjacent_pairs(
        make_series_df(spark, series), ["key"], "position", blocks(width), is_decrease
    )
    assert to_sorted_tuples(
        actual.selectExpr("key", "previous.position AS before", "position")
    ) == sorted(
        (key, previous[0], current[0])
        for key, points in series.items()
        for previous, current in pairwise(points)
        if previous[1] and current[1] and current[1] < previous[1]
    )


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_run_length_encode_merges_runs_across_blocks(spark, width):
    series = random_series([1, 1, 1, 1, 2])
    expected = []
    for key, points in series.items():
        runs = [list(run) for _, run in groupby(points, key=lambda point: point[1])]
        for run, next_run in pairwise([*runs, [(None, None)]]):
            expected.append((key, run[0][0], run[0][1], len(run), next_run[0][0]))
    actual = ordered.run_length_encode(
        make_series_df(spark, series), ["key"], "position", blocks(width), "value"
    )
    assert to_sorted_tuples(actual) == sorted(expected)


def longest_monotonic_length(values):
    lengths = []
    for value in values:
        candidates = [
            length
            for length, other in zip(lengths, values, strict=False)
            if other <= value
        ]
        lengths.append(1 + max(candidates, default=0))
    return max(lengths)


@given(st.lists(st.integers(0, 9), min_size=1, max_size=40))
def test_backtracking_selects_a_longest_non_decreasing_subsequence(values):
    lengths = compute_subsequence_lengths(values, [])
    mask = backtrack_subsequence(lengths, max(lengths))
    subsequence = [
        value for value, is_selected in zip(values, mask, strict=True) if is_selected
    ]
    assert subsequence == sorted(subsequence)
    assert len(subsequence) == longest_monotonic_length(values)


@pytest.mark.parametrize("width", BLOCK_WIDTHS)
def test_longest_non_decreasing_is_exact_for_any_block_width(spark, configure, width):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    series = random_series(range(12))
    series["rising"] = [
        (position, position // 2 if position % 9 else 999) for position in range(140)
    ]
    series["falling"] = [(position, -position) for position in range(60)]
    series["interleaved"] = [
        (position, position % 3 * 20 + position) for position in range(150)
    ]
    series["in pieces"] = [
        (position, position // 14 * 13 - position % 14) for position in range(150)
    ]
    df = make_series_df(spark, series)
    actual = to_sorted_tuples(
        longest_non_decreasing(df, "key", "position", "value", blocks(width))
    )
    assert [row[:3] for row in actual] == sorted(
        (k, *point) for k in series for point in series[k]
    )
    for key, points in series.items():
        subsequence = [
            value
            for row_key, _, value, is_selected, _ in actual
            if row_key == key and is_selected
        ]
        assert subsequence == sorted(subsequence)
        assert len(subsequence) == longest_monotonic_length(
            [value for _, value in points]
        )
        assert {row[-1] for row in actual if row[0] == key} == {len(subsequence)}


@pytest.mark.parametrize("data", ["tiny_data", "awkward_data"])
def test_repaired_totals_keep_as_many_reports_as_possible(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = to_sorted_tuples(repair_totals(spark, data_dir))
    reports = expected_table("standing_reports", data_dir)
    totals = reports.select(
        ["country_code", "report_time", "total_confirmed"]
    ).drop_null()
    assert [row[:3] for row in actual] == to_sorted_tuples(totals)
    for _, group in groupby(actual, key=lambda row: row[0]):
        _, _, values, mask, counts = zip(*group, strict=True)
        subsequence = list(compress(values, mask))
        assert subsequence == sorted(subsequence)
        assert {*counts, len(subsequence)} == {longest_monotonic_length(values)}


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    chain = random.Random(3).sample(range(100, 140), 40)
    hub_edges = [(250, spoke) for spoke in range(200, 300)]
    edges = [*pairwise(chain), *hub_edges, (3, 2), (2, 1), (1, 3), (1, 3), (7, 7)]
    actual = connected_components(make_df(spark, "a bigint, b bigint", edges))
    components = [range(100, 140), range(200, 300), range(1, 4)]
    assert to_sorted_tuples(actual) == sorted(
        (node, nodes[0]) for nodes in components for node in nodes[1:]
    )


def test_count_nearby_events_matches_range_join(spark):
    rng = random.Random(4)

    def make_timestamp_rows(count, keys):
        seconds = [5 * rng.randrange(-20, 20) for _ in range(count)]
        return [
            (rng.choice(keys), parse_utc("1970-01-01") + timedelta(seconds=s))
            for s in seconds
        ]

    moments = make_timestamp_rows(80, "abc")
    events = make_timestamp_rows(40, "abd")
    actual = count_nearby_events(
        make_df(spark, "key string, moment timestamp", moments),
        make_df(spark, "key string, event_time timestamp", events),
        ["key"],
        seconds=10,
    )
    expected = []
    for key, moment in set(moments):
        nearby_times = [
            time
            for k, time in events
            if k == key and abs(time - moment).total_seconds() <= 10
        ]
        expected.append(
            (key, moment, len(nearby_times), min(nearby_times, default=None))
        )
    schema = "key string, moment timestamp, event_count bigint, first_event timestamp"
    assert_same_rows(actual, make_df(spark, schema, expected))


def test_heavy_hitters_stay_within_error_bound_across_batches(spark):
    rng, capacity = random.Random(5), 20
    schema = "key string, weight bigint"
    summary, exact_counts = make_df(spark, schema, []), Counter()
    for batch in range(5):
        rows = [(f"k{rng.randrange(200)}", rng.randrange(1, 30)) for _ in range(150)]
        rows += [("steady", 400), (f"burst{batch}", 200 + 1500 * (batch == 4))]
        for key, weight in rows:
            exact_counts[key] += weight
        merged = update_summary(summary, make_df(spark, schema, rows), capacity)
        summary = spark.createDataFrame(merged.toArrow())
        assert summary.count() <= capacity + 1

    counters = dict(summary.collect())
    assert counters.pop(None) == exact_counts.total()
    error_bound = exact_counts.total() / (capacity + 1)
    assert all(
        0 <= exact_counts[key] - counters.get(key, 0) <= error_bound
        for key in exact_counts
    )
    assert {"steady", "burst4"} == {
        row.key for row in find_heavy_hitters(summary, 0.1, capacity).collect()
    }


@pytest.mark.parametrize(
    ("points", "task_rows"), [(1, 40), (4, 40), (300, 1000), (300, 60)]
)
def test_nearest_neighbours_match_brute_force(spark, points, task_rows):
    vectors = np.random.default_rng(6).random((points, 5)) ** 3
    vectors[: points // 3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(str(index), vector.tolist()) for index, vector in enumerate(vectors)]
    df = spark.createDataFrame(rows, "id string, vector array<double>")
    actual = nearest_neighbours(df, 5, leaf_rows=40, task_rows=task_rows)
    similarities = vectors @ vectors.T
    neighbours_by_id = defaultdict(dict)
    for row in actual.orderBy("place").collect():
        assert row.id != row.neighbour
        assert row.similarity == pytest.approx(
            similarities[int(row.id), int(row.neighbour)]
        )
        neighbours_by_id[int(row.id)][row.neighbour] = row.similarity
    for index in range(points):
        top_similarities = sorted(np.delete(similarities[index], index), reverse=True)[
            :5
        ]
        assert list(neighbours_by_id[index].values()) == pytest.approx(top_similarities)


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_get_latest_per_key_preserves_nulls_in_latest_row(spark, kind):
    df = make_df(
        spark,
        SERIES_SCHEMA,
        [("a", 1, 5), ("a", 2, None), ("a", 2, None), (None, 3, 7)],
    )
    df = df.withColumn("value", col("value").cast(kind))
    actual = get_latest_per_key(df, ["key"], ["position"], versions=F.count("*"))
    assert to_sorted_tuples(
        actual.withColumn("value", col("value").cast("bigint"))
    ) == [
        (None, 3, 7, 1),
        ("a", 2, None, 3),
    ]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_join_splits_skewed_key_between_aggregations_on_same_key(
    spark, configure, broadcast_limit
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": broadcast_limit,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "greatest(id - 90000, 0) AS key", "id"
    )
    joined = with_group_aggregates(df, ["key"], F.sum("id").alias("total"))
    grouped = joined.withColumn("task", spark_partition_id()).groupBy("key", "total")
    actual = grouped.agg(F.sum("id"), size(collect_set("task"))).collect()
    assert all(total == id_sum for _, total, id_sum, _ in actual)
    assert min(actual)[-1] >= 4


def test_iso_lookup_matches_exact_codes_only(spark):
    codes = make_df(
        spark, "country_code string", [("AF",), ("NA",), ("af",), ("XK",), (None,)]
    )
    actual = dict(with_continent(codes, iso_continents(spark)).collect())
    assert actual == {
        "AF": "Asia",
        "NA": "Africa",
        "af": "Other",
        "XK": "Other",
        None: "Other",
    }
    lookup_rows = iso_continents(spark).collect()
    assert len(lookup_rows) == len(dict(lookup_rows)) == 176


def test_lookup_too_large_to_broadcast_returns_same_rows(
    spark, configure, tmp_path, awkward_data
):
    reports = read_table(spark, awkward_data, "country_reports")
    continents = read_table(spark, awkward_data, "continent_map")
    assert fits_broadcast(continents)
    broadcast_result = with_continent(reports, continents).toArrow()

    configure({"spark.sql.autoBroadcastJoinThreshold": "10"})
    assert not fits_broadcast(continents)
    assert_same_rows(with_continent(reports, continents), broadcast_result)
    stream = with_continent(
        stream_table(spark, awkward_data, "country_reports"), continents
    )
    writer = stream.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), broadcast_result)


def count_lookup_tasks(spark, data_dir, continents, checkpoint_dir):
    """Count the join tasks for each (country code, continent) pair in a stateful stream."""
    joined = with_continent(
        stream_table(spark, data_dir, "country_reports"), continents
    )
    tasks = joined.selectExpr(
        "country_code", "continent", "spark_partition_id()"
    ).groupBy(1, 2, 3)
    writer = tasks.count().writeStream.format("memory").trigger(availableNow=True)
    query = writer.start(
        outputMode="complete", queryName="tasks", checkpointLocation=str(checkpoint_dir)
    )
    query.awaitTermination()
    return Counter(row[:2] for row in spark.table("tasks").collect())


def test_stateful_stream_distributes_skewed_key_across_large_lookup_tasks(
    spark, configure, tmp_path, awkward_data
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10"})
    continents = read_table(spark, awkward_data, "continent_map")
    assert (
        count_lookup_tasks(spark, awkward_data, continents, tmp_path)["AA", "North"] > 4
    )
