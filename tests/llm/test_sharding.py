"""Tests for slot table balance and stability, and for shard write/read round trips."""

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from epitally.llm.corpus import read_corpus
from epitally.llm.sharding import (
    build_slot_table,
    find_reassigned_rows,
    place,
    sharded_documents,
    write_shards,
)
from tests.comparing import to_sorted_tuples
from tests.llm.building import documents, make_edge_case_rows, with_conflicting_columns


def test_slot_table_matches_naive_round_robin_over_preference_lists():
    def get_preference_list(shard):
        offset, step = (xxhash.xxh64_intdigest(b"%d" % shard, seed) for seed in (1, 2))
        return [(offset + i * (step % 30 + 1)) % 31 for i in range(31)]

    shards, shard_by_slot = [2, 5, 7, 11], {}
    for turn in range(31):
        shard = shards[turn % len(shards)]
        shard_by_slot[
            next(
                slot for slot in get_preference_list(shard) if slot not in shard_by_slot
            )
        ] = shard
    assert build_slot_table(shards[::-1], 31).tolist() == [
        shard_by_slot[slot] for slot in range(31)
    ]


def test_slot_counts_are_proportional_to_shard_weights():
    assert np.ptp(np.bincount(build_slot_table(range(100)))) <= 1
    assert np.bincount(build_slot_table({0: 1, 1: 3}, 10007)) == pytest.approx(
        [2502, 7505], abs=1
    )


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = build_slot_table(range(64))
    after = build_slot_table(range(1, 64))
    assert np.mean((before != after) & (before != 0)) < 0.01


@pytest.mark.parametrize(
    ("shards", "slots"), [([], 7), ([1], 8), (range(9), 7), ({1: 0}, 7)]
)
def test_rejects_invalid_slot_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_edge_case_rows_round_trip_through_assigned_shards(spark, tmp_path, capsys):
    slot_table = build_slot_table(range(5), 503)
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    sharded_df = place(
        docs_df.withColumns({"slot": lit("old"), "shard": lit("old")}), slot_table
    )
    sharded_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    written_df = write_shards(sharded_df, f"{tmp_path}/shards")
    assert to_sorted_tuples(written_df.select(docs_df.columns)) == to_sorted_tuples(
        docs_df
    )
    for doc_id, slot, shard in (
        written_df.select("doc_id", "slot", "shard").dropna().collect()
    ):
        assert (
            slot
            == int.from_bytes(xxhash.xxh64_digest(b"%d" % doc_id, 42), signed=True)
            % 503
        )
        assert shard == slot_table[slot]
    assert not to_sorted_tuples(
        write_shards(place(documents(spark, []), slot_table), f"{tmp_path}/none")
    )


def test_adding_shard_reassigns_proportional_share_of_rows(spark):
    sharded_df = place(spark.range(20_000), build_slot_table(range(9)), key="id")
    assert (
        1800
        < find_reassigned_rows(
            sharded_df, build_slot_table(range(10)), key="id"
        ).count()
        < 2300
    )


def test_query_returns_each_document_once(spark, tiny_data):
    expected_df = read_corpus(spark, tiny_data).selectExpr(
        "doc_id", "crc32(binary(text))"
    )
    assert to_sorted_tuples(
        sharded_documents(spark, tiny_data)["doc_id", "text_crc32"]
    ) == to_sorted_tuples(expected_df)
