"""Assign rows to shards by consistent hashing, so few rows move when the set of shards changes.

The lookup table follows Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load
Balancer" (NSDI 2016). Each shard has its own permutation of the slots, and the shards take turns
claiming their most preferred free slot. Equally weighted shards thus differ by at most one slot.
"""

import heapq
import math
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, octet_length, pmod, xxhash64

from epitally.llm.corpus import read_corpus
from epitally.sources.workspace import new_run_folder

# Cap the size of the lookup table because it is broadcast (12 bytes per slot).
MAX_SLOTS = 2**22


def build_slot_table(
    shards: Iterable[int] | Mapping[int, float], slots: int = 65537
) -> np.ndarray:
    """Build the slot-to-shard lookup table from shard IDs or a mapping of IDs to positive weights.

    ``slots`` must be prime so that every step size visits all slots. With at least 100 slots per
    shard, the allocation is within 1% of the weights. The result is independent of shard order.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "there must be at least one shard, and weights must be positive"
        )
    if not (len(weights) <= slots <= MAX_SLOTS and _is_prime(slots)):
        raise ValueError(
            f"slots must be a prime from the number of shards up to {MAX_SLOTS}"
        )

    next_slot = {
        shard: xxhash.xxh64_intdigest(b"%d" % shard, 1) % slots for shard in weights
    }
    steps = {
        shard: xxhash.xxh64_intdigest(b"%d" % shard, 2) % (slots - 1) + 1
        for shard in weights
    }
    # Weighted round-robin: a shard's n-th turn is scheduled at time n / weight.
    turn_heap = sorted((1 / weight, shard, 1) for shard, weight in weights.items())
    slot_table: list[int | None] = [None] * slots
    for _ in range(slots):
        _, shard, turn = turn_heap[0]
        while slot_table[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + steps[shard]) % slots
        slot_table[next_slot[shard]] = shard
        heapq.heapreplace(turn_heap, ((turn + 1) / weights[shard], shard, turn + 1))
    return np.array(slot_table, np.int32)


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )


def place(df: DataFrame, slot_table: np.ndarray, key: str = "doc_id") -> DataFrame:
    """Add ``slot`` and ``shard`` columns, broadcasting the lookup table to avoid a shuffle.

    The slot is the ``xxhash64`` of the key cast to string, modulo the table size. Rows with equal
    keys, including null keys and duplicate rows, share a shard. Existing ``slot`` and ``shard``
    columns are replaced, other columns are preserved, and empty input produces empty output.
    """
    if not 0 < len(slot_table) <= MAX_SLOTS:
        raise ValueError(f"the table must have between 1 and {MAX_SLOTS} slots")
    lookup = pa.table({"slot": np.arange(len(slot_table)), "shard": slot_table})
    slot = pmod(xxhash64(col(key).cast("string")), len(slot_table))
    keyed_df = df.withColumn("slot", slot).drop("shard")
    sharded_df = keyed_df.join(
        broadcast(df.sparkSession.createDataFrame(lookup)), "slot", "left"
    )
    return sharded_df.select(keyed_df["*"], "shard")


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of ``place`` to a new Parquet dataset partitioned by shard and read it back.

    Adaptive query execution splits large shards across multiple tasks and files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def find_reassigned_rows(
    sharded_df: DataFrame, new_table: np.ndarray, key: str = "doc_id"
) -> DataFrame:
    """Return rows from ``place`` that ``new_table`` reassigns, with ``old_shard`` and ``shard``."""
    resharded_df = place(
        sharded_df.withColumn("old_shard", col("shard")), new_table, key
    )
    return resharded_df.filter("shard <> old_shard")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to 64 shards and return each document's slot, shard, size and checksum."""
    sharded_df = place(read_corpus(spark, data_dir), build_slot_table(range(64)))
    return write_shards(sharded_df, new_run_folder(spark, "shards")).select(
        "doc_id",
        "slot",
        "shard",
        octet_length("text").cast("long").alias("n_bytes"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
    )
