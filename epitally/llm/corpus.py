"""Helpers to read a corpus, process its texts in bounded Arrow batches, and filter it by key."""

import ctypes
import gc
import platform
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
    xxhash64,
)

from epitally.session import defaults
from epitally.sources.inputs import table_path
from epitally.sources.workspace import materialize

Batches = Iterator[pa.RecordBatch]

# Target bytes of text per batch slice. A single text is never split, even if it is larger.
_SLICE_BYTES = 2 * 1024 * 1024

# Maximum number of 16-byte keys to broadcast. Larger key sets use a shuffle join.
_BROADCAST_KEYS = 2_000_000

# Upstream shuffle files are no longer needed once a result is written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Materialize ``df`` in the shared folder, clean up its shuffle files, and read it back."""
    with defaults(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df, label, *partition_by)


def sanitize_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(name), lit(""))


def select_keyed_texts(documents: DataFrame, *more: Column) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``. The hash disambiguates rows sharing an id."""
    return documents.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        sanitize_text().alias("text"),
        *more,
    )


def map_texts(
    texts: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` once per partition, over batches holding about 2 MB of ``text`` each."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(_slice_batches(batches))
        gc.collect()
        release_memory()

    return texts.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release freed memory to the OS so that a reused worker does not hold it in later stages."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        _, starts, counts = np.unique(
            (np.cumsum(sizes) - sizes) // _SLICE_BYTES,
            return_index=True,
            return_counts=True,
        )
        for start, count in zip(starts, counts, strict=True):
            yield batch.slice(start, count)
            release_memory()


def only(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose (``doc_id``, ``text_hash``) is in ``keys``, keeping all columns."""
    return _join_on_keys(documents, keys, "semi")


def exclude_by_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose (``doc_id``, ``text_hash``) is not in ``keys``."""
    return _join_on_keys(documents, keys, "anti")


def _join_on_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = stored(keys.select("doc_id", "text_hash").distinct(), "keys")
    keys = keys.hint("broadcast" if keys.count() <= _BROADCAST_KEYS else "merge")
    same_id = documents["doc_id"].eqNullSafe(keys["doc_id"])
    return documents.join(
        keys, same_id & (xxhash64(documents["text"]) == keys["text_hash"]), how
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return transform(array(value), body)[0]
