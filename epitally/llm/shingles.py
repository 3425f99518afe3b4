"""Word shingle sets, and a cheap bound that rules out most documents as near-duplicates."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from epitally.llm.corpus import Batches, map_texts
from epitally.llm.words import GOLDEN_GAMMA, mix64, pack_binary, split_words, text_bytes

_SET_SCHEMA = "doc_id long, text_hash long, set_id long, n_shingles long"
_PACKED_BUCKET_SCHEMA = "bucket long, owners binary, numbers binary"

# Target number of shingles per shuffle bucket.
_SHINGLES_PER_BUCKET = 2_000_000

# Sentinel owner ID for a shingle that appears in multiple sets.
_SHARED_OWNER = 0


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``shingle_size``-word shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words yields a single shingle of all its words, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))

    def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
        count = max(len(word_hashes) - n + 1, 0)
        combined = word_hashes[:count]
        for offset in range(1, n):
            combined = combined * GOLDEN_GAMMA + word_hashes[offset : offset + count]
        return mix64(combined)

    ngram_hashes = hash_ngrams(words.hashes, shingle_size)
    sets = []
    for start, end in itertools.pairwise(words.bounds.tolist()):
        if end - start <= shingle_size:
            sets.append(hash_ngrams(words.hashes[start:end], end - start))
        else:
            hashes = np.sort(ngram_hashes[start : end - shingle_size + 1])
            sets.append(np.append(hashes[:-1][hashes[:-1] != hashes[1:]], hashes[-1]))
    return sets


def _hash_sets(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64).view(np.int64)


def with_shingle_sets(texts: DataFrame, shingle_size: int, whole: bool) -> DataFrame:
    """Replace each text with its shingle set's hash (``set_id``) and size (``n_shingles``).

    If ``whole`` is true, also include the full set as ``shingles``.
    """

    def shingle_batches(batches: Batches) -> Batches:
        for batch in batches:
            sets = shingle_sets(batch["text"], shingle_size)
            sizes = np.fromiter(map(len, sets), np.int64)
            columns = {name: batch[name] for name in ("doc_id", "text_hash")}
            columns |= {"set_id": _hash_sets(sets), "n_shingles": sizes}
            if whole:
                offsets = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
                values = np.concatenate(sets).view(np.int64)
                columns["shingles"] = pa.ListArray.from_arrays(offsets, values)
            yield pa.record_batch(columns)

    return map_texts(
        texts, shingle_batches, _SET_SCHEMA + ", shingles array<long>" * whole
    )


def count_exclusive_shingles(
    texts: DataFrame, shingle_size: int, total_shingles: int, fraction: float
) -> DataFrame:
    """Return a lower bound, ``n_own``, on the number of shingles exclusive to each ``set_id``.

    ``total_shingles`` is the shingle count across all texts. Only the lowest ``fraction`` of the
    hash range is sampled, and shingles are keyed by bucket plus 32 hash bits; both sampling and
    collisions can only lower the bound. Each batch is deduplicated and packed by bucket before the
    shuffle, and buckets are merged incrementally. This avoids skew even when a shingle appears in
    a third of the documents.
    """
    num_buckets = int(total_shingles * fraction) // _SHINGLES_PER_BUCKET + 1
    max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))

    def bucket_shingles(batches: Batches) -> Batches:
        for batch in batches:
            sets = shingle_sets(batch["text"], shingle_size)
            shingles = np.concatenate(sets)
            owners = np.repeat(_hash_sets(sets), list(map(len, sets)))
            shingles, owners = (
                shingles[shingles <= max_hash],
                owners[shingles <= max_hash],
            )
            keys = (shingles >> 32) % num_buckets << 32 | shingles & 0xFFFFFFFF
            keys, owners = _find_unique_owners(keys, owners)
            yield _pack_by_bucket((keys >> 32).view(np.int64), owners, keys)

    def count_exclusive_in_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys, owners = [], []
        for batch in batches:
            keys.append(_unpack_column(batch["numbers"], np.uint32))
            owners.append(_unpack_column(batch["owners"], np.int64))
            if sum(map(len, keys[1:])) > _SHINGLES_PER_BUCKET:
                merged = _find_unique_owners(
                    np.concatenate(keys), np.concatenate(owners)
                )
                keys, owners = [merged[0]], [merged[1]]
        _, key_owners = _find_unique_owners(
            np.concatenate(keys), np.concatenate(owners)
        )
        set_ids, counts = np.unique(
            key_owners[key_owners != _SHARED_OWNER], return_counts=True
        )
        yield _pack_by_bucket(set_ids % num_buckets, set_ids, counts)

    def sum_partial_counts(counts: pa.Table) -> pa.Table:
        set_ids, inverse = np.unique(
            _unpack_column(counts["owners"], np.int64), return_inverse=True
        )
        sums = np.bincount(inverse, _unpack_column(counts["numbers"], np.uint32))
        return pa.table({"set_id": set_ids, "n_own": sums.astype(np.int64)})

    return (
        map_texts(texts.select("text"), bucket_shingles, _PACKED_BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(count_exclusive_in_bucket, _PACKED_BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(sum_partial_counts, "set_id long, n_own long")
    )


def _pack_by_bucket(
    buckets: np.ndarray, owners: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack owner IDs and the low 32 bits of their values into one row per bucket."""
    # Sort by owner within each bucket, since runs of the same ID compress well.
    order = np.lexsort((owners, buckets))
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    offsets = np.append(starts, len(order))
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "owners": pack_binary(owners[order], offsets),
            "numbers": pack_binary(values[order].astype(np.uint32), offsets),
        }
    )


def _unpack_column(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return text_bytes(array)[0].view(dtype)


def _find_unique_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their owners, using ``_SHARED_OWNER`` for shared keys."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    is_shared = ~is_first[1:] & (owners[1:] != owners[:-1])
    key_owners = owners[is_first]
    key_owners[np.cumsum(is_first)[1:][is_shared] - 1] = _SHARED_OWNER
    return keys[is_first], key_owners
