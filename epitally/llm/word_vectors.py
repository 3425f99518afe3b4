"""Learn word vectors by random indexing, and pool them into one vector per text.

Every word has a fixed, sparse, random *index vector*. Its *context vector* is the sum of the index
vectors of its neighbours across the corpus (Sahlgren, "An Introduction to Random Indexing", 2005).
Words are hashed into a fixed number of buckets, so the table size is independent of the corpus.
Each word shape, such as "capitals and exclamation marks, 5 bytes", also has a bucket, which gives
rare and out-of-vocabulary words a meaningful vector.
"""

import itertools
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from epitally.llm.corpus import Batches, map_texts, sanitize_text
from epitally.llm.words import byte_set, split_words, text_bytes, translate

DIMENSIONS = 64
FEATURES = 2 * DIMENSIONS + 1

_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_CLASS_BITS = sum(
    byte_set(chars) << bit for bit, chars in enumerate(_BYTE_CLASSES)
).astype(np.uint8)
_SHAPE_LENGTHS = 16

# With 64 float32 values per bucket, the table takes 17 MB.
_WORD_SLOTS = 2**16
_SLOTS = _WORD_SLOTS + 2 ** len(_BYTE_CLASSES) * _SHAPE_LENGTHS

_NEIGHBOURS = 2

# Per-task tables are summed in blocks of buckets: first within task groups, then across them.
_BLOCKS, _TASKS_PER_GROUP = 64, 512
_BLOCK_SUMS_SCHEMA = "block long, sums binary"

_WORDS_PER_BATCH = 8192


def _hash_to_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a two-row array of word and shape buckets, and the word offsets of the texts."""
    words, (data, _) = split_words(texts), text_bytes(texts)
    classes = np.bitwise_or.reduceat(translate(data, _CLASS_BITS), words.byte_starts)
    shapes = (
        classes * np.int64(_SHAPE_LENGTHS)
        + np.minimum(words.byte_lengths, _SHAPE_LENGTHS)
        - 1
    )
    buckets = (words.hashes % _WORD_SLOTS).view(np.int64)
    return np.array([buckets, _WORD_SLOTS + shapes]), words.bounds


def learn_word_vectors(documents: DataFrame, seed: int = 0) -> np.ndarray:
    """Compute each bucket's context vector over the corpus, sqrt-scaled and L2-normalized."""
    # An index vector is +1 in one dimension and -1 in another.
    rng = np.random.default_rng(seed)
    positive_dims = rng.integers(0, DIMENSIONS, _SLOTS, np.uint8)
    negative_dims = (
        positive_dims + rng.integers(1, DIMENSIONS, _SLOTS, np.uint8)
    ) % DIMENSIONS

    def sum_partition(batches: Batches) -> Batches:
        sums = np.zeros(_SLOTS * DIMENSIONS, np.int64)
        for batch in batches:
            buckets, bounds = _hash_to_slots(batch["text"])
            text_ids = np.repeat(np.arange(len(batch)), np.diff(bounds))
            row_offsets = buckets * DIMENSIONS
            updates = [(np.add.at, dims) for dims in positive_dims[buckets]]
            updates += [(np.subtract.at, dims) for dims in negative_dims[buckets]]
            for distance in range(1, _NEIGHBOURS + 1):
                same_text = (text_ids[:-distance] == text_ids[distance:]).astype(
                    np.int64
                )
                for offsets, (update, dims) in itertools.product(row_offsets, updates):
                    update(sums, offsets[:-distance] + dims[distance:], same_text)
                    update(sums, offsets[distance:] + dims[:-distance], same_text)
        for block, block_sums in enumerate(np.split(sums, _BLOCKS)):
            if block_sums.any():
                yield pa.record_batch(
                    {"block": [block], "sums": [block_sums.tobytes()]}
                )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += (
                text_bytes(batch["sums"])[0]
                .view(np.int64)
                .reshape(len(batch), -1)
                .sum(axis=0)
            )
        yield pa.record_batch({"block": batch["block"][:1], "sums": [total.tobytes()]})

    blocks = (
        map_texts(
            documents.select(sanitize_text().alias("text")),
            sum_partition,
            _BLOCK_SUMS_SCHEMA,
        )
        .withColumn("group", floor(spark_partition_id() / _TASKS_PER_GROUP))
        .groupBy("block", "group")
        .applyInArrow(merge_sums, _BLOCK_SUMS_SCHEMA)
        .groupBy("block")
        .applyInArrow(merge_sums, _BLOCK_SUMS_SCHEMA)
    )
    sums = np.zeros((_BLOCKS, _SLOTS * DIMENSIONS // _BLOCKS), np.float32)
    for block, block_sums in blocks.collect():
        sums[block] = np.frombuffer(block_sums, np.int64)
    scaled = (np.sign(sums) * np.sqrt(np.abs(sums))).reshape(_SLOTS, DIMENSIONS)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean vector, mean absolute difference of adjacent vectors and log length.

    A word's vector is the sum of its word and shape bucket vectors. Texts without words get zeros.
    """
    buckets, bounds = _hash_to_slots(texts)
    pooled = np.zeros((len(texts), FEATURES))
    for features, (start, end) in zip(
        pooled, itertools.pairwise(bounds.tolist()), strict=True
    ):
        for offset in range(start, end, _WORDS_PER_BATCH):
            words, shapes = buckets[:, offset : min(offset + _WORDS_PER_BATCH + 1, end)]
            batch_vectors = vectors.take(words, axis=0) + vectors.take(shapes, axis=0)
            features[:DIMENSIONS] += batch_vectors[:_WORDS_PER_BATCH].sum(axis=0)
            features[DIMENSIONS:-1] += np.abs(
                batch_vectors[1:] - batch_vectors[:-1]
            ).sum(axis=0)
    word_counts = np.diff(bounds)[:, None]
    pooled[:, :DIMENSIONS] /= np.maximum(word_counts, 1)
    pooled[:, DIMENSIONS:-1] /= np.maximum(word_counts - 1, 1)
    pooled[:, -1:] = np.log1p(word_counts)
    return pooled.astype(np.float32)
