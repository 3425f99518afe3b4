"""Pack tokenized documents into fixed-length sequences using bounded-space online best fit.

Implements BBF from Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than
First" (Algorithmica 2001). Each partition is packed independently in a streaming pass, so tokens
are never shuffled and a task holds only one batch of texts and the free space of its open
sequences. Within a batch, pieces are placed longest first so that short ones can fill the gaps.
"""

import itertools
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    sort_array,
    struct,
)

from epitally.llm.corpus import Batches, select_keyed_texts, map_texts, read_corpus
from epitally.llm.tokenizing import (
    ChunkCache,
    is_plain_byte_bpe,
    load_tokenizer,
    read_tokenizer,
)
from epitally.llm.words import pack_binary, concat_ranges

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class OpenBins:
    """Tracks up to ``max_open`` bins. Bit ``n`` of the bitset marks bins with ``n`` free slots."""

    def __init__(self, capacity: int, max_open: int, first_bin_id: int = 0):
        self._capacity, self._limit = capacity, max_open
        self._numbers = itertools.count(first_bin_id)
        self._by_free_space: dict[int, list[int]] = defaultdict(list)
        self._bitset = self._count = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin and return the bin id and the item's offset.

        If no open bin has room, open a new one, closing the fullest if the limit requires it.
        """
        if candidate_mask := self._bitset >> size << size:
            bin_id, free_space = self._take_fullest(candidate_mask)
        else:
            if self._count == self._limit and size < self._capacity:
                self._take_fullest(self._bitset)
            bin_id = next(self._numbers)
            free_space = self._capacity
        if free_space > size:
            self._by_free_space[free_space - size].append(bin_id)
            self._bitset |= 1 << (free_space - size)
            self._count += 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, candidate_mask: int) -> tuple[int, int]:
        free_space = (candidate_mask & -candidate_mask).bit_length() - 1
        bin_id = self._by_free_space[free_space].pop()
        if not self._by_free_space[free_space]:
            self._bitset ^= 1 << free_space
        self._count -= 1
        return bin_id, free_space


def pack(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    open_sequences: int = 4096,
    eos_token_id: int = 0,
) -> DataFrame:
    """Pack documents and return one row per piece, with its ``sequence_id`` and ``offset``.

    ``eos_token_id`` is appended to every document, so an empty or null text yields one token. Only
    documents longer than ``capacity`` are split: piece 0 holds the remainder and the rest are full.
    ``start`` is the piece's token offset in the document, and ``ids`` holds its ``length`` token
    ids as little-endian uint32 values. Duplicate rows are packed separately.

    Each partition is sorted by document id, so placement is deterministic across task retries.
    Null ids are preserved, other columns are ignored, and empty input produces no rows.
    """
    if capacity < 1 or open_sequences < 1:
        raise ValueError("capacity and open_sequences must be positive")
    tokenizer_json = read_tokenizer(tokenizer_path)
    use_chunk_cache = is_plain_byte_bpe(tokenizer_json)

    def pack_partition(batches: Batches) -> Batches:
        encode = _make_encoder(tokenizer_json, use_chunk_cache)
        bins = OpenBins(capacity, open_sequences, TaskContext.get().partitionId() << 32)
        for batch in batches:
            ids, bounds = encode(batch["text"])
            ids = np.insert(ids, bounds[1:], eos_token_id)
            rows, pieces, starts, lengths = _split_into_pieces(
                np.diff(bounds) + 1, capacity
            )
            longest_first = np.argsort(-lengths, kind="stable")
            placements = np.array(
                [bins.place(size) for size in lengths[longest_first].tolist()]
            )
            sequence_ids, offsets = placements[np.argsort(longest_first)].T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": pieces.astype(np.int32),
                    "start": starts,
                    "length": lengths,
                    "ids": pack_binary(ids, np.r_[0, np.cumsum(lengths)]),
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )

    texts = select_keyed_texts(documents).sortWithinPartitions("doc_id", "text_hash")
    return map_texts(texts, pack_partition, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate the pieces from ``pack`` into sequences, with their document ids and offsets."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    doc_lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, ...]:
    """Return the document index, piece index, start offset and length of every piece."""
    counts = -(-doc_lengths // capacity)
    rows = np.repeat(np.arange(len(doc_lengths)), counts)
    pieces = concat_ranges(np.zeros_like(counts), counts)
    ends = doc_lengths[rows] - (counts[rows] - 1 - pieces) * capacity
    starts = np.maximum(ends - capacity, 0)
    return rows, pieces, starts, ends - starts


def _make_encoder(
    tokenizer_json: str, use_chunk_cache: bool
) -> Callable[[pa.Array], tuple[np.ndarray, ...]]:
    """Build a function that encodes texts as a flat token id array and text boundary offsets."""
    tokenizer = load_tokenizer(tokenizer_json)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text at a time so the tokenizer uses only one core per task.
        ids = [
            tokenizer.encode_batch_fast([t], add_special_tokens=False)[0].ids
            for t in texts
        ]
        return np.fromiter(itertools.chain(*ids), "<u4"), np.cumsum([0, *map(len, ids)])

    if not use_chunk_cache:
        return lambda texts: encode(texts.to_pylist())

    # A byte-level vocabulary represents each byte as one character, except in added tokens.
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content.encode())

    def encode_with_byte_lengths(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = encode(texts)
        return ids, byte_lengths[ids]

    return ChunkCache(encode_with_byte_lengths, "<u4")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return each piece's position and checksum."""
    pieces = pack(read_corpus(spark, data_dir))
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
