"""Find documents that contain exact or approximate matches of benchmark items.

The benchmark is the query set. It is indexed in size-bounded blocks, and each block's index is sent
to the executors, which search whole documents within each partition. The corpus is never shuffled,
so neither duplicates nor a passage shared by a third of the documents can cause task skew.
"""

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epitally.llm.cgk import ItemIndex
from epitally.llm.corpus import (
    Batches,
    select_keyed_texts,
    map_texts,
    read_corpus,
    stored,
    sanitize_text,
    exclude_by_keys,
)
from epitally.llm.words import Words, byte_set, concat_ranges, split_words

_MATCH_SCHEMA = "doc_id long, text_hash long, item_id long, item_words long, edits long"
_ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Edit distance takes quadratic time, so longer items are split into parts searched separately.
_MAX_PART_WORDS = 255

_SEPARATORS = byte_set(bytes(range(33)) + string.punctuation.encode())
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"
_UNSPACED_SCRIPT = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def split_normalized_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric words, or single characters for unspaced scripts."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " ")
    return split_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT, r" \0 "), _SEPARATORS
    )


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    edit_percent: int = 15,
    recall: float = 0.95,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return one row per document and matching benchmark item (``item_id``, ``text``).

    An item matches if its word-level edit distance (substitutions, insertions and deletions) to a
    span of the document is at most ``edit_percent`` of its word count, ignoring case, punctuation
    and spacing. Every match is verified exactly, and ``edits`` is the distance to the closest span
    found. Exact matches are always found; those at the limit are found with the given ``recall``.

    Items longer than 255 words are split into equal parts and match if any part does, in which
    case ``item_words`` is the length of the best part. Items without words never match, and
    duplicate items count once. The corpus is scanned once per ``block_chars`` of benchmark text,
    and each block's index takes about 50 bytes per character.

    Texts of any length are searched in full, and empty or null texts never match. Null ids are
    preserved, duplicate rows produce duplicate matches, and other columns are ignored. The result
    is empty if either table is empty.
    """
    if not (0 <= edit_percent < 50 and 0 < recall < 1):
        raise ValueError(
            "edit_percent must lie from 0 to 49, and recall between 0 and 1"
        )
    texts = select_keyed_texts(documents)
    block_matches = [
        stored(_search_block(texts, block, edit_percent, recall), "matches")
        for block in _iter_item_blocks(benchmark, block_chars)
    ]
    return reduce(DataFrame.union, block_matches)


def _iter_item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[pa.Table]:
    """Yield one or more blocks of distinct items in a deterministic order."""
    items = benchmark.select(col("item_id").cast("long"), sanitize_text().alias("text"))
    block, n_chars = [], 0
    for item in items.distinct().orderBy("item_id", "text").toLocalIterator():
        if n_chars >= block_chars:
            yield pa.Table.from_pylist(block, _ITEM_SCHEMA)
            block, n_chars = [], 0
        block.append(item.asDict())
        n_chars += len(item.text) + 1
    yield pa.Table.from_pylist(block, _ITEM_SCHEMA)


def _split_items(items: Words) -> tuple[Words, np.ndarray]:
    """Split items into parts of bounded length, returning the parts and each part's item index."""
    lengths = np.diff(items.bounds)
    counts = -(-lengths // _MAX_PART_WORDS)
    item_idx = np.repeat(np.arange(len(counts)), counts)
    part_idx = concat_ranges(0 * counts, counts)
    starts = items.bounds[item_idx] + lengths[item_idx] * part_idx // counts[item_idx]
    return Words(items.hashes, np.append(starts, len(items.hashes))), item_idx


def _search_block(
    texts: DataFrame, block: pa.Table, edit_percent: int, recall: float
) -> DataFrame:
    item_ids = block["item_id"].combine_chunks()
    all_parts, part_to_item = _split_items(
        split_normalized_words(block["text"].combine_chunks())
    )
    index = ItemIndex(all_parts, edit_percent, recall)

    def search_partition(batches: Batches) -> Batches:
        for batch in batches:
            matches = index.search(split_normalized_words(batch["text"]))
            matches = matches[:, np.argsort(matches[2], kind="stable")]
            _, best = np.unique(
                [matches[0], part_to_item[matches[1]]], axis=1, return_index=True
            )
            rows, parts, edits = matches[:, best]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "text_hash": batch["text_hash"].take(rows),
                    "item_id": item_ids.take(part_to_item[parts]),
                    "item_words": index.lengths[parts],
                    "edits": edits,
                }
            )

    return map_texts(texts, search_partition, _MATCH_SCHEMA)


def drop_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the documents matched by ``find_benchmark_items``, keeping all columns."""
    return exclude_by_keys(documents, matches)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matching (document, benchmark item) pair with its word-level edit distance."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_benchmark_items(read_corpus(spark, data_dir), benchmark).drop(
        "text_hash"
    )
