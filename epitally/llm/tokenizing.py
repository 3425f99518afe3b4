"""Tokenizer loading helpers, and a per-task cache that avoids re-tokenizing repeated words."""

import itertools
import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from epitally.llm.words import WHITESPACE, pack_binary, text_bytes, translate

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The cache is cleared once it exceeds this size. Each entry costs its payload plus Python overhead.
_CACHE_BYTES, _ENTRY_BYTES = 64 * 1024 * 1024, 130

# Maximum number of uncached chunks concatenated into one text, to keep tokenizer buffers small.
_CHUNKS_PER_TEXT = 256

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(codepoint).encode()[-2:])
    for codepoint in range(128, 0x3001)
    if chr(codepoint).isspace()
]


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file, defaulting to the byte-level one in ``$TOKENIZER_DIR``.

    The JSON is serialized with the tasks, so executors do not need a copy of the file.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from JSON with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_plain_byte_bpe(tokenizer_json: str) -> bool:
    """Return whether this is byte-level BPE with no normalizer and standard pre-tokenization."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            token["content"].split() == [token["content"]]
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config.get("added_tokens", [])
        )
    )


class ChunkCache:
    """Caches a function's results for each chunk of text.

    A chunk ends where whitespace follows a non-whitespace character. Plain byte-level BPE tokens
    never cross that boundary, so a text's result is the concatenation of its chunks' results.
    ``compute`` takes a list of texts and returns their flattened values and the number of bytes
    each value covers. Cache misses are passed to it in sorted order to keep its own caches warm.
    """

    def __init__(
        self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], dtype: str
    ):
        self._compute = compute
        self._dtype = np.dtype(dtype)
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened values of all texts and the offsets that delimit each text."""
        if self._size > _CACHE_BYTES:
            self._known, self._size = {}, 0
        data, text_offsets = text_bytes(texts)
        is_boundary = _find_chunk_boundaries(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = pack_binary(data, chunk_offsets).dictionary_encode()
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        results = np.array(list(map(self._known.get, unique_chunks)), object)
        if len(misses := np.flatnonzero(np.equal(results, None))):
            misses = misses[pc.sort_indices(chunks.dictionary.take(misses))]
            results[misses] = self._compute_chunks(chunks.dictionary.take(misses))
            self._known.update(zip(unique_chunks[misses], results[misses], strict=True))
        values, offsets = text_bytes(
            pa.array(results, pa.large_binary()).take(chunks.indices)
        )
        offsets = offsets[np.searchsorted(chunk_offsets, text_offsets)]
        return values.view(self._dtype), offsets // self._dtype.itemsize

    def _compute_chunks(self, chunks: pa.Array) -> np.ndarray:
        """Compute values in batches, concatenating chunks where that preserves their boundary."""
        data, offsets = text_bytes(chunks)
        splits = np.union1d(
            offsets[~_find_chunk_boundaries(data)[offsets]], offsets[::_CHUNKS_PER_TEXT]
        )
        texts = [
            data[start:end].tobytes().decode()
            for start, end in itertools.pairwise(splits)
        ]
        values, byte_lengths = self._compute(texts)
        value_offsets = np.searchsorted(np.cumsum(byte_lengths), offsets, "right")
        self._size += (
            len(data) + len(values) * self._dtype.itemsize + _ENTRY_BYTES * len(chunks)
        )
        return pack_binary(values.astype(self._dtype), value_offsets).to_numpy(
            zero_copy_only=False
        )


def _find_chunk_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where ASCII whitespace follows a non-whitespace character."""
    is_space = translate(data, WHITESPACE)
    candidates = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    prev_bytes = (
        data[np.maximum(candidates - 2, 0)].astype(np.uint16) << 8
        | data[candidates - 1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[~np.isin(prev_bytes, _UNICODE_SPACE_SUFFIXES)]] = True
    return is_boundary
