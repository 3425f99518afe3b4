"""Tokenize a batch of texts into 64-bit word hashes without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Odd constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def byte_set(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given bytes."""
    return np.isin(np.arange(256), list(members))


WHITESPACE = byte_set(b" \t\n\v\f\r")


def translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Look up each byte in a table of 256 one-byte entries."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the slices between consecutive bounds into a binary array without copying the values."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray | None = None
    byte_lengths: np.ndarray | None = None


def split_words(texts: pa.Array, separators: np.ndarray = WHITESPACE) -> Words:
    """Split texts into words, defined as maximal runs of non-separator bytes."""
    data, text_bounds = text_bytes(texts)
    in_word = ~translate(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    bounds = np.searchsorted(starts, text_bounds)
    return Words(_span_hashes(data, starts, lengths), bounds, starts, lengths)


def _span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span as the sum of its 8-byte blocks, each mixed with its distance from the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    block_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    n_blocks = (lengths + 7) // 8
    offsets = 8 * concat_ranges(np.zeros_like(starts), n_blocks)
    remaining = np.repeat(lengths, n_blocks) - offsets
    blocks = (
        block_view[np.repeat(starts, n_blocks) + offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    prefix_sums = np.cumsum(
        mix64(mix64(blocks) + remaining.view(np.uint64) * GOLDEN_GAMMA)
    )
    return np.diff(prefix_sums[np.cumsum(n_blocks) - 1], prepend=np.uint64(0))
