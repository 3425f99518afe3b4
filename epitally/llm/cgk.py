"""An LSH index for approximate matching of benchmark items in texts by word-level edit distance.

Uses the CGK embedding (Chakraborty, Goldenberg and Koucky, STOC 2016). At each step, a random walk
emits the current word, and a random bit that depends only on the step and the word decides whether
it advances. Walks over two similar passages diverge at an edit and soon realign, so a small edit
distance becomes a small Hamming distance. Each hash table samples a few steps of one walk, and
tables with independent walks are added until the target recall is met (Zhang and Zhang, KDD 2017).

Items are grouped into size classes, each with its own window size. A window starts at every word
of a text, and an item is indexed at every start position whose walk stays within the item.

Items that share a prompt template produce oversized buckets. A window that hits such a bucket is
compared only with the items that have one of their rarest words near it. This loses no matches,
because ``k`` edits leave at least one of any ``k + 1`` words unchanged.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from epitally.llm.words import GOLDEN_GAMMA, Words, concat_ranges

# A walk takes two steps per word on average. Slightly fewer keeps most walks within their window.
_STEPS_PER_WORD = 1.75

# Two random words of prose match with a probability of about 1/200. Sample enough steps that an
# unrelated window collides with a table entry with a probability of about 1/100,000.
_WORD_ODDS, _WINDOW_ODDS = 200, 100_000

_TRIALS, _MAX_TABLES = 1000, 500

# Buckets with more entries are oversized and fall back to the rarest-word index.
_MAX_BUCKET_SIZE = 8

# Batch sizes: windows to probe, candidate pairs to verify, and edit distance matrix cells.
_WINDOWS_AT_ONCE = 32_768
_PAIRS_AT_ONCE = 500_000
_CELLS_AT_ONCE = 1_000_000


@dataclass(frozen=True)
class SampledWalk:
    """The per-step hash multipliers of one walk, split into segments ending at sampled steps."""

    legs: list[np.ndarray]

    @classmethod
    def draw(
        cls, n_steps: int, n_samples: int, rng: np.random.Generator
    ) -> "SampledWalk":
        """Generate a random walk of ``n_steps`` steps and sample up to ``n_samples`` of them."""
        multipliers = rng.integers(0, 2**64, n_steps, np.uint64) | 1
        sampled_steps = np.sort(
            rng.choice(n_steps, min(n_samples, n_steps), replace=False)
        )
        return cls(np.split(multipliers, sampled_steps)[:-1])

    def samples(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each walk's position and the running hash of its samples after every segment."""
        positions = starts
        keys = np.zeros(len(starts), np.uint64)
        for segment in self.legs:
            positions, keys = _advance_walk(words, positions, keys, segment)
            yield positions, keys


def _advance_walk(
    words: np.ndarray, positions: np.ndarray, keys: np.ndarray, multipliers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = positions.copy()
    for multiplier in multipliers:
        increments = words.take(positions, mode="clip")
        increments *= multiplier
        increments >>= 63
        positions += increments.view(np.int64)
    return positions, (keys + words.take(positions, mode="clip")) * GOLDEN_GAMMA


class _AnchorIndex:
    """Maps 64-bit keys to *anchors*, which are word positions in the items."""

    def __init__(self, keys: np.ndarray, anchors: np.ndarray):
        self._keys, anchors = np.unique([keys, anchors.view(np.uint64)], axis=1)
        self.anchors = anchors.astype(np.int32)

    def sizes(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of anchors for each key."""
        return np.searchsorted(self._keys, keys, "right") - np.searchsorted(
            self._keys, keys
        )

    def pairs(self, positions: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return a two-row array that pairs each position with every anchor for its key."""
        offsets = np.searchsorted(self._keys, keys)
        sizes = self.sizes(keys)
        return np.array(
            [np.repeat(positions, sizes), self.anchors[concat_ranges(offsets, sizes)]]
        )


class _LshTable:
    """An LSH table of the item keys produced by one sampled walk."""

    def __init__(
        self, walk: SampledWalk, items: Words, item_indices: np.ndarray, min_words: int
    ):
        lengths = np.diff(items.bounds)[item_indices]
        start_to_item = np.repeat(item_indices, lengths)
        starts = concat_ranges(items.bounds[item_indices], lengths)
        positions, keys = map(
            np.array, zip(*walk.samples(items.hashes, starts), strict=True)
        )
        # A key built from too few words would cause false positives throughout the corpus.
        is_valid = (np.diff(positions, axis=0) > 0).sum(axis=0) + 1 >= min_words
        is_valid &= positions[-1] < items.bounds[start_to_item + 1]
        keys = keys[:, is_valid]
        self._walk = walk
        self.buckets = _AnchorIndex(keys[-1], positions[-1, is_valid])
        # Keep a bitmap of key prefixes so that a walk can stop early once no key can match.
        self._shift = 64 - max(16, (8 * len(np.unique(keys))).bit_length())
        self._begun = np.zeros(2 ** (64 - self._shift), bool)
        self._begun[keys >> self._shift] = True

    def probe(
        self, words: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' candidate pairs and the positions that hit oversized buckets."""
        positions = starts
        keys = np.zeros(len(starts), np.uint64)
        for segment in self._walk.legs:
            positions, keys = _advance_walk(words, positions, keys, segment)
            active = np.flatnonzero(
                self._begun.take((keys >> self._shift).view(np.int64))
            )
            if not len(active):
                return np.empty((2, 0), np.int64), active
            positions, keys = positions[active], keys[active]
            # Deduplicate walks that have converged, since their remaining steps are identical.
            unique = np.flatnonzero(
                np.r_[True, (np.diff(positions) > 0) | (keys[1:] != keys[:-1])]
            )
            positions, keys = positions[unique], keys[unique]
        positions, keys = (
            positions[positions < len(words)],
            keys[positions < len(words)],
        )
        oversized = self.buckets.sizes(keys) > _MAX_BUCKET_SIZE
        return (
            self.buckets.pairs(positions[~oversized], keys[~oversized]),
            positions[oversized],
        )


class ItemIndex:
    """Finds the items that occur in texts with at most ``edit_percent`` of their words edited.

    Exact matches are always found. Matches at the edit limit are found at a rate of at least
    ``recall``, as measured on randomly edited copies of the items in each size class.
    """

    def __init__(self, items: Words, edit_percent: int, recall: float, seed: int = 0):
        self._items = items
        self.lengths = np.diff(items.bounds)
        self._budgets = self.lengths * edit_percent // 100
        self._edit_percent = edit_percent
        self._rarest = _index_rarest_words(
            items, np.minimum(self._budgets + 1, self.lengths)
        )
        windows = np.array([_window_size(length) for length in self.lengths.tolist()])
        rng = np.random.default_rng(seed)
        self.tables = {
            window: self._draw_tables(
                np.flatnonzero(windows == window), window, recall, rng
            )
            for window in np.unique(windows[windows > 0]).tolist()
        }

    def search(self, texts: Words) -> np.ndarray:
        """Return matches as three rows: text index, item index and minimum edit distance found."""
        found = [np.empty((3, 0), np.int64)]
        for offset in range(0, len(texts.hashes), _WINDOWS_AT_ONCE):
            starts = np.arange(
                offset, min(offset + _WINDOWS_AT_ONCE, len(texts.hashes))
            )
            found += [
                self._find(texts, starts, *size_class)
                for size_class in self.tables.items()
            ]
        return _select_min_edits(np.hstack(found))

    def _find(
        self, texts: Words, starts: np.ndarray, window: int, tables: list[_LshTable]
    ) -> np.ndarray:
        """Probe ``tables`` with the windows at ``starts`` and return the verified matches."""
        probes = [table.probe(texts.hashes, starts) for table in tables]
        pairs, oversized = map(np.hstack, zip(*probes, strict=True))
        found = [self._verify(texts, *pairs)]
        if len(oversized):
            # An item is shorter than two windows, and edits lengthen it by at most edit_percent.
            positions = _expand_positions(
                texts, oversized, 2 * window * (100 + self._edit_percent) // 100
            )
            batch_ids = (
                np.cumsum(self._rarest.sizes(texts.hashes[positions])) // _PAIRS_AT_ONCE
            )
            for batch in np.split(positions, np.flatnonzero(np.diff(batch_ids)) + 1):
                found.append(
                    self._verify(texts, *self._rarest.pairs(batch, texts.hashes[batch]))
                )
        return np.hstack(found)

    def _draw_tables(
        self,
        item_indices: np.ndarray,
        window: int,
        recall: float,
        rng: np.random.Generator,
    ) -> list[_LshTable]:
        """Add tables until the recall on edited copies is two standard errors above the target."""
        n_entries = (self.lengths[item_indices] - window + 1).sum()
        n_samples = max(4, math.ceil(math.log(n_entries * _WINDOW_ODDS, _WORD_ODDS)))
        originals = rng.choice(
            item_indices, min(_TRIALS, max(_CELLS_AT_ONCE // window, 30))
        )
        copies = self._edited_copies(originals, rng)
        min_recall = min(
            recall + 2 * math.sqrt(recall * (1 - recall) / len(originals)), 1
        )
        tables = []
        missed = np.arange(len(originals))
        unindexed = item_indices
        while len(unindexed) or 1 - len(missed) / len(originals) < min_recall:
            if len(tables) == _MAX_TABLES:
                raise ValueError(f"recall {recall} is out of reach; allow fewer edits")
            walk = SampledWalk.draw(int(_STEPS_PER_WORD * window), n_samples, rng)
            table = _LshTable(
                walk, self._items, item_indices, min(n_samples - 1, window // 2 + 1)
            )
            starts = concat_ranges(
                copies.bounds[missed], np.diff(copies.bounds)[missed]
            )
            texts, items, _ = self._find(copies, starts, window, [table])
            missed = np.setdiff1d(missed, texts[originals[texts] == items])
            unindexed = np.setdiff1d(
                unindexed, _get_text_indices(self._items, table.buckets.anchors)
            )
            tables.append(table)
        return tables

    def _edited_copies(self, originals: np.ndarray, rng: np.random.Generator) -> Words:
        """Copy the items with random substitutions, insertions and deletions at the edit limit."""
        copies = []
        for item in originals:
            words = self._items.hashes[
                self._items.bounds[item] : self._items.bounds[item + 1]
            ]
            edited = rng.choice(len(words), self._budgets[item], replace=False)
            reps = np.ones(len(words), np.int64)
            reps[edited] = rng.integers(0, 3, len(edited))
            copy = np.repeat(words, reps)
            new_idx = np.cumsum(reps)[edited[reps[edited] > 0]] - 1
            copy[new_idx] = rng.integers(0, 2**64, len(new_idx), np.uint64)
            copies.append(copy)
        return Words(np.concatenate(copies), np.cumsum([0, *map(len, copies)]))

    def _verify(
        self, texts: Words, positions: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        """Verify each candidate item by exact edit distance to the span around its matched word."""
        items = _get_text_indices(self._items, anchors)
        offsets = positions - (anchors - self._items.bounds[items])
        rows, items, offsets = np.unique(
            [_get_text_indices(texts, positions), items, offsets], axis=1
        )
        lengths = self.lengths[items]
        max_edits = self._budgets[items]
        starts = np.maximum(offsets - max_edits, texts.bounds[rows])
        sizes = (
            np.minimum(offsets + lengths + max_edits, texts.bounds[rows + 1]) - starts
        )
        edits = np.zeros_like(rows)
        batch_size = max(_CELLS_AT_ONCE // lengths.max(initial=1), 1)
        for batch in map(
            slice,
            range(0, len(rows), batch_size),
            itertools.count(batch_size, batch_size),
        ):
            patterns = _gather_padded(
                self._items.hashes, self._items.bounds[items[batch]], lengths[batch]
            )
            spans = _gather_padded(texts.hashes, starts[batch], sizes[batch])
            edits[batch] = infix_distances(patterns, lengths[batch], spans)
        return _select_min_edits(np.array([rows, items, edits])[:, edits <= max_edits])


def infix_distances(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Return each row's minimum edit distance from ``pattern[:length]`` to any span of its text."""
    columns = np.arange(texts.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(texts), len(columns)), np.int32)
    distances = np.zeros(len(texts), np.int64)
    for prefix_length, words in enumerate(patterns.T, 1):
        costs[:, 1:] = np.minimum(
            costs[:, :-1] + (texts != words[:, None]), costs[:, 1:] + 1
        )
        costs[:, 0] = prefix_length
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
        distances[lengths == prefix_length] = costs[lengths == prefix_length].min(
            axis=1
        )
    return distances


def _select_min_edits(found: np.ndarray) -> np.ndarray:
    """Deduplicate (text, item, edits) columns, keeping the fewest edits per text and item."""
    ordered = np.unique(found, axis=1)
    return ordered[:, np.unique(ordered[:2], axis=1, return_index=True)[1]]


def _index_rarest_words(items: Words, counts: np.ndarray) -> _AnchorIndex:
    """Build an inverted index of each item's ``counts`` rarest words, ranked across all items."""
    _, word_ids, frequencies = np.unique(
        items.hashes, return_inverse=True, return_counts=True
    )
    rarest_first = np.lexsort(
        (frequencies[word_ids], _get_text_indices(items, np.arange(len(word_ids))))
    )
    anchors = rarest_first[concat_ranges(items.bounds[:-1], counts)]
    return _AnchorIndex(items.hashes[anchors], anchors)


def _expand_positions(texts: Words, positions: np.ndarray, radius: int) -> np.ndarray:
    """Return the distinct positions within ``radius`` words of a given one in the same text."""
    positions = np.unique(positions)
    rows = _get_text_indices(texts, positions)
    ends = np.minimum(positions + radius + 1, texts.bounds[rows + 1])
    starts = np.maximum.reduce(
        [positions - radius, texts.bounds[rows], np.r_[0, ends[:-1]]]
    )
    return concat_ranges(starts, ends - starts)


def _window_size(length: int) -> int:
    """Round the length down to a power of two."""
    return 1 << length.bit_length() >> 1


def _get_text_indices(words: Words, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.bounds, positions, "right") - 1


def _gather_padded(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    columns = np.arange(sizes.max())
    return np.where(
        columns < sizes[:, None], words.take(starts[:, None] + columns, mode="clip"), 0
    )
