"""Compute the exact token count of every prefix of a text using dynamic programming.

Truncating mid-word changes how the word is encoded, so prefix counts cannot be read off the full
text's tokens; a longer prefix may even have fewer tokens. However, a token sequence is a valid BPE
encoding if and only if every adjacent pair is (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). Of the tokens ending at a position, exactly one can therefore follow the last
token of the prefix before it, and the count at that position is that prefix's count plus one.

Persist the result of ``count_prefix_tokens``; the column functions below can then evaluate any
token budget without a tokenizer. Documents are processed independently, so there is no shuffle.
"""

import re
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    col,
    get,
    least,
    left,
    lit,
    octet_length,
    size,
    transform,
    when,
)

from epitally.llm.corpus import Batches, select_keyed_texts, map_texts, read_corpus
from epitally.llm.tokenizing import (
    ChunkCache,
    is_plain_byte_bpe,
    load_tokenizer,
    read_tokenizer,
)

# Positions where a prefix is pre-tokenized differently from the full text: after consecutive
# whitespace, and inside the contractions 're, 've and 'll. The four separators \x1c-\x1f are
# excluded because Python treats them as whitespace but Unicode does not.
_UNSTABLE_SPLIT_PATTERN = re.compile(
    r"'(?=re|ve|ll)|[^\S\x1c-\x1f](?<=[^\S\x1c-\x1f]{2})"
)

_MAX_CACHED_PAIRS = 1_000_000


class _MemoDict(dict):
    """A dictionary that computes and caches missing values from their keys."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


class PrefixCounter:
    """Counts the tokens in every prefix of a text for a plain byte-level BPE tokenizer.

    Tokens and words are represented with one character per byte. An Aho-Corasick automaton with
    lazily built states finds the tokens that end at each position.
    """

    def __init__(self, tokenizer_json: str):
        tokenizer = load_tokenizer(tokenizer_json)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._tokens = {
            token: token for token in tokenizer.get_vocab(with_added_tokens=False)
        }
        self._stems = {
            token[:n] for token in self._tokens for n in range(len(token) + 1)
        }
        if sum(len(token) == 1 for token in self._tokens) < 256:
            raise ValueError("the tokenizer cannot spell every byte")
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._forget()

    def counts(self, text: str) -> np.ndarray:
        """Return the token count of ``text[:n]`` for every ``n`` from 0 through ``len(text)``."""
        counts, pos = np.zeros(len(text) + 1, np.int64), 0
        for match in self._special.finditer(text):
            # An incomplete special token is tokenized as ordinary text.
            start, end = match.span()
            counts[pos:end] = counts[pos] + self._ordinary_counts(text[pos : end - 1])
            counts[end], pos = counts[start] + 1, end
        counts[pos:] = counts[pos] + self._ordinary_counts(text[pos:])
        return counts

    def steps(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count delta and byte length of each character in the texts."""
        if self._pairs > _MAX_CACHED_PAIRS:
            self._forget()
        byte_lengths = np.diff(_character_offsets("".join(texts)))
        return (
            np.concatenate([np.diff(self.counts(text)) for text in texts]),
            byte_lengths,
        )

    def _ordinary_counts(self, text: str) -> np.ndarray:
        pre_tokens = self._split(text)
        offsets = _character_offsets(text)
        words = [word for word, _ in pre_tokens]
        base_counts = np.array(self._byte_counts(words))[offsets]
        counts = base_counts.copy()
        if unstable_positions := {
            match.start() for match in _UNSTABLE_SPLIT_PATTERN.finditer(text)
        }:
            for i, (word, (start, end)) in enumerate(pre_tokens):
                if start in unstable_positions and text[start] == "'":
                    counts[end - 1] = base_counts[start] + 2
                elif start in unstable_positions:
                    # Trailing whitespace is pre-tokenized with the preceding whitespace run.
                    run, (run_start, _) = pre_tokens[i - 1]
                    run += word[: offsets[start + 1] - offsets[start]]
                    counts[start + 1] = (
                        base_counts[run_start] + self._byte_counts([run])[-1]
                    )
        return counts

    def _byte_counts(self, words: list[str]) -> list[int]:
        """Apply the recurrence to get the token count at each byte of the concatenated words."""
        counts, root = [0], self._states[""][0]
        for word in words:
            transitions, last_tokens = root, [""]
            for byte in word:
                transitions, matches = transitions[byte]
                for prev_index, token, can_follow in matches:
                    if can_follow[last_tokens[prev_index]]:
                        counts.append(counts[prev_index] + 1)
                        last_tokens.append(token)
                        break
        return counts

    def _forget(self) -> None:
        self._states, self._pairs = _MemoDict(self._state), 0
        self._may_follow = _MemoDict(
            lambda token: _MemoDict(partial(self._stays_last, token))
        )

    def _state(self, prefix: str) -> tuple[_MemoDict, list[tuple]]:
        """Build the state for a token prefix: its transitions and the tokens that end there."""

        def get_next_state(byte: str) -> tuple:
            suffix = prefix + byte
            while suffix not in self._stems:
                suffix = suffix[1:]
            return self._states[suffix]

        tokens = filter(
            None, (self._tokens.get(prefix[start:]) for start in range(len(prefix)))
        )
        return _MemoDict(get_next_state), [
            (-len(token), token, self._may_follow[token]) for token in tokens
        ]

    def _stays_last(self, token: str, prev_token: str) -> bool:
        self._pairs += 1
        return self._merge(prev_token + token)[-1].value == token


def _character_offsets(text: str) -> np.ndarray:
    """Return the UTF-8 byte offset of each character, followed by the total byte length."""
    return np.flatnonzero(np.frombuffer(f"{text} ".encode(), np.uint8) & 0xC0 != 0x80)


def count_prefix_tokens(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``prefix_tokens``.

    ``prefix_tokens[n]`` is the token count of the first ``n`` characters tokenized on their own,
    excluding BOS and EOS tokens. A special token that appears in the text counts as one token.
    Empty and null texts yield ``[0]``; all others are counted in full. Null IDs and duplicate rows
    are preserved, other columns are ignored, and empty input produces empty output.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    if not is_plain_byte_bpe(tokenizer_json):
        raise ValueError(
            "prefix counts need a byte-level BPE tokenizer without a normalizer"
        )

    def count_partition(batches: Batches) -> Batches:
        delta_cache = ChunkCache(PrefixCounter(tokenizer_json).steps, "<i2")
        for batch in batches:
            deltas, offsets = delta_cache(batch["text"])
            totals = np.cumsum(np.insert(deltas, offsets[:-1], 0), dtype=np.int32)
            offsets = offsets + np.arange(len(offsets))
            totals -= np.repeat(totals[offsets[:-1]], np.diff(offsets))
            prefix_tokens = pa.ListArray.from_arrays(
                pc.cast(offsets, pa.int32()), totals
            )
            yield batch.append_column("prefix_tokens", prefix_tokens)

    texts = select_keyed_texts(documents).drop("text_hash")
    return map_texts(
        texts, count_partition, "doc_id long, text string, prefix_tokens array<int>"
    )


def prefix_token_count(num_chars: Column | int | None = None) -> Column:
    """Return the token count of the first ``num_chars`` characters (by default, the full text).

    Applies to the output of ``count_prefix_tokens``.
    """
    counts = col("prefix_tokens")
    return get(counts, least(lit(num_chars), size(counts) - 1).cast("int")).cast("long")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens.

    Applies to the output of ``count_prefix_tokens``. Returns null for a negative or null budget.
    """
    valid_lengths = transform(
        "prefix_tokens", lambda count, length: when(count <= budget, length)
    )
    text_length = size("prefix_tokens") - 1
    return (
        when(prefix_token_count() <= budget, text_length)
        .otherwise(array_max(valid_lengths))
        .cast("long")
    )


def truncate_to_budget(budget: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most ``budget`` tokens.

    Applies to the output of ``count_prefix_tokens``.
    """
    return left("text", max_prefix_length(budget).cast("int"))


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, whether it exceeds 1,024, and how many characters fit."""
    max_tokens = 1024
    return count_prefix_tokens(read_corpus(spark, data_dir)).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        prefix_token_count().alias("n_tokens"),
        (prefix_token_count() > max_tokens).alias("over_limit"),
        max_prefix_length(max_tokens).alias("chars_within_limit"),
    )
