"""Tests for the helpers shared by all corpus operators."""

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from epitally.llm import corpus
from epitally.llm.words import split_words
from tests.comparing import to_sorted_tuples
from tests.llm.building import documents, with_conflicting_columns


@given(st.lists(st.text("ab\x00é \n\x0b\u00a0", max_size=40), min_size=1, max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = split_words(pa.array(["before", *texts]).slice(1))
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    assert (actual.bounds[1:] - actual.bounds[:-1]).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), actual.hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_filters_rows_by_id_and_text_with_and_without_broadcast(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(corpus, "_BROADCAST_KEYS", broadcast_keys)
    rows = [(None, None), (None, "a"), (1, "a"), (1, "a"), (1, "b"), (2, "a")]
    df = with_conflicting_columns(documents(spark, rows))
    keys = corpus.select_keyed_texts(
        documents(spark, [(None, None), (1, "a"), (1, "a")])
    )
    matched_df = corpus.only(df, keys)
    unmatched_df = corpus.exclude_by_keys(df, keys)
    assert matched_df.columns == unmatched_df.columns == df.columns
    assert [row[:2] for row in to_sorted_tuples(matched_df)] == [
        (None, None),
        (1, "a"),
        (1, "a"),
    ]
    assert [row[:2] for row in to_sorted_tuples(unmatched_df)] == [
        (None, "a"),
        (1, "b"),
        (2, "a"),
    ]
