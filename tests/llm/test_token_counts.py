"""Tests that prefix token counts match tokenizing each prefix from scratch."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epitally.llm import token_counts
from epitally.llm.corpus import read_corpus
from epitally.llm.tokenizing import read_tokenizer
from tests.comparing import to_sorted_tuples
from tests.llm.building import documents, make_edge_case_rows, with_conflicting_columns

# Fragments that exercise the pre-tokenizer's special cases.
TEXT_FRAGMENTS = [
    *(" ", " ", "  ", "\n", "\r\n", "\t", "\u00a0", "\u3000", "\x85", "\x1c", "\u200b"),
    *(
        "'",
        "'re",
        "'ll",
        "'s",
        "'v",
        "<|endoftext|>",
        "<|end",
        "|>",
        "...",
        "-" * 9,
        "1",
        "2024",
    ),
    *("a", "aaa", "the", "unbelievable", "ing", "é", "ß", "à", "日本", "😀", "e\u0301"),
]


def count_tokens_per_prefix(tokenizer, text):
    return [len(tokenizer.encode(text[:length]).ids) for length in range(len(text) + 1)]


@pytest.fixture(scope="module")
def counter():
    return token_counts.PrefixCounter(read_tokenizer())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=10).map(
        "".join
    )
)
def test_prefix_counts_match_tokenizer(tokenizer, counter, text):
    assert counter.counts(text).tolist() == count_tokens_per_prefix(tokenizer, text)


def test_persisted_counts_give_exact_token_budget_results(spark, tmp_path, tokenizer):
    rng = random.Random(1)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=i % 20)) for i in range(400)]
    counts_df = token_counts.count_prefix_tokens(
        documents(spark, enumerate(texts)).coalesce(2)
    )
    counts_df.write.parquet(f"{tmp_path}/counts")
    result_df = spark.read.parquet(f"{tmp_path}/counts").select(
        "text",
        "prefix_tokens",
        token_counts.prefix_token_count(9),
        token_counts.truncate_to_budget(5),
    )
    num_non_monotonic = 0
    for text, stored_counts, prefix_count, truncated in result_df.collect():
        expected_counts = count_tokens_per_prefix(tokenizer, text)
        assert stored_counts == expected_counts
        assert prefix_count == expected_counts[:10][-1]
        assert (
            truncated
            == text[: max(n for n, count in enumerate(expected_counts) if count <= 5)]
        )
        num_non_monotonic += expected_counts != sorted(expected_counts)
    assert num_non_monotonic > 100


def test_counts_all_tokens_in_edge_case_documents(spark, tokenizer):
    counts_df = token_counts.count_prefix_tokens(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    actual = [
        tuple(row)
        for row in counts_df.select(
            "doc_id", token_counts.prefix_token_count()
        ).collect()
    ]
    assert actual == [
        (doc_id, len(tokenizer.encode(text or "").ids))
        for doc_id, text in make_edge_case_rows()
    ]
    assert not to_sorted_tuples(token_counts.count_prefix_tokens(documents(spark, [])))


def test_query_counts_match_tokenizer(spark, small_data, tokenizer):
    texts = dict(read_corpus(spark, small_data).select("doc_id", "text").collect())
    for row in token_counts.token_budgets(spark, small_data).collect():
        text = texts.pop(row.doc_id)
        count = len(tokenizer.encode(text).ids)
        assert row[1:4] == (len(text.encode()), count, count > 1024)
        assert (
            min(count, 1023)
            <= len(tokenizer.encode(text[: row.chars_within_limit]).ids)
            <= 1024
        )
    assert not texts


def test_rejects_tokenizer_that_normalizes_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.count_prefix_tokens(documents(spark, []), path)
