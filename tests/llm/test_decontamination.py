"""Tests for benchmark decontamination, using edit distances over full documents as the reference."""

import random

import numpy as np
import pyarrow as pa

from epitally.llm import cgk
from epitally.llm.cgk import ItemIndex, infix_distances
from epitally.llm.corpus import read_corpus
from epitally.llm.decontamination import (
    benchmark_matches,
    drop_contaminated,
    find_benchmark_items,
    split_normalized_words,
)
from tests.building import make_df
from tests.comparing import to_sorted_tuples
from tests.llm.building import (
    WORDS,
    documents,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def distance(item, text):
    """Return the minimum word-level edit distance between the item and any span of the text."""
    words = text.split()
    costs = [0] * (len(words) + 1)
    for i, item_word in enumerate(item.split(), 1):
        prev_costs, costs = costs, [i]
        for j, word in enumerate(words):
            indel_cost = min(prev_costs[j + 1], costs[-1]) + 1
            costs.append(min(prev_costs[j] + (word != item_word), indel_cost))
    return min(costs)


def apply_random_edits(rng, item, num_edits):
    words = item.split()
    for pos in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        new_word = rng.choice(WORDS)
        words[pos : pos + 1] = rng.choice([[], [new_word], [new_word, words[pos]]])
    return " ".join(words)


def test_search_meets_recall_target_without_false_positives():
    rng = random.Random(1)
    items = [make_random_text(seed, rng.randrange(8, 90)) for seed in range(150)]
    cases = [
        (
            item_idx,
            max_edits,
            f"{make_random_text(998, 9)} {apply_random_edits(rng, item, edits)} {make_random_text(999, 9)}",
        )
        for item_idx, item in enumerate(items)
        for max_edits in [len(item.split()) * 15 // 100]
        for edits in (0, max_edits, max_edits, max_edits, 2 * max_edits + 1)
    ]
    index = ItemIndex(
        split_normalized_words(pa.array(items)), edit_percent=15, recall=0.95
    )
    matches = index.search(
        split_normalized_words(pa.array([text for *_, text in cases]))
    )
    edits_by_match = {
        (row, item_idx): edits for row, item_idx, edits in matches.T.tolist()
    }

    for (row, item_idx), edits in edits_by_match.items():
        assert (
            distance(items[item_idx], cases[row][2])
            == edits
            <= len(items[item_idx].split()) * 15 // 100
        )
    hits_at_limit = []
    for row, (item_idx, max_edits, text) in enumerate(cases):
        true_distance = distance(items[item_idx], text)
        assert true_distance or (row, item_idx) in edits_by_match
        if true_distance == max_edits:
            hits_at_limit.append((row, item_idx) in edits_by_match)
    assert len(hits_at_limit) > 300 and np.mean(hits_at_limit) >= 0.95


def test_finds_items_sharing_a_template_without_comparing_all_pairs(monkeypatch):
    rng = random.Random(2)
    template = make_random_text(9000, 40)
    comparison_counts = []
    items = [f"{template} {make_random_text(seed, 20)}" for seed in range(100)]
    contaminated_texts = [
        f"{make_random_text(9001, 30)} {apply_random_edits(rng, item, 9)}"
        for item in items
    ]
    index = ItemIndex(
        split_normalized_words(pa.array(items)), edit_percent=15, recall=0.95
    )

    def spy_infix_distances(patterns, *args):
        comparison_counts.append(len(patterns))
        return infix_distances(patterns, *args)

    monkeypatch.setattr(cgk, "infix_distances", spy_infix_distances)
    matches = index.search(
        split_normalized_words(pa.array(items + contaminated_texts + [template] * 100))
    ).T.tolist()
    assert matches[:100] == [[i, i, 0] for i in range(100)]
    assert len(matches) >= 195
    for row, item_idx, edits in matches[100:]:
        assert (
            row - 100 == item_idx
            and distance(items[item_idx], contaminated_texts[item_idx]) == edits
        )
    assert sum(comparison_counts) < 300 * len(items) / 3


def test_finds_all_items_in_large_hash_bucket():
    items = [f"{make_random_text(1, 30)} {word}" for word in WORDS[:200]]
    index = ItemIndex(
        split_normalized_words(pa.array(items)), edit_percent=15, recall=0.95
    )
    matches = index.search(
        split_normalized_words(
            pa.array([make_random_text(2, 50), items[0], make_random_text(3, 50)])
        )
    )
    assert matches.T.tolist() == [[1, i, min(i, 1)] for i in range(200)]


def test_cgk_walk_past_end_of_last_text_returns_no_matches():
    index = ItemIndex(
        split_normalized_words(pa.array([make_random_text(1, 12) + " end" * 20])),
        15,
        0.999,
    )
    assert not index.search(
        split_normalized_words(pa.array([make_random_text(1, 12) + " end"]))
    ).size


def test_handles_edge_case_items_and_documents_across_blocks(spark):
    last_words = " ".join(make_random_text(10, 70_000).split()[-20:])
    items = [
        (1, None),
        (2, " ?! "),
        (3, last_words),
        (3, last_words),
        (None, make_random_text(8, 30)),
    ]
    items += [
        (4, make_random_text(5, 12).upper().replace(" ", ",\n")),
        (5, "「日本語の文」"),
        (6, make_random_text(7, 40)),
    ]
    split_item_rows = [
        (20, make_random_text(21, 15)),
        (21, " ".join(make_random_text(21, 30).split()[15:])),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows(70_000) + split_item_rows)
    ).coalesce(1)
    benchmark_df = make_df(spark, ITEMS_SCHEMA, [*items, (7, make_random_text(21, 30))])
    matches_df = find_benchmark_items(docs_df, benchmark_df, block_chars=500)
    assert to_sorted_tuples(matches_df.select("doc_id", "item_id", "edits")) == [
        (None, None, 0),
        (5, 4, 0),
        (5, 4, 0),
        (6, 6, 0),
        (9, 5, 0),
        (10, 3, 0),
    ]
    clean_df = drop_contaminated(docs_df, matches_df)
    assert clean_df.columns == docs_df.columns
    assert [row[0] for row in to_sorted_tuples(clean_df)] == [1, 2, 3, 4, 6, 11, 20, 21]


def test_matches_excerpt_of_very_long_item(spark):
    item = make_random_text(1, 20_000)
    excerpt = " ".join(item.split()[9000:9600])
    docs_df = documents(
        spark,
        [
            (1, item),
            (2, f"{make_random_text(2, 50)} {excerpt}"),
            (3, make_random_text(3, 999)),
        ],
    )
    matches_df = find_benchmark_items(
        docs_df, make_df(spark, ITEMS_SCHEMA, [(7, item)])
    )
    assert to_sorted_tuples(matches_df.select("doc_id", "item_id", "edits")) == [
        (1, 7, 0),
        (2, 7, 0),
    ]


def test_empty_documents_or_items_return_no_matches(spark):
    assert not to_sorted_tuples(
        find_benchmark_items(
            documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a b")])
        )
    )
    assert not to_sorted_tuples(
        find_benchmark_items(
            documents(spark, [(1, "a b")]), make_df(spark, ITEMS_SCHEMA, [])
        )
    )


def test_query_returns_exactly_the_contaminated_documents(spark, small_data):
    def normalize(text):
        return " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )

    texts = {
        row.doc_id: normalize(row.text)
        for row in read_corpus(spark, small_data).collect()
    }
    benchmark_df = read_corpus(spark, small_data, "benchmark")
    items = {row.item_id: normalize(row.text) for row in benchmark_df.collect()}
    expected = [
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    ]
    assert expected
    assert [
        row[:2] for row in to_sorted_tuples(benchmark_matches(spark, small_data))
    ] == sorted(expected)
