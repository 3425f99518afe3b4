"""Tests for the Jaccard join against brute force, forcing splits and tiling on small inputs."""

import itertools
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epitally.llm.jaccard_join import (
    NEAR_DUPLICATE_COMPONENTS_SQL,
    jaccard_join,
    keep_one_per_component,
    near_duplicate_components,
)
from epitally.llm.voronoi import JoinConfig, Tile
from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.llm.building import (
    WORDS,
    run_duckdb_sql,
    documents,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Each case holds a join config, which controls region partitioning, and the all_links flag.
SETTINGS = {
    "in tasks": (JoinConfig(pivots=2), False),
    "in tasks, all links": (JoinConfig(pivots=2), True),
    "split by Spark": (JoinConfig(pivots=1, task_shingles=2000, splits=2), False),
    "split by Spark, all links": (
        JoinConfig(pivots=2, task_shingles=3000, splits=2),
        True,
    ),
    "tiles only, all links": (JoinConfig(task_shingles=12_000, splits=0), True),
    "low threshold, all links": (JoinConfig(percent=45), True),
}


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE))
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def make_near_duplicate_texts():
    """Generate edit chains, variants of one text, shared passages and threshold boundary cases."""
    rng, texts = random.Random(1), []
    for seed, num_words, num_variants, max_parents in [
        (1, 120, 150, 999),
        (2, 60, 60, 1),
        (3, 12, 20, 999),
    ]:
        variants = [make_random_text(seed, num_words).split()]
        for _ in range(num_variants):
            words = list(rng.choice(variants[:max_parents]))
            for _ in range(rng.randint(1, 3)):
                pos = rng.randrange(len(words))
                num_inserted = rng.randrange(3)
                words[pos : pos + rng.randrange(2)] = rng.choices(WORDS, k=num_inserted)
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        f"{make_random_text(4, 50)} {make_random_text(100 + length, length)}"
        for length in range(2, 40)
    ]
    texts += [
        make_random_text(5, 104),
        make_random_text(5, 84),
        make_random_text(5, 67),
        make_random_text(6, 9),
        make_random_text(6, 8),
        make_random_text(6, 7),
    ]
    texts += [
        "Few WORDS",
        "few\nwords ",
        "few words too",
        "Ä",
        "ä",
        "",
        "",
        None,
        *texts[:5],
    ]
    rng.shuffle(texts)
    return texts


TEXTS = make_near_duplicate_texts()
SHINGLE_SETS = list(map(shingles, TEXTS))


def brute_force_similar_pairs(threshold_percent):
    pairs = itertools.combinations(enumerate(SHINGLE_SETS), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


@pytest.fixture(scope="module")
def outcomes(spark, start_cases):
    def run_case(case):
        config, all_links = SETTINGS[case]
        result = jaccard_join(
            documents(spark, enumerate(TEXTS)).coalesce(2), 5, config, all_links
        )
        per_doc_df = result.link_counts() if all_links else result.components()
        set_ids = dict(result.membership.select("doc_id", "set_id").collect())
        return (
            set_ids,
            set(to_sorted_tuples(result.links)),
            to_sorted_tuples(per_doc_df.drop("text_hash", "is_first")),
        )

    return start_cases(run_case)


@pytest.mark.parametrize("case", SETTINGS)
def test_links_and_components_match_brute_force(outcomes, case):
    set_ids, links, per_doc_rows = outcomes[case].result()
    config, all_links = SETTINGS[case]
    pairs = brute_force_similar_pairs(config.percent)
    expected_links = {
        tuple(sorted((set_ids[i], set_ids[j])))
        for i, j in pairs
        if SHINGLE_SETS[i] != SHINGLE_SETS[j]
    }
    if all_links:
        assert links == expected_links
        counts = Counter(itertools.chain(*pairs))
        assert per_doc_rows == [(i, counts[i]) for i in range(len(TEXTS))]
        return
    assert links <= expected_links
    labels = list(range(len(TEXTS)))
    for i, j in pairs:
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    assert per_doc_rows == [
        (i, len(SHINGLE_SETS[i]), label) for i, label in enumerate(labels)
    ]


def test_link_count_is_linear_for_large_near_duplicate_cluster(spark):
    texts = [f"{make_random_text(1, 100)} {i}" for i in range(3000)]
    assert 2999 <= jaccard_join(documents(spark, enumerate(texts))).links.count() < 6000


def test_deduplicates_edge_case_documents_by_component(spark):
    rows = make_edge_case_rows() + [
        (0, make_random_text(10, 29_000)),
        (12, make_random_text(8, 41)),
        (2, ""),
        (None, "alone"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    components_df = jaccard_join(docs_df).components()
    duplicates_df = components_df.filter("doc_id IS DISTINCT FROM component_id")
    assert to_sorted_tuples(duplicates_df.select("doc_id", "component_id")) == [
        (None, 12),
        (10, 0),
    ]
    deduplicated_df = keep_one_per_component(docs_df, components_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in to_sorted_tuples(deduplicated_df)] == [
        None,
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        9,
        11,
        12,
    ]


def test_empty_input_returns_no_components(spark):
    assert not to_sorted_tuples(jaccard_join(documents(spark, [])).components())


def test_query_matches_reference_sql(spark, small_data):
    expected = run_duckdb_sql(NEAR_DUPLICATE_COMPONENTS_SQL, small_data)
    assert_same_rows(near_duplicate_components(spark, small_data), expected)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.frozensets(st.integers(0, 11), min_size=1),
        min_size=2,
        max_size=25,
        unique=True,
    ),
    st.sampled_from([40, 60, 80, 100]),
    st.integers(1, 3),
)
def test_recursive_tile_join_finds_all_links(sets, threshold_percent, num_pivots):
    roles = {"seeker": True, "partner": True, "pivot": False}
    rows = [
        {
            "set_id": set_id,
            "n_shingles": len(members),
            "shingles": sorted(members),
            **roles,
        }
        for set_id, members in enumerate(sets)
    ]
    tile = Tile(
        pa.Table.from_pylist(rows),
        JoinConfig(threshold_percent, num_pivots),
        all_links=True,
    )
    tile.join()
    pairs = itertools.combinations(enumerate(sets), 2)
    expected_links = {
        (i, j)
        for (i, a), (j, b) in pairs
        if 100 * len(a & b) >= threshold_percent * len(a | b)
    }
    assert {tuple(sorted(pair)) for pair in np.hstack(tile.links).T} == expected_links
