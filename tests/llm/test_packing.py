"""Tests for sequence packing, using a list-based reference bin packer and token round trips."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from epitally.llm.corpus import read_corpus
from epitally.llm.packing import OpenBins, assemble_sequences, pack, packed_pieces
from tests.comparing import to_sorted_tuples
from tests.llm.building import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def split_into_chunks(ids, capacity):
    """Return (start, token IDs) for each chunk of a document, with any partial chunk first."""
    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
    return [(max(end - capacity, 0), ids[max(end - capacity, 0) : end]) for end in ends]


def assert_gapless(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity


@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 4))
def test_uses_best_fit_and_closes_fullest_bin_first(sizes, max_open_bins):
    bins = OpenBins(12, max_open_bins)
    open_loads = []
    load_by_bin = defaultdict(int)
    for size in sizes:
        best_load = max((load for load in open_loads if load + size <= 12), default=0)
        if best_load:
            open_loads.remove(best_load)
        elif len(open_loads) == max_open_bins and size < 12:
            open_loads.remove(max(open_loads))
        if best_load + size < 12:
            open_loads.append(best_load + size)
        bin_id, offset = bins.place(size)
        assert offset == best_load == load_by_bin[bin_id]
        load_by_bin[bin_id] += size


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_sequences_preserve_tokens_of_edge_case_documents(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = make_edge_case_rows() + [
        (20 + count, " a" * count) for count in (62, 63, 64, 127)
    ]
    packed_df = pack(
        with_conflicting_columns(documents(spark, rows)), path, 64, open_sequences=3
    )
    pieces = packed_df.collect()
    assert_gapless(pieces, 64)

    sequences = {
        row.sequence_id: decode_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            p.doc_id,
            p.piece,
            p.start,
            *sequences[p.sequence_id][p.offset : p.offset + p.length],
        )
        for p in pieces
    )
    encode = Tokenizer.from_file(path).encode
    assert actual == Counter(
        (doc_id, piece_idx, start, *ids)
        for doc_id, text in rows
        for piece_idx, (start, ids) in enumerate(
            split_into_chunks(
                [*encode(text or "", add_special_tokens=False).ids, 0], 64
            )
        )
    )


def test_query_has_correct_checksums_and_under_one_percent_unused_capacity(
    spark, small_data, tokenizer
):
    pieces = packed_pieces(spark, small_data).collect()
    assert_gapless(pieces, 2048)
    assert sorted((p.doc_id, p.start, p.length, p.ids_crc32) for p in pieces) == sorted(
        (row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row in read_corpus(spark, small_data).collect()
        for start, ids in split_into_chunks([*tokenizer.encode(row.text).ids, 0], 2048)
    )
    assert (
        len({p.sequence_id for p in pieces})
        < 1.01 * sum(p.length for p in pieces) / 2048
    )


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(i // 2, make_random_text(i, i % 7)) for i in range(60)]
    forward_df, reversed_df = (
        pack(documents(spark, r).coalesce(1), capacity=40) for r in (rows, rows[::-1])
    )
    assert to_sorted_tuples(forward_df) == to_sorted_tuples(reversed_df)


def test_empty_input_returns_no_sequences(spark):
    assert not to_sorted_tuples(assemble_sequences(pack(documents(spark, []))))
