"""Tests for WARC round trips and for the fixity audit, using simulated corruption."""

import gzip
import itertools
from codecs import BOM_UTF8

import pytest
from hypothesis import given
from hypothesis import strategies as st

from epitally.llm import fixity
from epitally.llm.warc import find_records, write_archive
from tests.building import make_df
from tests.comparing import to_sorted_tuples
from tests.llm.building import PAGES_SCHEMA, make_random_text, with_conflicting_columns


def make_record(record_id, body=None):
    body = body or make_random_text(record_id, 300).encode()
    header = b"WARC/1.0\r\nWARC-Record-ID: <%d>\r\ncontent-length: %d\r\n\r\n" % (
        record_id,
        len(body),
    )
    return header + body + b"\r\n\r\n"


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


UNCOMPRESSED_RECORDS = [make_record(record_id) for record_id in range(600)]
GZIPPED_RECORDS = [gzip.compress(data, mtime=0) for data in UNCOMPRESSED_RECORDS[:40]]
INTACT_AND_TRUNCATED_RECORDS = [
    UNCOMPRESSED_RECORDS[0],
    GZIPPED_RECORDS[1],
    GZIPPED_RECORDS[2][:50],
    UNCOMPRESSED_RECORDS[3][:40],
]


@pytest.fixture
def tree_of(spark, tmp_path):
    replica_ids = itertools.count()

    def build_hash_tree(records_by_file):
        replica_dir = tmp_path / f"replica {next(replica_ids)}"
        (replica_dir / "sub").mkdir(parents=True)
        for name, records in records_by_file.items():
            (replica_dir / name).write_bytes(b"".join(records))
        return fixity.hash_replica(spark, str(replica_dir))

    return build_hash_tree


@given(
    st.lists(st.sampled_from(INTACT_AND_TRUNCATED_RECORDS) | st.binary()),
    st.integers(1, 5000),
)
def test_segments_cover_every_byte_once_for_any_chunk_size(parts, chunk_size):
    content, reassembled = b"".join(parts), b""
    segments = list(
        find_records(
            content[start : start + chunk_size]
            for start in range(0, len(content), chunk_size)
        )
    )
    for segment in segments:
        assert segment.offset == len(reassembled) and segment.content
        reassembled += segment.content
    assert reassembled == content
    assert segments == list(find_records([content]))


@pytest.mark.parametrize("gap", [16_380, 32_763, 32_768, 100_000])
def test_finds_record_after_corrupt_segment(gap):
    segments = find_records([bytes(gap), UNCOMPRESSED_RECORDS[0], bytes(gap)])
    expected = [(gap, False), (len(UNCOMPRESSED_RECORDS[0]), True), (gap, False)]
    assert [
        (len(segment.content), segment.readable) for segment in segments
    ] == expected


def test_records_are_parsed_lazily():
    records = itertools.islice(
        find_records(itertools.cycle([UNCOMPRESSED_RECORDS[0], GZIPPED_RECORDS[1]])),
        100,
    )
    assert [record.record_id for record in records] == ["<0>", "<1>"] * 50


def test_nested_record_is_treated_as_payload():
    records = list(find_records([make_record(1, make_record(2)), make_record(3)]))
    assert [(record.record_id, record.readable) for record in records] == [
        ("<1>", True),
        ("<3>", True),
    ]


def test_edge_case_pages_round_trip_through_standard_gzip_members(spark, tmp_path):
    rows = [
        (1, None, None),
        (None, "x://a\r\nb", ""),
        (3, "x://é", "😀\0\r\n\r\nWARC/1.1\r\n"),
    ]
    rows += [(4, "x://same", "twice")] * 2 + [(5, "x://long", "a" * 17_000_000)]
    pages_df = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    write_archive(pages_df, str(tmp_path), "2024-01-01T00:00:00Z", pages_per_file=4)
    bodies = []
    for path in tmp_path.glob("*.warc.gz"):
        for segment in find_records([path.read_bytes()]):
            assert segment.readable
            if decompressed := gzip.decompress(segment.content):
                assert [record.readable for record in find_records([decompressed])] == [
                    True
                ]
                bodies.append(decompressed.split(b"\r\n\r\n", 2)[2][:-4].decode())
    assert sorted(bodies) == sorted(html or "" for *_, html in rows)


def test_audit_locates_each_type_of_corruption(tree_of):
    intact = {
        "a.warc": UNCOMPRESSED_RECORDS,
        "sub/a.warc": UNCOMPRESSED_RECORDS[:3],
        "b.warc.gz": GZIPPED_RECORDS,
        "c.warc": UNCOMPRESSED_RECORDS[:4],
    }
    intact |= {
        "cut.warc.gz": GZIPPED_RECORDS[:3],
        "lost.warc": UNCOMPRESSED_RECORDS[:1],
    }
    corrupted = {
        "a.warc": [
            *UNCOMPRESSED_RECORDS[:500],
            flip_bit(UNCOMPRESSED_RECORDS[500], 99),
            *UNCOMPRESSED_RECORDS[501:],
        ],
        "sub/a.warc": [*UNCOMPRESSED_RECORDS[:3], UNCOMPRESSED_RECORDS[2]],
        "b.warc.gz": [
            *GZIPPED_RECORDS[:7],
            flip_bit(GZIPPED_RECORDS[7], 0),
            *GZIPPED_RECORDS[8:39],
            flip_bit(GZIPPED_RECORDS[39], 200),
        ],
        "c.warc": [UNCOMPRESSED_RECORDS[0], *UNCOMPRESSED_RECORDS[2:4]],
        "cut.warc.gz": [GZIPPED_RECORDS[0], GZIPPED_RECORDS[1][:100]],
    }
    report = fixity.audit(tree_of(intact), tree_of(corrupted)).toArrow()
    assert to_sorted_tuples(
        report.select(["file", "record_id", "status", "found_readable"])
    ) == [
        ("a.warc", "<500>", "altered", True),
        ("b.warc.gz", "<39>", "altered", False),
        ("b.warc.gz", "<7>", "altered", False),
        ("c.warc", "<1>", "missing", None),
        ("c.warc", "<2>", "moved", True),
        ("c.warc", "<3>", "moved", True),
        ("cut.warc.gz", "<1>", "altered", False),
        ("cut.warc.gz", "<2>", "missing", None),
        ("lost.warc", "<0>", "missing", None),
        ("sub/a.warc", "<2>", "extra", True),
    ]
    locations = to_sorted_tuples(
        report.select(["file", "found_offset", "found_length"])
    )
    assert locations[0] == (
        "a.warc",
        len(b"".join(UNCOMPRESSED_RECORDS[:500])),
        len(UNCOMPRESSED_RECORDS[500]),
    )


def test_audit_reports_leading_bom_as_corruption(tree_of):
    intact_tree = tree_of({"a.warc": UNCOMPRESSED_RECORDS[:1]})
    bom_tree = tree_of({"a.warc": [BOM_UTF8, UNCOMPRESSED_RECORDS[0]]})
    report_df = fixity.audit(intact_tree, bom_tree).select(
        "status", "found_offset", "found_length"
    )
    assert to_sorted_tuples(report_df) == [
        ("extra", 0, 3),
        ("moved", 3, len(UNCOMPRESSED_RECORDS[0])),
    ]


def test_mismatched_leaves_are_limited_to_corrupted_range(tree_of):
    intact = {"a.warc": UNCOMPRESSED_RECORDS, "b.warc": UNCOMPRESSED_RECORDS}
    corrupted = intact | {
        "b.warc": [
            *UNCOMPRESSED_RECORDS[:300],
            flip_bit(UNCOMPRESSED_RECORDS[300], 99),
            *UNCOMPRESSED_RECORDS[301:],
        ]
    }
    mismatched_df = fixity.find_mismatched_leaves(tree_of(intact), tree_of(corrupted))
    corrupted_range = len(b"".join(UNCOMPRESSED_RECORDS[:300])) // fixity.RANGE_BYTES
    assert set(to_sorted_tuples(mismatched_df.select("file", "parent"))) == {
        ("b.warc", corrupted_range)
    }


def test_root_digests_match_only_for_identical_replicas(spark, tmp_path, tree_of):
    base_tree = tree_of({"a.warc": UNCOMPRESSED_RECORDS[:2]})
    identical_tree = tree_of({"a.warc": UNCOMPRESSED_RECORDS[:2]})
    write_archive(
        make_df(spark, PAGES_SCHEMA, []), f"{tmp_path}/none", "2024-01-01T00:00:00Z"
    )
    different_trees = [
        tree_of({"a.warc": UNCOMPRESSED_RECORDS[1::-1]}),
        tree_of({"b.warc": UNCOMPRESSED_RECORDS[:2]}),
    ]
    different_trees.append(fixity.hash_replica(spark, f"{tmp_path}/none"))
    assert (
        len(
            {
                fixity.compute_root_digest(tree)
                for tree in (base_tree, identical_tree, *different_trees)
            }
        )
        == 4
    )
    assert not to_sorted_tuples(fixity.audit(base_tree, identical_tree))
