"""Tests that bytes streamed through Spark tasks match the synthetic source files."""

import gzip
import itertools
import random
from codecs import BOM_UTF8

import pyarrow as pa
import pytest

from epitally.llm.raw_files import RawFile, map_files
from tests.comparing import to_sorted_tuples

RANDOM_BYTES = random.Random(0).randbytes(300_000)
LINE_BREAK_BYTES = bytes(random.Random(1).choices(b"\r\n\0a", k=200_000))


def test_preserves_all_bytes_across_splits_and_batches(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "150k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    bodies = (b"", RANDOM_BYTES, LINE_BREAK_BYTES, gzip.compress(LINE_BREAK_BYTES))
    variants = itertools.product(
        (b"", BOM_UTF8), bodies, (b"", b"\r", b"\r\n", b"\r\n\r\n")
    )
    contents = {
        f"a+b é%20/{i}{extension}": b"".join(parts)
        for i, parts in enumerate(variants)
        for extension in (".warc", ".warc.gz")
    }
    (tmp_path / "a+b é%20").mkdir()
    for name, content in (contents | {"other.gz": RANDOM_BYTES}).items():
        (tmp_path / name).write_bytes(content)

    def join_chunks(file):
        remaining_bytes = b"".join(file)
        yield pa.record_batch(
            {"name": [file.name], "content": [file.skipped + remaining_bytes]}
        )

    schema = "name string, content binary"
    files_df = map_files(
        spark, str(tmp_path), (".warc", ".warc.gz"), join_chunks, schema
    )
    non_empty_files = [
        file for file in contents.items() if file[1] not in (b"", BOM_UTF8)
    ]
    assert to_sorted_tuples(files_df) == sorted(non_empty_files)


@pytest.mark.parametrize("size", [3, 5, 8, 100])
def test_raises_on_file_size_mismatch(size):
    with pytest.raises(OSError, match="4 were read"):
        list(RawFile("a.warc", size, iter([b"four"])))
