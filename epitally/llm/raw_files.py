"""Stream the raw bytes of large files through tasks, from any file system Spark supports.

Spark's binary source loads a whole file as a single value. Its text source streams, but normally
decompresses compressed files and splits the others across tasks. Hadoop's pass-through codec
disables both, so a file's lines reach one task in order and can be joined to reconstruct its bytes.
"""

import codecs
import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epitally.llm.corpus import Batches
from epitally.sources import files

# In compressed data, this two-byte sequence occurs about once every 64 KB.
_SEPARATOR = b"\r\n"


@dataclass
class RawFile:
    """A single-pass iterable of file chunks. ``name`` is the path relative to the input directory.

    The text source strips a leading byte order mark (BOM). This can only be detected from the file
    size at the end of iteration, at which point the BOM is stored in ``skipped``.
    """

    name: str
    size: int
    runs_of_lines: Iterator[bytes]
    skipped: bytes = b""

    def __iter__(self) -> Iterator[bytes]:
        remaining = self.size
        for index, lines in enumerate(self.runs_of_lines):
            chunk = _SEPARATOR + lines if index else lines
            remaining -= len(chunk)
            yield chunk
        if remaining >= len(codecs.BOM_UTF8):
            self.skipped = codecs.BOM_UTF8
        if remaining == len(self.skipped + _SEPARATOR):
            yield _SEPARATOR
        elif remaining != len(self.skipped):
            raise OSError(
                f"{self.name} has {self.size} bytes, but {self.size - remaining} were read"
            )


def map_files(
    spark: SparkSession,
    input_dir: str,
    extensions: Sequence[str],
    process_file: Callable[[RawFile], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``process_file`` to each file under ``input_dir`` with one of the given extensions.

    Files that are empty or contain only a byte order mark have no lines and are skipped.
    """
    root_depth = len(_split_path(files.qualify_path(spark, input_dir)))

    def read_lines(extension: str) -> DataFrame:
        options = {
            "recursiveFileLookup": "true",
            "pathGlobFilter": f"*{extension}",
            "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
            "io.compress.passthrough.extension": extension,
            # Spark's bundled shaded Hadoop client reads the same setting from this key.
            "org.apache.hadoop.shaded.io.compress.passthrough.extension": extension,
        }
        lines = spark.read.options(**options).text(
            input_dir, lineSep=_SEPARATOR.decode()
        )
        return lines.selectExpr(
            "_metadata.file_path", "_metadata.file_size", "binary(value) line"
        )

    def read_partition(batches: Batches) -> Batches:
        for (path, size), chunks in itertools.groupby(
            _iter_file_chunks(batches), lambda c: c[:2]
        ):
            relative_path = unquote("/".join(_split_path(path)[root_depth:]))
            yield from process_file(
                RawFile(relative_path, size, (lines for *_, lines in chunks))
            )

    return reduce(DataFrame.union, map(read_lines, extensions)).mapInArrow(
        read_partition, schema
    )


def _iter_file_chunks(batches: Batches) -> Iterator[tuple[str, int, bytes]]:
    """Yield the path, file size and joined lines of each file in each batch."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch["file_path"]).run_ends.to_pylist()
        for start, end in itertools.pairwise([0, *run_ends]):
            path, size = (
                batch[name][start].as_py() for name in ("file_path", "file_size")
            )
            yield path, size, _SEPARATOR.join(batch["line"][start:end].to_pylist())


def _split_path(path: str) -> list[str]:
    return list(filter(None, path.split("/")))
