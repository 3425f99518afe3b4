"""Write web pages as WARC 1.1 files (ISO 28500), and parse records even from corrupt files."""

import gzip
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from epitally.llm.corpus import SHUFFLE_CLEANUP_CONF, sanitize_text
from epitally.session import defaults
from epitally.sources import files

_GZIP, _BLANK_LINE = b"\x1f\x8b\x08", b"\r\n\r\n"
_RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
_FIELD = re.compile(rb"([\w-]+):[ \t]*([^\r\n]*)")

# Maximum header size, and the read size used for scanning and decompression.
_HEADER_BYTES = 1024 * 1024
_STEP_BYTES = 16 * 1024


class Record(NamedTuple):
    """A byte range of a file. It is ``readable`` if it is a complete, valid record."""

    offset: int
    content: bytearray
    readable: bool = False
    record_id: str | None = None
    target_uri: str | None = None


class _ChunkBuffer:
    """A sliding buffer over a chunked file that retains only the bytes from ``start`` onward."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = iter(chunks)
        self._held = bytearray()
        self.start = 0

    def read(self, offset: int, length: int) -> bytearray:
        """Return ``length`` bytes from a file offset, or fewer at end of file."""
        index = offset - self.start
        while (
            len(self._held) < index + length
            and (chunk := next(self._chunks, None)) is not None
        ):
            self._held += chunk
        return self._held[index : index + length]

    def release(self, end: int) -> tuple[int, bytearray]:
        """Remove the buffered bytes before ``end``, and return their start offset and content."""
        offset = self.start
        content = self.read(self.start, end - self.start)
        del self._held[: len(content)]
        self.start += len(content)
        return offset, content


def find_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """Split a file of plain or gzip-compressed records into byte ranges that cover the whole file.

    Chunks may be of any size, and only one range is buffered at a time. After corrupt data,
    parsing resumes at the next complete record.
    """
    file, position = _ChunkBuffer(chunks), 0
    # Scan windows overlap so that a record marker spanning a boundary is not missed.
    while window := file.read(position, 2 * _STEP_BYTES):
        if not (marker := _RECORD_START.search(window)):
            position += _STEP_BYTES
            continue
        start = position + marker.start()
        position = start + 1
        read_record = _read_compressed if marker[0] == _GZIP else _read_plain
        if parsed := read_record(file, start):
            if file.start < start:
                yield Record(*file.release(start))
            position, fields = parsed
            identifiers = fields.get("warc-record-id"), fields.get("warc-target-uri")
            yield Record(*file.release(position), True, *identifiers)
    if file.start < position:
        yield Record(*file.release(position))


def _fields(header: re.Match | None) -> dict[str, str]:
    pairs = _FIELD.findall(header[1]) if header else []
    return {
        name.decode().lower(): value.decode(errors="replace") for name, value in pairs
    }


def _read_plain(file: _ChunkBuffer, start: int) -> tuple[int, dict[str, str]] | None:
    """Return the end offset and header fields if a blank line follows Content-Length bytes."""
    header = _HEADER.match(file.read(start, _STEP_BYTES))
    header = header or _HEADER.match(file.read(start, _HEADER_BYTES))
    fields = _fields(header)
    if not re.fullmatch("[0-9]{1,18} *", fields.get("content-length", "")):
        return None
    end = start + header.end() + int(fields["content-length"])
    is_terminated = file.read(end, len(_BLANK_LINE)) == _BLANK_LINE
    return (end + len(_BLANK_LINE), fields) if is_terminated else None


def _read_compressed(
    file: _ChunkBuffer, start: int
) -> tuple[int, dict[str, str]] | None:
    """Return a gzip member's end offset and header fields, or None if truncated or corrupt."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    head = b""
    end = start
    while not decompressor.eof:
        chunk = file.read(end, _STEP_BYTES)
        if not chunk:
            return None
        try:
            head += decompressor.decompress(chunk)[: _HEADER_BYTES - len(head)]
        except zlib.error:
            return None
        end += len(chunk)
    return end - len(decompressor.unused_data), _fields(_HEADER.match(head))


def response_record(date: str) -> Column:
    """Build a WARC record from ``page_id``, ``url`` and ``html``, treating null text as empty."""
    html = sanitize_text("html")
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    block = concat(format_string(http_header, octet_length(html)), html)
    digest = md5(concat_ws(" ", "page_id", "url", xxhash64("html")))
    warc_header = format_string(
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:%s>\r\nWARC-Date: %s\r\n"
        "WARC-Target-URI: %s\r\nContent-Type: application/http; msgtype=response\r\n"
        "Content-Length: %d\r\n\r\n",
        regexp_replace(digest, "^(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-8$4-"),
        lit(date),
        regexp_replace(sanitize_text("url"), r"\s", "%20"),
        octet_length(block),
    )
    return concat(warc_header, block, lit(_BLANK_LINE.decode())).cast("binary")


def write_archive(
    pages: DataFrame, output_dir: str, date: str, pages_per_file: int = 5000
) -> None:
    """Write the pages to ``output_dir`` as ``.warc.gz`` files, with one gzip member per record.

    Pages are distributed evenly across files, regardless of id or host. Duplicates are kept, other
    columns are ignored, and empty input produces no files. ``date`` is the capture time.
    """

    @arrow_udf("binary")
    def compress_records(records: pa.Array) -> pa.Array:
        members = (gzip.compress(record.as_py(), 1, mtime=0) for record in records)
        return pa.array(members, pa.binary(), size=len(records))

    members = pages.select(compress_records(response_record(date)).alias("content"))
    partitioned = members.repartition(
        pages.count() // pages_per_file + 1
    ).sortWithinPartitions("content")
    file_name = format_string("pages-%06d.warc.gz", spark_partition_id())
    with defaults(pages.sparkSession, SHUFFLE_CLEANUP_CONF):
        write_files(partitioned.withColumn("file", file_name), output_dir)


def write_files(df: DataFrame, output_dir: str) -> None:
    """Write each ``file`` from the gzip members in ``content``. Its rows must share a partition.

    Spark's text writer ends every row with a separator. Here the separator replaces the trailing
    zero byte of a gzip member under 16 MB; any other content is padded with an empty member.
    """
    spark, content = df.sparkSession, col("content")
    padded = concat(content, lit(gzip.compress(b"", mtime=0)))
    terminated = when(substring(content, -1, 1) == lit(b"\0"), content).otherwise(
        padded
    )
    lines = df.select(
        "file", substring(terminated, 1, F.length(terminated) - 1).cast("string")
    )
    files.make_folder(spark, output_dir)
    with files.staging_folder(spark, output_dir) as staging:
        lines.write.option("maxRecordsPerFile", 0).partitionBy("file").text(
            staging, lineSep="\0"
        )
        for partition in files.list_names(spark, staging):
            (part_file,) = files.list_names(spark, f"{staging}/{partition}")
            file_name = partition.removeprefix("file=")
            files.move(
                spark, f"{staging}/{partition}/{part_file}", f"{output_dir}/{file_name}"
            )
