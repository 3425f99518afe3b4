"""Readers for ``<name>.parquet`` input tables and for folders of text or JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from epitally.formats import feed_lines
from epitally.model import COUNTS

SCHEMAS = {
    "feed_messages": (
        "message_id bigint, message_key string, payload binary, "
        "topic_partition int, topic_offset bigint, broker_time timestamp"
    ),
    "country_reports": (
        "report_id bigint, country_code string, country_name string, report_time timestamp, "
        + ", ".join(f"{column} bigint" for column in COUNTS)
    ),
    "summary_polls": "poll_id bigint, source_id bigint, polled_at timestamp, response_body string",
    "result_messages": "message_id bigint, topic string, payload binary, broker_time timestamp",
    "landed_lines": (
        "line_id bigint, folder string, file_name string, landed_at timestamp, line_text string"
    ),
    "country_registry": "country_code string, country_name string",
    "continent_map": "country_code string, continent string",
}

# Process a backlog in micro-batches of this many bytes per core, so that a failed run loses only
# its last batch.
_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024

# By default, a file stream ignores files more than a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "365000d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored feed into typed records with message ID, position and arrival time."""
    return feed_lines.parse(read_table(spark, data_dir, "feed_messages"))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing files, followed by newly added ones."""
    path = table_path(data_dir, name)
    return stream_files(spark, path, SCHEMAS[name], past_losses=name == "feed_messages")


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    single_batch: bool = False,
    past_losses: bool = False,
) -> DataFrame:
    """Stream the Parquet files at or under ``path``, reading each once regardless of age.

    A file deleted before it is read raises an error, unless ``past_losses`` is set. With
    ``single_batch``, a micro-batch reads all available files with no size limit.
    """
    return (
        _file_reader(spark, single_batch, past_losses)
        .schema(schema)
        .parquet(_to_glob_pattern(path))
    )


def stream_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each line of the text files under a folder as a feed message ``payload``.

    Lines end with LF, CR or CRLF. Compression is inferred from the file extension.
    """
    lines = _file_reader(spark, past_losses=True).text(_to_glob_pattern(folder))
    return lines.selectExpr("binary(value) AS payload")


def stream_documents(
    spark: SparkSession, folder: str, whole_text: bool = False
) -> DataFrame:
    """Stream a folder's JSON files as ``file_name`` and ``response_body``, per line or per file."""
    documents = _file_reader(spark).text(_to_glob_pattern(folder), wholetext=whole_text)
    # Spark returns a URI-encoded file name. Escape plus signs so they are not decoded as spaces.
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
    return documents.selectExpr(file_name_expr, "value AS response_body")


def _file_reader(
    spark: SparkSession, single_batch: bool = False, past_losses: bool = False
) -> DataStreamReader:
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        ignoreMissingFiles=past_losses,
        maxFileAge=_UNLIMITED_FILE_AGE,
    )
    max_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return reader if single_batch else reader.option("maxBytesPerTrigger", max_bytes)


def _to_glob_pattern(path: str) -> str:
    """Convert a streaming source path to a glob pattern.

    A plain path must be an existing folder, whereas a glob may also match a file or nothing yet.
    """
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"
