"""Ingest a stream of summary documents, from polls or saved files, into the feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
)

from epitally.formats import feed_lines, summary_documents
from epitally.model import FEED_FIELDS
from epitally.sources.inputs import stream_documents, stream_table
from epitally.sources.topics import MESSAGE_SCHEMA, BatchId, FolderTopic, Topic
from epitally.sources.workspace import cached, new_run_folder
from epitally.streaming.jobs import Job, Sink

# Directory-backed topics also store each message's source poll and entry index.
INGESTED_SCHEMA = f"{MESSAGE_SCHEMA}, poll_id bigint, entry_index int"

# Message IDs pack the poll ID (high bits) and entry index (low bits), so later polls sort higher.
_ENTRY_BITS = 20

# Saved documents have no poll ID, so IDs pack the batch number, partition ID and row index instead.
_TASK_BITS, _LINE_BITS = 17, 24


def to_feed_messages(responses: DataFrame, source_col: str) -> DataFrame:
    """Return one message per country entry and one per invalid response, flagged by ``usable``.

    Valid messages are keyed by country code. Invalid ones hold the raw response body and are keyed
    by ``source_col``. An entry's Date is copied verbatim, even if it is not a valid timestamp.
    """
    is_usable = col("status") == "usable"
    line = feed_lines.serialize(
        {name: col(name) for name in FEED_FIELDS}
        | {"extracted_timestamp": col("date_text")}
    )
    documents = summary_documents.parse(responses).select(
        source_col,
        "document",
        is_usable.alias("usable"),
        when(~is_usable, col("response_body")).alias("unusable_body"),
    )
    return (
        summary_documents.explode_entries(documents)
        .filter("entry_index IS NOT NULL OR NOT usable")
        .withColumn("line", line)
        .selectExpr(
            f"if(usable, country_code, string({source_col})) AS message_key",
            "binary(if(usable, line, unusable_body)) AS payload",
            source_col,
            "entry_index",
            "usable",
        )
    )


def _pack_id(high: Column, low: Column, low_bits: int) -> Column:
    """Pack two integers into an ID that sorts like ``(high, low)``, failing if either overflows."""
    limit = 2 ** (63 - low_bits)
    in_range = high.between(-limit, limit - 1) & (low < 2**low_bits)
    error = raise_error(format_string("%d and %d do not fit one message id", high, low))
    return when(in_range, high.cast("long") * 2**low_bits + low).otherwise(error)


def _publish(messages: DataFrame, feed: Topic, dlq: Topic, batch_id: BatchId) -> None:
    with cached(messages):
        dlq.publish(
            messages.filter("NOT usable").drop("usable", "entry_index"), batch_id
        )
        feed.publish(messages.filter("usable").drop("usable"), batch_id)


def ingest_job(polls: DataFrame, feed: Topic, dlq: Topic, checkpoint: str) -> Job:
    """Build a job that publishes the entries from a stream of polls to ``feed``.

    Invalid polls are routed to the dead-letter queue ``dlq``.
    """
    message_id = _pack_id(col("poll_id"), coalesce("entry_index", lit(0)), _ENTRY_BITS)
    messages = to_feed_messages(polls, "poll_id").withColumn("message_id", message_id)
    sink = Sink(
        lambda batch_df, batch_id: _publish(batch_df, feed, dlq, batch_id), feed.has
    )
    return Job(messages, sink, checkpoint)


def ingest_files_job(
    spark: SparkSession,
    input_dir: str,
    feed: Topic,
    dlq: Topic,
    checkpoint: str,
    one_per_file: bool = False,
) -> Job:
    """Like ``ingest_job``, but read a directory of JSON files with one document per line or file.

    Invalid documents are routed to the dead-letter queue ``dlq``, keyed by file name.
    """

    def publish(batch_df: DataFrame, batch_id: BatchId) -> None:
        task_id = _pack_id(lit(batch_id.number), col("task"), _TASK_BITS)
        messages_with_ids = (
            batch_df.withColumn("task", spark_partition_id())
            .withColumn("line", monotonically_increasing_id() % 2**33)
            .withColumn("message_id", _pack_id(task_id, col("line"), _LINE_BITS))
        )
        _publish(messages_with_ids.drop("task", "line"), feed, dlq, batch_id)

    messages = to_feed_messages(
        stream_documents(spark, input_dir, one_per_file), "file_name"
    )
    return Job(messages, Sink(publish, feed.has), checkpoint)


def ingest_summary_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored polls and return the published feed lines."""
    run_dir = new_run_folder(spark, "ingest")
    feed = FolderTopic(spark, f"{run_dir}/feed", INGESTED_SCHEMA)
    dlq = FolderTopic(spark, f"{run_dir}/unusable", INGESTED_SCHEMA)
    polls = stream_table(spark, data_dir, "summary_polls")
    ingest_job(polls, feed, dlq, f"{run_dir}/checkpoint").run()
    return feed.read().selectExpr(
        "poll_id", "entry_index", "string(payload) AS feed_line"
    )
