"""Append-only message topics backed by Kafka or by a directory of Parquet files.

Both backends return ``message_id``, ``message_key``, ``payload`` and ``broker_time`` on read and
require at least ``message_key`` and ``payload`` on write, so every job can run on either.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit, xxhash64

from epitally.sources import files, inputs

MESSAGE_SCHEMA = "message_id bigint, message_key string, payload binary, broker_time timestamp, sending bigint"

KAFKA_SCHEME = "kafka://"

# A Kafka message ID packs the offset into the high bits and the partition into this many low bits.
_PARTITION_BITS = 16

# Maximum messages per core in each micro-batch when consuming a Kafka backlog.
_BATCH_MESSAGES_PER_CORE = 4_000_000


@dataclass(frozen=True)
class BatchId:
    """Micro-batch identifier that stays the same when a batch is retried after a failure."""

    stream: str
    number: int

    @property
    def name(self) -> str:
        """Directory name that sorts in batch order within a stream."""
        return f"{self.number:012d}-{self.stream}"

    @classmethod
    def from_name(cls, name: str) -> "BatchId":
        """Parse a batch ID from its directory name."""
        number, _, stream = name.partition("-")
        return cls(stream, int(number))


class Topic(Protocol):
    """Interface that jobs use to read and publish messages."""

    def stream(self, past_losses: bool = False) -> DataFrame:
        """Stream from the earliest message, failing on data loss unless ``past_losses`` is set."""

    def read(self) -> DataFrame:
        """Read the messages currently in the topic."""

    def has(self, batch_id: BatchId) -> bool:
        """Return whether the batch is known to have been published."""

    def publish(self, messages: DataFrame, batch_id: BatchId) -> None:
        """Append one batch of messages."""


@dataclass(frozen=True)
class FolderTopic:
    """Directory-backed topic that writes each batch to its own subdirectory exactly once.

    The ``sending`` column holds the batch number. Extra columns are also stored; include them in
    ``schema`` to read them. With ``at_once``, streams read the whole backlog in one micro-batch.
    """

    spark: SparkSession
    path: str
    schema: str = MESSAGE_SCHEMA
    at_once: bool = False

    def stream(self, past_losses: bool = False) -> DataFrame:
        return inputs.stream_files(
            self.spark, self.path, self.schema, self.at_once, past_losses
        )

    def read(self, batch_names: Sequence[str] | None = None) -> DataFrame:
        """Read messages from the given batches, or from all batches by default."""
        if batch_names is not None:
            paths = [f"{self.path}/{name}" for name in batch_names]
        else:
            paths = [self.path] if files.exists(self.spark, self.path) else []
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def sendings(self) -> list[str]:
        """List the published batch names. With a single producer, they are in publish order."""
        return files.list_names(self.spark, self.path)

    def has(self, batch_id: BatchId) -> bool:
        return files.exists(self.spark, f"{self.path}/{batch_id.name}")

    def publish(self, messages: DataFrame, batch_id: BatchId) -> None:
        """Append the messages, adding ``message_id`` and ``broker_time`` columns if missing."""
        defaults = {
            "message_id": xxhash64(lit(batch_id.name), "payload"),
            "broker_time": current_timestamp(),
        }
        missing = {
            name: expr
            for name, expr in defaults.items()
            if name not in messages.columns
        }
        output_df = messages.withColumns(
            {**missing, "sending": lit(batch_id.number).cast("long")}
        )
        files.write_once(self.spark, self.path, batch_id.name, output_df.write.parquet)


@dataclass(frozen=True)
class KafkaTopic:
    """Kafka-backed topic with at-least-once delivery. Requires Spark's Kafka connector.

    Offset ranges are split across all cores so that a skewed partition is not read by one task.
    ``options``, such as security settings, are passed through to the connector.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, past_losses: bool = False) -> DataFrame:
        max_offsets = (
            self.spark.sparkContext.defaultParallelism * _BATCH_MESSAGES_PER_CORE
        )
        options = {
            "maxOffsetsPerTrigger": str(max_offsets),
            **self._read_options(past_losses),
        }
        return from_kafka(self.spark.readStream.load(format="kafka", **options))

    def read(self) -> DataFrame:
        options = self._read_options(past_losses=True)
        return from_kafka(self.spark.read.load(format="kafka", **options))

    def has(self, batch_id: BatchId) -> bool:
        return False

    def publish(self, messages: DataFrame, batch_id: BatchId) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records = messages.selectExpr("message_key AS key", "payload AS value")
        records.write.save(format="kafka", mode="append", **options)

    def _read_options(self, past_losses: bool) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false" if past_losses else "true",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka records to the common message columns.

    IDs are unique and increase within a partition. The feed is keyed by country, so all versions of
    a report share a partition and later versions have higher IDs.
    """
    return records.selectExpr(
        f"shiftleft(offset, {_PARTITION_BITS}) + partition AS message_id",
        "CAST(key AS string) AS message_key",
        "value AS payload",
        "partition AS topic_partition",
        "offset AS topic_offset",
        "timestamp AS broker_time",
    )


def open_topic(spark: SparkSession, location: str, *segments: str) -> Topic:
    """Open the topic at ``location``: a directory or ``kafka://servers/name[?option=value&...]``.

    ``segments`` are appended as subdirectories, or as dotted suffixes of the Kafka topic name.
    """
    if not location.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, "/".join([location, *segments]))
    url = urlsplit(location)
    name = ".".join(part for part in (*url.path.split("/"), *segments) if part)
    if not url.netloc or not name:
        raise ValueError(
            f"expected {KAFKA_SCHEME}servers/topic, got {url.netloc + url.path!r}"
        )
    return KafkaTopic(spark, url.netloc, name, dict(parse_qsl(url.query)))
