"""Replay stored messages in batches to inspect a streaming job's intermediate output."""

from pyspark.sql import Column, DataFrame

from epitally.functions import utc
from epitally.sources import files
from epitally.sources.topics import FolderTopic

# Split the messages into enough files that even a single batch can be read in parallel.
_FILES_PER_CORE = 6
_MIN_FILE_ROWS = 10_000


class Replay:
    """Replays stored messages, unchanged and in batches, to a new ``topic`` under ``folder``.

    ``load`` assigns each message a batch label, and ``labels`` lists those labels in lexicographic
    order. Messages are partitioned by label in one pass, so delivering a batch only moves a folder.
    """

    def __init__(self, messages: DataFrame, load: Column, folder: str) -> None:
        self._spark = messages.sparkSession
        self._waiting = f"{folder}/waiting"
        self.topic = FolderTopic(self._spark, f"{folder}/delivered", at_once=True)
        file_count = _FILES_PER_CORE * self._spark.sparkContext.defaultParallelism
        rows_per_file = max(_MIN_FILE_ROWS, messages.count() // file_count)
        writer = messages.withColumn("load", load).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.partitionBy("load").parquet(self._waiting)
        self.labels = self._still_waiting()

    @classmethod
    def by_month(cls, messages: DataFrame, folder: str) -> "Replay":
        """Create a replay with one batch per arrival month, labelled by the month's first day."""
        return cls(messages, utc.month_of("broker_time"), folder)

    def deliver(self, label: str) -> None:
        """Publish one batch to the topic. Do nothing if the label has no pending messages."""
        source = f"{self._waiting}/load={label}"
        if files.exists(self._spark, source):
            files.move(self._spark, source, f"{self.topic.path}/{label}")

    def deliver_next(self) -> None:
        """Publish the next pending batch, if any."""
        for label in self._still_waiting()[:1]:
            self.deliver(label)

    def _still_waiting(self) -> list[str]:
        return [
            name.removeprefix("load=")
            for name in files.list_names(self._spark, self._waiting)
        ]
