"""Streaming jobs, each made of a streaming DataFrame, an idempotent sink and a checkpoint."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from epitally import session
from epitally.sources.replay import Replay
from epitally.sources.snapshots import KeyedTable, SnapshotTable, get_batch_progress
from epitally.sources.topics import BatchId, Topic

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Keep unbounded state on disk in RocksDB. Row count tracking is off as it costs a read per write.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# The state partition count cannot change once checkpointed, so leave room for the cluster to grow.
_MIN_CLUSTER_PARTITIONS = 200

_POLL_SECONDS = 1

# A query copies the session config on startup, so only one may start at a time.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class Sink:
    """A micro-batch sink: ``write`` stores a batch and ``has`` checks if it is already written."""

    write: Callable[[DataFrame, BatchId], None]
    has: Callable[[BatchId], bool]

    def deliver(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Write the batch unless an earlier attempt already wrote it."""
        if self.has(batch_id):
            # The batch must still be evaluated so that Spark commits its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.write(batch_df, batch_id)


def topic_sink(topic: Topic) -> Sink:
    """Return a sink that publishes each batch of messages to a topic."""
    return Sink(topic.publish, topic.has)


def upsert_sink(table: KeyedTable) -> Sink:
    """Return a sink that upserts each batch of changed rows into a keyed table."""
    return Sink(table.upsert, table.has)


def overwrite_sink(
    table: SnapshotTable, transform: Callable[[DataFrame], DataFrame]
) -> Sink:
    """Return a sink that overwrites a table with the result of ``transform`` on each batch."""
    return Sink(
        lambda df, batch_id: table.replace(transform(df), get_batch_progress(batch_id)),
        table.has,
    )


@dataclass(frozen=True)
class Job:
    """A streaming query that can be started, stopped and resumed any number of times.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs until it is stopped.
    Without one, it processes all available data and terminates.

    Attributes:
        rows: The streaming DataFrame to write.
        sink: The destination of each micro-batch.
        checkpoint: The checkpoint location for the job's progress and state.
        mode: Spark's output mode.
        small_state: Whether the state is bounded by the date range and can be kept in memory.
    """

    rows: DataFrame
    sink: Sink
    checkpoint: str
    mode: str = "append"
    small_state: bool = False

    def __post_init__(self) -> None:
        if not self.rows.isStreaming:
            raise ValueError("a streaming job needs a stream as its input, not a table")

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint, without blocking."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.rows.writeStream.outputMode(self.mode).trigger(**trigger)
        with _start_lock, session.defaults(self.rows.sparkSession, self._settings()):
            return writer.foreachBatch(self._deliver).start(
                checkpointLocation=self.checkpoint
            )

    def run(self, interval: str | None = None) -> None:
        """Start or resume the job and block until it terminates."""
        run_concurrently([self], interval)

    def play(self, replay: Replay) -> None:
        """Run a job that reads the replay's topic, with exactly one micro-batch per load."""

        def write_and_load_next(batch_df: DataFrame, batch_id: BatchId) -> None:
            self.sink.write(batch_df, batch_id)
            # A query does not list new files during a batch, so it never sees a partial load.
            replay.deliver_next()

        replay.deliver_next()
        query = replace(self, sink=Sink(write_and_load_next, self.sink.has)).start(
            "0 seconds"
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def _deliver(self, batch_df: DataFrame, batch_number: int) -> None:
        # The query id survives restarts but changes with a new checkpoint, where batch numbers reset.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.sink.deliver(batch_df, BatchId(query_id, batch_number))

    def _settings(self) -> dict[str, str]:
        """Return the job's default Spark settings, used for keys the session has not set."""
        spark = self.rows.sparkSession
        num_partitions = spark.sparkContext.defaultParallelism
        if not session.is_local(spark):
            num_partitions = max(num_partitions, _MIN_CLUSTER_PARTITIONS)
        return {
            "spark.sql.shuffle.partitions": str(num_partitions),
            **({} if self.small_state else _LARGE_STATE_SETTINGS),
        }


def run_concurrently(jobs: Sequence[Job], interval: str | None = None) -> None:
    """Run jobs concurrently until all terminate. If one fails, stop the rest and raise its error."""
    active_queries: list[StreamingQuery] = []
    try:
        for job in jobs:
            active_queries.append(job.start(interval))
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
