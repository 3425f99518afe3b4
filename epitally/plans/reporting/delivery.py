"""Deliver the five results to an existing deployment, using its topic and table names."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, try_sum

from epitally.model import Result
from epitally.session import run_in_parallel
from epitally.sources import files
from epitally.sources.text_tables import TextTables
from epitally.sources.topics import BatchId, Topic, open_topic
from epitally.streaming.analyses import StreamingAnalyses, Options, run_analyses
from epitally.streaming.landing import landing_job, read_rejected_messages


@dataclass(frozen=True)
class Route:
    """The target topic, storage location and table name for one result."""

    topic: str
    location: str
    table: str


@dataclass(frozen=True)
class DeliveryConfig:
    """Output destinations for the results.

    Attributes:
        routes: The results to deliver, mapped to their routes.
        topics: The directory or ``kafka://servers`` URI that hosts the topics.
        database: The database in which the tables are registered.
        work: A dedicated working directory for the job's state and rejected messages.
    """

    spark: SparkSession
    routes: Mapping[Result, Route]
    topics: str
    database: str
    work: str

    @property
    def tables(self) -> TextTables:
        """The text tables with their configured locations and names."""
        locations = {result: route.location for result, route in self.routes.items()}
        names = {result: route.table for result, route in self.routes.items()}
        return TextTables(self.spark, f"{self.work}/landing", locations, names)

    def topic(self, result: Result) -> Topic:
        """Return the target topic for a result."""
        return open_topic(self.spark, self.topics, self.routes[result].topic)

    def deliver(self, feed: str, continents: DataFrame | None = None) -> DataFrame:
        """Analyse the feed topic, then publish and land each final row once, keeping existing data.

        Reruns deliver only the rows added or revised by new messages, plus the top ten. Returns
        each route's topic and table names with their current message and row counts.
        """
        work_dirs = f"{self.work}/analyses", f"{self.work}/checkpoints"
        analyses = run_analyses(
            self.spark, feed, *work_dirs, continents, Options(list(self.routes))
        )
        run_in_parallel(
            self.spark,
            *(partial(self._publish, analyses, result) for result in self.routes),
        )
        streams = {result: self.topic(result).stream() for result in self.routes}
        landing_job(streams, self.tables, f"{self.work}/checkpoints/landing").run()
        tables = self.tables.register(self.database, list(self.routes))
        return reduce(DataFrame.union, map(self._describe, tables, tables.values()))

    def _publish(self, analyses: StreamingAnalyses, result: Result) -> None:
        """Publish the latest row versions from all pending batches as a single batch."""
        topic = self.topic(result)
        marker_dir = f"{self.work}/delivered/{result.name}"

        def is_pending(batch_name: str) -> bool:
            has_marker = files.exists(self.spark, f"{marker_dir}/{batch_name}")
            return not (has_marker or topic.has(BatchId.from_name(batch_name)))

        if pending := sorted(
            takewhile(is_pending, analyses.folder(result).sendings()[::-1])
        ):
            messages = analyses.final_messages(result, pending).select(
                "message_key", "payload"
            )
            topic.publish(messages, BatchId.from_name(pending[-1]))
            files.write_text(self.spark, marker_dir, pending[-1], "")

    def _describe(self, result: Result, table: DataFrame) -> DataFrame:
        rejected = read_rejected_messages(self.tables).filter(
            col("topic") == result.name
        )
        return table.agg(
            count("*").alias("row_count"),
            try_sum(result.cases_column).alias("new_cases"),
        ).select(
            lit(result.name).alias("result_name"),
            lit(self.routes[result].topic).alias("topic_name"),
            lit(self.routes[result].table).alias("table_name"),
            self.topic(result).read().agg(count("*")).scalar().alias("message_count"),
            rejected.agg(count("*")).scalar().alias("rejected_count"),
            "row_count",
            "new_cases",
        )
