"""Reconcile the poll stream with the feed to check whether each polled entry reached the topic.

Spark's stream-stream outer join emits an unmatched row only after the watermark has passed it, so
the latest entries would never be emitted, and it drops late rows from the lagging side. Instead,
both sides are stored in tables partitioned by week. Each entry is written immediately, and its row
is updated if a matching message arrives later.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from epitally.formats import feed_lines, summary_documents
from epitally.functions import utc
from epitally.operators.lookups import skew_aware_join
from epitally.operators.nearby import count_nearby_events
from epitally.operators.versions import REPORT_KEY, filter_complete_keys
from epitally.sources.inputs import stream_table
from epitally.sources.snapshots import KeyedTable
from epitally.sources.topics import BatchId
from epitally.sources.workspace import cached, new_run_folder
from epitally.streaming.jobs import Job, Sink

# A message matches an entry with the same report key if it arrived within this time of the poll.
TOLERANCE_SECONDS = 3600

_COUNTRY_KEY = ("country_code",)
_ENTRY_KEY = ("poll_id", "entry_index")
_ENTRY_COLUMNS = (*_ENTRY_KEY, *REPORT_KEY, "polled_at")
_ARRIVAL_COLUMNS = ("message_id", *REPORT_KEY, "broker_time")


class PollDelivery:
    """Keyed tables of polled entries (``deliveries``) and feed messages (``arrivals``)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        poll_week = utc.week_of("polled_at")
        arrival_week = utc.week_of("broker_time")
        self.deliveries = KeyedTable(
            spark, f"{path}/deliveries", _ENTRY_KEY, poll_week, order=_COUNTRY_KEY
        )
        self.arrivals = KeyedTable(
            spark, f"{path}/arrivals", ["message_id"], arrival_week, order=_COUNTRY_KEY
        )
        self._checkpoint = f"{path}/checkpoint"

    def job(self, polls: DataFrame, messages: DataFrame) -> Job:
        """Build a job that matches polls with feed messages, regardless of which stream is ahead."""

        def prepare_join_input(
            records: DataFrame, columns: tuple[str, ...]
        ) -> DataFrame:
            renamed_df = records.withColumnRenamed("extracted_timestamp", "report_time")
            return filter_complete_keys(renamed_df).select(*columns)

        entries = prepare_join_input(summary_documents.flatten(polls), _ENTRY_COLUMNS)
        arrivals = prepare_join_input(feed_lines.parse(messages), _ARRIVAL_COLUMNS)
        self.arrivals.create(arrivals.schema)
        self.deliveries.create(match_entries(entries, arrivals).schema)
        combined_df = entries.unionByName(arrivals, allowMissingColumns=True)
        return Job(
            combined_df, Sink(self._apply, self.deliveries.has), self._checkpoint
        )

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            new_entries = batch_df.filter(col("poll_id").isNotNull()).select(
                *_ENTRY_COLUMNS
            )
            new_arrivals = batch_df.filter(col("poll_id").isNull()).select(
                *_ARRIVAL_COLUMNS
            )
            self.arrivals.upsert(new_arrivals, batch_id)
            affected_entries = _read_match_candidates(
                self.deliveries, "polled_at", new_arrivals, "broker_time"
            )
            with cached(
                new_entries.union(affected_entries.select(*_ENTRY_COLUMNS))
            ) as entries:
                arrivals = _read_match_candidates(
                    self.arrivals, "broker_time", entries, "polled_at"
                )
                self.deliveries.upsert(match_entries(entries, arrivals), batch_id)


def _read_match_candidates(
    table: KeyedTable, table_time_col: str, df: DataFrame, time_col: str
) -> DataFrame:
    """Read rows sharing a report key with ``df`` from the weekly partitions within the tolerance."""
    bounds = [
        utc.plus_seconds(time_col, seconds)
        for seconds in (-TOLERANCE_SECONDS, TOLERANCE_SECONDS)
    ]
    partitions = table.partitions_holding(
        df.select(explode(array(*bounds)).alias(table_time_col))
    )
    return table.read_sharing(partitions, df, REPORT_KEY)


def match_entries(entries: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add the ``match_count`` and ``first_arrival`` of the matching messages to each entry."""
    matches = count_nearby_events(
        entries.withColumnRenamed("polled_at", "moment"),
        arrivals.withColumnRenamed("broker_time", "event_time"),
        REPORT_KEY,
        TOLERANCE_SECONDS,
    ).toDF(*REPORT_KEY, "polled_at", "match_count", "first_arrival")
    return skew_aware_join(entries, matches, [*REPORT_KEY, "polled_at"], "left").select(
        *_ENTRY_COLUMNS, "match_count", "first_arrival"
    )


def stream_poll_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every polled entry with its feed messages that arrived within an hour of the poll."""
    poll_delivery = PollDelivery(spark, new_run_folder(spark, "poll-delivery"))
    polls = stream_table(spark, data_dir, "summary_polls")
    poll_delivery.job(polls, stream_table(spark, data_dir, "feed_messages")).run()
    return poll_delivery.deliveries.read().drop("polled_at")
