"""Weekly record, case and death counts per country, maintained incrementally in a keyed table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, try_sum, when

from epitally.formats import feed_lines
from epitally.functions import utc
from epitally.model import WEEKLY_METRICS
from epitally.operators.analyses import aggregate_by_window
from epitally.sources.inputs import read_table
from epitally.sources.replay import Replay
from epitally.sources.snapshots import KeyedTable
from epitally.sources.workspace import new_run_folder
from epitally.streaming.jobs import Job, upsert_sink

_KEY = WEEKLY_METRICS.key

# Default broker time at which the simulated restart interrupts the feed.
RESTART_CUTOFF = datetime(2024, 6, 1, tzinfo=UTC)


class WeeklyCounts:
    """Weekly counts without deduplication. The ``table`` and checkpoint are stored under ``path``.

    With ``drop_late``, a watermark evicts a week's state once the feed is 7 days past the window
    end, and records for that week that arrive later are dropped.
    """

    def __init__(self, spark: SparkSession, path: str, drop_late: bool = False) -> None:
        self.table = KeyedTable(
            spark, f"{path}/table", _KEY, utc.month_of("window_start")
        )
        self._checkpoint = f"{path}/checkpoint"
        self._drop_late = drop_late

    def job(self, messages: DataFrame) -> Job:
        """Build a job that upserts only the rows changed by each batch of feed messages."""
        records = feed_lines.parse(messages)
        if self._drop_late:
            records = records.withWatermark(
                "extracted_timestamp", f"{utc.WEEK_DAYS} days"
            )
        counts = aggregate_by_window(
            records,
            ["country_code", "country_name"],
            utc.WEEK_DAYS,
            record_count=count("*"),
            weekly_new_cases=try_sum("country_new_confirmed"),
            weekly_new_deaths=try_sum("country_new_deaths"),
        ).drop("window_end")
        self.table.create(counts.schema)
        return Job(counts, upsert_sink(self.table), self._checkpoint, mode="update")


def simulate_restart(
    messages: DataFrame, run_dir: str, cutoff: datetime = RESTART_CUTOFF
) -> DataFrame:
    """Count the messages that arrived before ``cutoff``, then restart the query for the rest.

    Returns the final counts, with the first run's record count in ``records_at_stop``.
    """
    phase = when(col("broker_time") < lit(cutoff), "before").otherwise("after")
    replay = Replay(messages.select("payload", "broker_time"), phase, f"{run_dir}/feed")

    def run_phase(phase_name: str) -> DataFrame:
        replay.deliver(phase_name)
        counts = WeeklyCounts(messages.sparkSession, run_dir)
        counts.job(replay.topic.stream()).run()
        return counts.table.read()

    counts_at_stop = run_phase("before").alias("at_stop")
    final_counts = run_phase("after").alias("final")
    join_condition = expr(
        " AND ".join(f"final.{column} <=> at_stop.{column}" for column in _KEY)
    )
    return final_counts.join(counts_at_stop, join_condition, "left").selectExpr(
        "final.*", "coalesce(at_stop.record_count, 0) AS records_at_stop"
    )


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the weekly aggregation partway through the feed and resume it from its checkpoint."""
    return simulate_restart(
        read_table(spark, data_dir, "feed_messages"), new_run_folder(spark, "restart")
    )


def stream_watermarked_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed by month through the weekly aggregation, bounding state with a watermark."""
    run_dir = new_run_folder(spark, "watermarked")
    messages = read_table(spark, data_dir, "feed_messages").select(
        "payload", "broker_time"
    )
    replay = Replay.by_month(messages, f"{run_dir}/feed")
    counts = WeeklyCounts(spark, run_dir, drop_late=True)
    counts.job(replay.topic.stream()).play(replay)
    return counts.table.read().drop("weekly_new_deaths")
