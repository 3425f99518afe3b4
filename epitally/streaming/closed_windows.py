"""Weekly continent aggregates, published once when their window closes in broker time.

An event-time watermark lets a single future-dated record close every window, and which records it
drops depends on batch boundaries. Here a window closes after a fixed grace period measured in
arrival time, so the output is independent of batching.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, lit, try_sum, unix_micros
from pyspark.sql.types import StructType

from epitally.formats import feed_lines
from epitally.functions import utc
from epitally.operators.lookups import with_continent
from epitally.session import run_in_parallel
from epitally.sources import files
from epitally.sources.inputs import read_table
from epitally.sources.replay import Replay
from epitally.sources.snapshots import SnapshotTable, get_batch_progress
from epitally.sources.topics import BatchId
from epitally.sources.workspace import cached, new_run_folder
from epitally.streaming.jobs import Job, Sink

WINDOW_SCHEMA = (
    "continent string, window_start timestamp, record_count bigint, "
    "continent_new_cases bigint, continent_new_deaths bigint"
)
LATE_SCHEMA = (
    "message_id bigint, broker_time timestamp, country_code string, extracted_timestamp timestamp, "
    "country_new_confirmed bigint, country_new_deaths bigint"
)

# Progress metadata key for the latest arrival time seen, in epoch microseconds.
_CLOCK_KEY = "clock"


class ClosedWindows:
    """Maintains state and append-only outputs of closed windows and late records under ``path``.

    The ``open_windows`` state table has one row per continent and open week.
    """

    def __init__(self, spark: SparkSession, path: str, grace_days: int = 7) -> None:
        self.open_windows = SnapshotTable(spark, f"{path}/open")
        self._spark = spark
        self._path = path
        self._grace_days = grace_days

    def job(self, messages: DataFrame, continents: DataFrame) -> Job:
        """Build a job that aggregates and closes windows. Messages must be in arrival order."""
        records = feed_lines.parse(messages).select(
            *StructType.fromDDL(LATE_SCHEMA).names
        )
        self.open_windows.create(StructType.fromDDL(WINDOW_SCHEMA))

        def write(batch_df: DataFrame, batch_id: BatchId) -> None:
            with cached(batch_df):
                self._apply(batch_df, continents, batch_id)

        return Job(
            records, Sink(write, self.open_windows.has), f"{self._path}/checkpoint"
        )

    def closed(self) -> DataFrame:
        """Return the final aggregates for all closed windows."""
        return self._read("closed", WINDOW_SCHEMA)

    def late(self) -> DataFrame:
        """Return the records that arrived after their window closed."""
        return self._read("late", LATE_SCHEMA)

    def _apply(
        self, records: DataFrame, continents: DataFrame, batch_id: BatchId
    ) -> None:
        prev_max_arrival = self.open_windows.progress.get(
            _CLOCK_KEY, utc.EARLIEST_MICROS
        )
        arrival = greatest(unix_micros("broker_time"), lit(prev_max_arrival))
        week_start = utc.week_start("extracted_timestamp")
        # Null if the event time is missing: the record advances the clock but is in neither output.
        is_late = self._closing(week_start) <= arrival
        max_arrival = records.agg(
            coalesce(F.max(arrival), lit(prev_max_arrival))
        ).first()[0]
        country_totals = (
            records.filter(~is_late)
            .groupBy("country_code", week_start.alias("window_start"))
            .agg(
                count("*").alias("record_count"),
                try_sum("country_new_confirmed").alias("continent_new_cases"),
                try_sum("country_new_deaths").alias("continent_new_deaths"),
            )
        )
        state = self.open_windows.read()
        windows = (
            state.union(
                with_continent(country_totals, continents).select(*state.columns)
            )
            .groupBy(*state.columns[:2])
            .agg(*[try_sum(name).alias(name) for name in state.columns[2:]])
        )
        is_closed = self._closing("window_start") <= max_arrival
        with cached(windows):
            run_in_parallel(
                self._spark,
                lambda: self._append("late", records.filter(is_late), batch_id),
                lambda: self._append("closed", windows.filter(is_closed), batch_id),
            )
            progress = {**get_batch_progress(batch_id), _CLOCK_KEY: max_arrival}
            self.open_windows.replace(windows.filter(~is_closed), progress)

    def _closing(self, week_start: Column | str) -> Column:
        return unix_micros(utc.plus_days(week_start, utc.WEEK_DAYS + self._grace_days))

    def _append(self, output: str, df: DataFrame, batch_id: BatchId) -> None:
        files.write_once(
            self._spark, f"{self._path}/{output}", batch_id.name, df.write.parquet
        )

    def _read(self, output: str, schema: str) -> DataFrame:
        output_dir = files.make_folder(self._spark, f"{self._path}/{output}")
        return self._spark.read.schema(schema).parquet(
            output_dir, recursiveFileLookup=True
        )


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed weekly aggregates for each continent, excluding late records."""
    run_dir = new_run_folder(spark, "closed-windows")
    # The stored files may not be in arrival order, so replay them month by month.
    messages = read_table(spark, data_dir, "feed_messages")
    replay = Replay.by_month(
        messages.select("message_id", "payload", "broker_time"), run_dir
    )
    windows = ClosedWindows(spark, run_dir)
    windows.job(
        replay.topic.stream(), read_table(spark, data_dir, "continent_map")
    ).play(replay)
    return windows.closed()
