"""Incrementally refresh corrected weekly aggregates, recomputing only each load's affected weeks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from epitally.formats import feed_lines
from epitally.functions import utc
from epitally.operators.versions import (
    REPORT_KEY,
    as_reports,
    filter_complete_keys,
    get_latest_per_key,
)
from epitally.sources.inputs import read_table
from epitally.sources.snapshots import SnapshotTable
from epitally.sources.workspace import cached, new_run_folder

# Checkpoint keys: a table's high-water mark on arrival time, in microseconds, and for the weekly
# table also the intake ID, a sequence number for the refreshes that ingested new records.
_ARRIVED, _INTAKE = "arrived", "intake"


class IncrementalWeeklyTable:
    """A ``weekly`` aggregate table and its source ``records``, both partitioned by week.

    A load covers one calendar month of arrivals. Each load is committed together with its
    checkpoint, so a restart skips completed loads and resumes a partially loaded month.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        report_week = utc.week_of("report_time")
        window_week = utc.day_of("window_start")
        self.records = SnapshotTable(spark, f"{path}/records", report_week, gather=True)
        self.weekly = SnapshotTable(spark, f"{path}/weekly", window_week, gather=True)

    def refresh(self, messages: DataFrame) -> None:
        """Ingest and apply new messages, looking back to the start of the last ingested month."""
        self._store_new_records(messages)
        self.weekly.create(_aggregate_weekly(self.records.read()).schema)
        for intake_id, max_arrival, weeks in self._unfinished_loads():
            records = self.records.read(weeks).filter(
                ~_is_after_position(intake_id, max_arrival)
            )
            checkpoint = {_INTAKE: intake_id, _ARRIVED: max_arrival}
            self.weekly.replace_partitions(_aggregate_weekly(records), checkpoint)

    def _store_new_records(self, messages: DataFrame) -> None:
        high_water_mark = self.records.progress.get(_ARRIVED)
        if high_water_mark is not None:
            # Rescan the month: a late message's broker time can be at or below the high-water mark.
            month_start = utc.month_of(timestamp_micros(lit(high_water_mark)))
            month_start_micros = (
                unix_date(month_start).cast("long") * utc.MICROS_PER_DAY
            )
            messages = messages.filter(
                col("broker_time") >= timestamp_micros(month_start_micros)
            )
            existing = self.records.read().filter(col("arrival") >= month_start_micros)
            messages = messages.join(
                existing, col("message_id") == col("report_id"), "anti"
            )
        new_records = filter_complete_keys(
            as_reports(feed_lines.parse(messages), "broker_time")
        ).select(
            *REPORT_KEY,
            "report_id",
            "new_confirmed",
            "new_deaths",
            unix_micros("broker_time").alias("arrival"),
            lit(self.records.version).alias("intake"),
        )
        self.records.create(new_records.schema)
        with cached(new_records):
            max_arrival = new_records.agg(F.max("arrival")).first()[0]
            if max_arrival is not None:
                self.records.append(new_records, {_ARRIVED: max_arrival})

    def _unfinished_loads(self) -> list[tuple[int, int, list[str]]]:
        """Return (intake ID, latest arrival, affected weeks) for each pending load, in order."""
        checkpoint = self.weekly.progress
        pending_loads = (
            self.records.read()
            .filter(
                _is_after_position(
                    checkpoint.get(_INTAKE, 0),
                    checkpoint.get(_ARRIVED, utc.EARLIEST_MICROS),
                )
            )
            .groupBy("intake", utc.month_of(timestamp_micros("arrival")))
            .agg(
                F.max("arrival").alias("arrived"),
                collect_set(utc.week_of("report_time"))
                .cast("array<string>")
                .alias("weeks"),
            )
        )
        return sorted(
            (load.intake, load.arrived, load.weeks) for load in pending_loads.collect()
        )


def _is_after_position(intake_id: int, arrival_micros: int) -> Column:
    """Return a predicate for records after the given position in (intake, arrival) order."""
    return expr(
        f"intake > {intake_id} OR (intake = {intake_id} AND arrival > {arrival_micros})"
    )


def _aggregate_weekly(records: DataFrame) -> DataFrame:
    return (
        get_latest_per_key(records, REPORT_KEY, ["report_id"], arrival=F.max("arrival"))
        .groupBy("country_code", utc.week_start("report_time").alias("window_start"))
        .agg(
            count("*").alias("record_count"),
            F.sum("new_confirmed").alias("weekly_new_cases"),
            F.sum("new_deaths").alias("weekly_new_deaths"),
            utc.month_of(timestamp_micros(F.max("arrival"))).alias("last_load"),
        )
    )


def refresh_weekly_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the corrected weekly table, loading one month of arrivals at a time."""
    tables = IncrementalWeeklyTable(spark, new_run_folder(spark, "incremental-weekly"))
    tables.refresh(read_table(spark, data_dir, "feed_messages"))
    return tables.weekly.read()
