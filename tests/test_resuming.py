"""Test that streaming jobs match their single-batch results after incremental input and a crash.

The edge-case tables arrive in three parts, and the job is restarted for each. The first attempt at
the second part crashes after writing its output but before committing its checkpoint.
"""

import random
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from epitally import expected, model
from epitally.sources.inputs import read_table, stream_table
from epitally.sources.text_tables import TextTables
from epitally.sources.topics import FolderTopic
from epitally.streaming.analyses import StreamingAnalyses, Options
from epitally.streaming.closed_windows import ClosedWindows
from epitally.streaming.corrected_weekly import CorrectedWeeklyTable
from epitally.streaming.dedupe import dedupe_job
from epitally.streaming.heavy_countries import CountryHeavyHitters
from epitally.streaming.ingest import INGESTED_SCHEMA, ingest_job
from epitally.streaming.jobs import Job, Sink
from epitally.streaming.landing import landing_job
from epitally.streaming.live_tables import LatestRecords, StaleCountries, SlidingSums
from epitally.streaming.poll_delivery import PollDelivery
from epitally.streaming.weekly_counts import WeeklyCounts
from tests import awkward
from tests.building import add_file
from tests.comparing import assert_same_rows, connect_duckdb, expected_table

PARTS = 3
STREAMED = ("feed_messages", "summary_polls", "result_messages")
LOOKUPS = ("country_registry", "continent_map")


@dataclass(frozen=True)
class JobPaths:
    """Input and output locations for a job."""

    spark: SparkSession
    data_dir: str
    output: str

    def stream(self, name="feed_messages"):
        return stream_table(self.spark, self.data_dir, name)

    def table(self, name="continent_map"):
        return read_table(self.spark, self.data_dir, name)


def analysis(result, site):
    options = Options([result])
    analyses = StreamingAnalyses(
        site.spark, f"{site.output}/topics", f"{site.output}/progress", options
    )
    return analyses.jobs(site.stream(), site.table())[0], lambda: analyses.final_rows(
        result
    )


def ingest(site):
    feed_topic = FolderTopic(site.spark, f"{site.output}/feed", INGESTED_SCHEMA)
    dead_letter_topic = FolderTopic(site.spark, f"{site.output}/unusable")
    job = ingest_job(
        site.stream("summary_polls"),
        feed_topic,
        dead_letter_topic,
        f"{site.output}/progress",
    )
    columns = ("poll_id", "entry_index", "string(payload) AS feed_line")
    return job, lambda: feed_topic.read().selectExpr(*columns)


def dedupe(site):
    deduplicated_topic = FolderTopic(site.spark, f"{site.output}/clean")
    job = dedupe_job(site.stream(), deduplicated_topic, f"{site.output}/progress")
    return job, lambda: deduplicated_topic.read().selectExpr(
        "string(payload) AS feed_line"
    )


def landing(site):
    tables = TextTables(site.spark, f"{site.output}/tables")
    messages = site.stream("result_messages").filter("topic = 'country_metrics'")
    job = landing_job(
        {model.COUNTRY_METRICS: messages}, tables, f"{site.output}/progress"
    )
    return job, lambda: tables.read(model.COUNTRY_METRICS)


def closed_windows(site):
    windows = ClosedWindows(site.spark, site.output)
    return windows.job(site.stream(), site.table()), windows.closed


def corrected_weekly(site):
    tables = CorrectedWeeklyTable(site.spark, site.output)
    return tables.job(site.stream()), tables.weekly.read


def latest_records(site):
    records = LatestRecords(site.spark, site.output)
    return records.job(site.stream()), records.table.read


def sliding_sums(site):
    sums = SlidingSums(site.spark, site.output)
    return sums.job(site.stream(), site.table()), sums.table.read


def silent_countries(site):
    stale_countries = StaleCountries(site.spark, site.output)
    return (
        stale_countries.job(site.stream(), site.table("country_registry")),
        stale_countries.table.read,
    )


def poll_delivery(site):
    tables = PollDelivery(site.spark, site.output)
    job = tables.job(site.stream("summary_polls"), site.stream())
    return job, lambda: tables.deliveries.read().drop("polled_at")


def weekly_counts(site):
    counts = WeeklyCounts(site.spark, site.output)
    return counts.job(site.stream()), counts.table.read


def heavy_countries(site):
    heavy_hitters = CountryHeavyHitters(site.spark, site.output)
    return heavy_hitters.job(site.stream()), lambda: heavy_hitters.above(0)


def get_expected_rows(query_name, data_dir):
    if query_name == "approx_heavy_countries":
        # With fewer country codes than counters, the estimates are exact.
        return connect_duckdb(data_dir).sql(f"""
            SELECT country_code, sum(country_new_confirmed)::BIGINT AS approx_cases
            FROM ({expected.build_sql("feed_records")})
            WHERE country_code IS NOT NULL AND country_new_confirmed > 0 GROUP BY ALL
        """).to_arrow_table()
    rows = expected_table(query_name, data_dir)
    return (
        rows.drop_columns("records_at_stop")
        if query_name == "stream_restart_recovery"
        else rows
    )


# Maps each reference query name to a setup function that returns the job and its output reader.
JOB_SETUPS = {
    "stream_poll_delivery": poll_delivery,
    "stream_weekly_upsert": corrected_weekly,
    "stream_closed_windows": closed_windows,
    "stream_country_metrics": partial(analysis, model.COUNTRY_METRICS),
    "stream_global_metrics": partial(analysis, model.GLOBAL_METRICS),
    "stream_continent_weekly": partial(analysis, model.CONTINENT_METRICS),
    "stream_country_weekly": partial(analysis, model.WEEKLY_METRICS),
    "stream_top_countries": partial(analysis, model.TOP_COUNTRIES_METRICS),
    "ingest_summary_to_feed": ingest,
    "stream_dedupe_feed": dedupe,
    "land_country_metrics": landing,
    "stream_latest_per_country": latest_records,
    "stream_sliding_14d": sliding_sums,
    "stream_silent_countries": silent_countries,
    "stream_restart_recovery": weekly_counts,
    "approx_heavy_countries": heavy_countries,
}


def crash_after_writing(job: Job) -> None:
    def write_then_fail(batch_df, batch_id):
        job.sink.write(batch_df, batch_id)
        raise RuntimeError("simulated crash")

    with pytest.raises(StreamingQueryException, match="simulated crash"):
        replace(job, sink=Sink(write_then_fail, job.sink.has)).run()


def run_incrementally(spark: SparkSession, data_dir: Path, query_name: str):
    tables = awkward.tables(seed=3)
    for table in STREAMED:
        random.Random(4).shuffle(tables[table])
    if query_name == "stream_closed_windows":
        tables["feed_messages"].sort(key=lambda message: message[-1])
    for table in LOOKUPS:
        add_file(data_dir / f"{table}.parquet", table, tables[table])

    paths = JobPaths(spark, str(data_dir), str(data_dir / "output"))
    for part in range(PARTS):
        for table in STREAMED:
            part_size = len(tables[table]) // PARTS + 1
            add_file(
                data_dir / f"{table}.parquet",
                table,
                tables[table][part * part_size :][:part_size],
            )
        if part == 1:
            crash_after_writing(JOB_SETUPS[query_name](paths)[0])
        job, read_output = JOB_SETUPS[query_name](paths)
        job.run()
    return read_output().toArrow(), paths.data_dir


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory, start_cases):
    root = tmp_path_factory.mktemp("resuming")
    return start_cases(
        lambda query_name: run_incrementally(spark, root / query_name, query_name)
    )


@pytest.mark.parametrize("case", JOB_SETUPS)
def test_job_recovers_without_data_loss_or_duplicates(outcomes, case):
    actual, data_dir = outcomes[case].result()
    assert actual.num_rows
    assert_same_rows(actual, get_expected_rows(case, data_dir))
