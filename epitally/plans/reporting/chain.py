"""End-to-end pipeline from polled documents to the daily report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from epitally import model
from epitally.plans.reporting.daily import RETRY_DELAY_SECONDS, DailyRun, run_daily
from epitally.plans.reporting.report import get_top_country_rows, get_latest_global_row
from epitally.plans.reporting.tables import generate_database_name
from epitally.sources.inputs import read_table, stream_table
from epitally.sources.text_tables import TextTables
from epitally.sources.topics import FolderTopic
from epitally.sources.workspace import new_run_folder
from epitally.streaming import landing
from epitally.streaming.analyses import run_analyses
from epitally.streaming.ingest import ingest_job

_COUNT_COLUMNS = {
    "global_rows": model.GLOBAL_METRICS,
    "country_rows": model.COUNTRY_METRICS,
    "continent_rows": model.CONTINENT_METRICS,
    "weekly_rows": model.WEEKLY_METRICS,
    "top_rows": model.TOP_COUNTRIES_METRICS,
}


def run_pipeline(
    polls: DataFrame,
    continents: DataFrame,
    run_dir: str,
    database: str,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> DailyRun:
    """Run ingestion, the five analyses, landing and the daily job on a stream of polls.

    Reruns in the same directory process only new polls and keep the same table names. They append
    to the country and global tables. Rows in the windowed tables can be revised, so their final
    versions are written to a new snapshot directory.
    """
    spark = polls.sparkSession
    feed = FolderTopic(spark, f"{run_dir}/feed")
    dead_letter_topic = FolderTopic(spark, f"{run_dir}/unusable")
    checkpoint_dir = f"{run_dir}/checkpoints"
    ingest_job(polls, feed, dead_letter_topic, f"{checkpoint_dir}/ingest").run()
    analyses = run_analyses(
        spark, feed.path, f"{run_dir}/topics", checkpoint_dir, continents
    )

    append_only_results = [result for result in model.RESULTS if not result.key]
    streams = {
        result: analyses.folder(result).stream() for result in append_only_results
    }
    root = f"{run_dir}/tables"
    landing.landing_job(
        streams, TextTables(spark, root), f"{checkpoint_dir}/landing"
    ).run()

    snapshot_dir = f"{root}/as-of-{max(feed.sendings(), default='start')}"
    final_messages = {
        result: analyses.final_messages(result) for result in model.WINDOWED_RESULTS
    }
    TextTables(spark, snapshot_dir).deliver(
        landing.to_stored_lines(final_messages), "final"
    )
    tables = TextTables(
        spark,
        root,
        {result: f"{snapshot_dir}/{result.name}" for result in final_messages},
    )
    tables.take_over(database)
    return run_daily(tables, database, run_dir, retry_delay)


def summarize_daily_run(run: DailyRun) -> DataFrame:
    """Return the top country rows, each with the latest global cases and the five row counts."""
    timestamped = run.tables[model.GLOBAL_METRICS].filter(
        col("extracted_timestamp").isNotNull()
    )
    latest_global = get_latest_global_row(timestamped).select(
        struct(col("extracted_timestamp").alias("report_time"), "global_new_confirmed")
    )
    row_counts = [
        F.max(when(col("table_name") == result.title, col("record_count"))).alias(name)
        for name, result in _COUNT_COLUMNS.items()
    ]
    counts = run.counts.agg(struct(*row_counts))
    top_countries = get_top_country_rows(run.tables[model.COUNTRY_METRICS])
    return top_countries.withColumns(
        {"newest": latest_global.scalar(), "counts": counts.scalar()}
    ).select(*top_countries.columns, "newest.*", "counts.*")


def polls_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the stored polls and return the report metrics."""
    polls = stream_table(spark, data_dir, "summary_polls")
    continents = read_table(spark, data_dir, "continent_map")
    run_dir = new_run_folder(spark, "chain")
    return summarize_daily_run(
        run_pipeline(
            polls, continents, run_dir, generate_database_name(), retry_delay=0
        )
    )
