"""Capture the per-trigger output of the analyses by replaying the stored feed month by month.

Complete mode retains all state and includes every record. A watermark bounds the state but drops
records that arrive too late. These queries show what each option would publish for a given feed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from epitally.formats import result_messages
from epitally.model import CONTINENT_METRICS, TOP_COUNTRIES_METRICS, Result
from epitally.sources.inputs import read_table
from epitally.sources.replay import Replay
from epitally.sources.workspace import new_run_folder
from epitally.streaming.analyses import StreamingAnalyses, Options, Sending


def collect_monthly_emissions(
    spec: Result,
    output_mode: Sending,
    messages: DataFrame,
    continents: DataFrame | None,
    run_dir: str,
) -> DataFrame:
    """Run an analysis with one trigger per arrival month and return all emitted rows.

    Each row is tagged with its ``trigger_month``. The watermark applies except in complete mode.
    Rows finalized by the last month's watermark are emitted afterwards with a null month.
    """
    replay = Replay.by_month(
        messages.select("payload", "broker_time"), f"{run_dir}/feed"
    )
    options = Options(
        [spec], output_mode, drop_late=output_mode is not Sending.EVERYTHING
    )
    pipeline = StreamingAnalyses(
        messages.sparkSession, f"{run_dir}/topics", f"{run_dir}/checkpoints", options
    )
    (job,) = pipeline.jobs(replay.topic.stream(), continents)
    job.play(replay)

    months = lit(replay.labels).cast("array<date>")
    emitted = result_messages.decode(pipeline.folder(spec).read(), spec)
    trigger_month = get(months, col("sending").cast("int"))
    return emitted.select(trigger_month.alias("trigger_month"), *spec.columns)


def _collect_continent_emissions(
    spark: SparkSession, data_dir: str, output_mode: Sending
) -> DataFrame:
    messages = read_table(spark, data_dir, "feed_messages")
    continents = read_table(spark, data_dir, "continent_map")
    run_dir = new_run_folder(spark, "emissions")
    return collect_monthly_emissions(
        CONTINENT_METRICS, output_mode, messages, continents, run_dir
    )


def stream_emission_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a full snapshot of the continent aggregates after each monthly trigger."""
    return _collect_continent_emissions(spark, data_dir, Sending.EVERYTHING).select(
        "trigger_month",
        *CONTINENT_METRICS.key,
        "continent_new_cases",
        "continent_new_deaths",
    )


def stream_final_continent_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continent week once, tagged with the month the 7-day watermark finalized it."""
    return _collect_continent_emissions(spark, data_dir, Sending.FINAL)


def stream_watermarked_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten after each monthly trigger, using a 30-day watermark."""
    messages = read_table(spark, data_dir, "feed_messages")
    run_dir = new_run_folder(spark, "emissions")
    emitted = collect_monthly_emissions(
        TOP_COUNTRIES_METRICS, Sending.CHANGES, messages, None, run_dir
    )
    return emitted.filter(col("trigger_month").isNotNull())
