"""The five analyses as streaming queries, each with its own output topic and checkpoint."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, try_sum

from epitally import model
from epitally.formats import feed_lines, result_messages
from epitally.functions import utc
from epitally.model import RESULTS, Result
from epitally.operators import analyses
from epitally.operators.distinct import all_sightings, first_sightings
from epitally.operators.tallies import MERGE_AGGREGATES
from epitally.operators.versions import get_latest_per_key
from epitally.sources import files
from epitally.sources.continents import iso_continents
from epitally.sources.inputs import (
    read_table,
    stream_feed_lines,
    stream_files,
    table_path,
)
from epitally.sources.snapshots import KeyedTable
from epitally.sources.topics import BatchId, FolderTopic, Topic, open_topic
from epitally.sources.workspace import new_run_folder
from epitally.streaming.continent_tallies import ContinentAggregates
from epitally.streaming.jobs import Job, Sink, run_concurrently, topic_sink, upsert_sink


class Sending(Enum):
    """Which rows each trigger publishes. Values are the corresponding Spark output modes."""

    CHANGES = "update"
    EVERYTHING = "complete"
    FINAL = "append"


@dataclass(frozen=True)
class Options:
    """Configuration for the streaming analyses.

    Attributes:
        results: The results to publish.
        sending: Output mode: new and updated rows, the full result, or finalized windows only.
        drop_late: Bound the state by dropping records more than 7 days late (30 days for the top
            ten). If false, all records are included.
        topic_names: Topic name overrides. Each topic defaults to the name of its result.
        parse_once: Parse the feed in a separate job and share the parsed records across analyses.
            Must not change when resuming from a checkpoint.
    """

    results: Sequence[Result] = RESULTS
    sending: Sending = Sending.CHANGES
    drop_late: bool = False
    topic_names: Mapping[Result, str] = field(default_factory=dict)
    parse_once: bool = True

    def __post_init__(self) -> None:
        if self.sending is Sending.FINAL and not self.drop_late:
            raise ValueError("a window becomes final only if late records are dropped")
        if self.sending is Sending.EVERYTHING and self.drop_late:
            raise ValueError(
                "sending everything needs all state, so no record can be too late"
            )

    def sending_of(self, spec: Result) -> Sending:
        """Return the effective output mode for a result.

        The top ten are always published in full. Unkeyed rows are never updated, so they are final
        immediately.
        """
        if spec is model.TOP_COUNTRIES_METRICS:
            return Sending.EVERYTHING
        if self.sending is Sending.FINAL and not spec.key:
            return Sending.CHANGES
        return self.sending


DEFAULT_OPTIONS = Options()


@dataclass(frozen=True)
class StreamingAnalyses:
    """Runs each analysis with a topic under ``output`` and a directory under ``checkpoint``."""

    spark: SparkSession
    output: str
    checkpoint: str
    options: Options = DEFAULT_OPTIONS

    def run(
        self,
        messages: DataFrame,
        continents: DataFrame | None = None,
        interval: str | None = None,
    ) -> None:
        """Run the analyses on a stream of feed messages until all queries terminate.

        If a query fails, the others are stopped and its error is raised. Rerunning with the same
        checkpoint resumes each query where it left off.
        """
        if not self.options.parse_once:
            run_concurrently(self.jobs(messages, continents), interval)
            return
        parse_job, records = self._parsed_once(messages)
        jobs = self._jobs_on(records, continents)
        if interval:
            jobs.append(parse_job)
        else:
            parse_job.run()
        run_concurrently(jobs, interval)

    def jobs(
        self, messages: DataFrame, continents: DataFrame | None = None
    ) -> list[Job]:
        """Build one job per result from a feed stream. ``continents`` defaults to ISO codes."""
        return self._jobs_on(feed_lines.parse(messages), continents)

    def folder(self, spec: Result) -> FolderTopic:
        """Return the result's topic. Only valid when ``output`` is a directory."""
        return FolderTopic(self.spark, f"{self.output}/{self._topic_name(spec)}")

    def final_messages(
        self, spec: Result, batch_names: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the given batches (all by default), excluding messages superseded by later ones."""
        topic = self.folder(spec)
        output_mode = self.options.sending_of(spec)
        batch_names = topic.sendings() if batch_names is None else batch_names
        if output_mode is Sending.EVERYTHING:
            return topic.read(batch_names[-1:])
        if output_mode is Sending.CHANGES and spec.key and len(batch_names) > 1:
            return get_latest_per_key(
                topic.read(batch_names), ["message_key"], ["sending"]
            )
        return topic.read(batch_names)

    def final_rows(self, spec: Result) -> DataFrame:
        """Decode ``final_messages`` into typed rows."""
        return result_messages.decode(self.final_messages(spec).select("payload"), spec)

    def _topic_name(self, spec: Result) -> str:
        return self.options.topic_names.get(spec, spec.name)

    def _parsed_once(self, messages: DataFrame) -> tuple[Job, DataFrame]:
        """Return a job that writes parsed records to Parquet and a stream that reads them back."""
        path = f"{self.checkpoint}/records"
        records = feed_lines.parse(messages.select("payload")).drop("country_slug")

        def write(batch_df: DataFrame, batch_id: BatchId) -> None:
            files.write_once(self.spark, path, batch_id.name, batch_df.write.parquet)

        # Reading only part of a stored batch could advance the watermark past its remaining rows.
        stored = stream_files(
            self.spark, path, records.schema.toDDL(), self.options.drop_late
        )
        return (
            Job(
                records, Sink(write, has=lambda _: False), f"{self.checkpoint}/parsing"
            ),
            stored,
        )

    def _jobs_on(self, records: DataFrame, continents: DataFrame | None) -> list[Job]:
        if continents is None and model.CONTINENT_METRICS in self.options.results:
            continents = iso_continents(self.spark)
        return [self._job(spec, records, continents) for spec in self.options.results]

    def _job(
        self, spec: Result, records: DataFrame, continents: DataFrame | None
    ) -> Job:
        topic = open_topic(self.spark, self.output, self._topic_name(spec))
        output_mode = self.options.sending_of(spec)
        checkpoint = f"{self.checkpoint}/{spec.name}"
        if self.options.drop_late:
            if spec is model.TOP_COUNTRIES_METRICS:
                return _bounded_top_job(records, topic, checkpoint)
            records = records.withWatermark(
                "extracted_timestamp", f"{utc.WEEK_DAYS} days"
            )
        elif spec is model.CONTINENT_METRICS:
            return _continent_job(records, continents, topic, checkpoint, output_mode)
        deduplicate = (
            all_sightings if output_mode is Sending.EVERYTHING else first_sightings
        )
        return Job(
            result_messages.encode(
                analyses.analyse(spec, records, continents, deduplicate), spec
            ),
            topic_sink(topic),
            checkpoint,
            mode=output_mode.value,
            small_state=spec is model.CONTINENT_METRICS,
        )


def _continent_job(
    records: DataFrame,
    continents: DataFrame,
    topic: Topic,
    checkpoint: str,
    output_mode: Sending,
) -> Job:
    """Build the weekly continent job for a stream without a watermark.

    No Spark-managed state is needed, so the continent lookup can run after aggregation.
    """
    aggregates = ContinentAggregates(
        continents, f"{checkpoint}/weeks", utc.WEEK_DAYS, analyses.MEASURES
    )

    def publish(batch_df: DataFrame, batch_id: BatchId) -> None:
        # One row per continent and week is too little data to justify a shuffle.
        weeks = aggregates.add(batch_df, batch_id).coalesce(1)
        weeks = weeks if output_mode is Sending.EVERYTHING else weeks.filter("changed")
        result_df = analyses.aggregate_continent_weeks(weeks, MERGE_AGGREGATES)
        topic.publish(
            result_messages.encode(result_df, model.CONTINENT_METRICS), batch_id
        )

    country_metrics = analyses.select_country_metrics(records).drop("country_name")
    return Job(country_metrics, Sink(publish, topic.has), checkpoint)


def _bounded_top_job(records: DataFrame, topic: Topic, checkpoint: str) -> Job:
    """Build the watermarked top-ten job.

    Spark can only sort a stream in complete mode, which retains all state, so the periods are
    upserted into a table and ranked there.
    """
    spec = model.TOP_COUNTRIES_METRICS
    periods = KeyedTable(
        records.sparkSession,
        f"{checkpoint}/periods",
        spec.key,
        utc.day_of("window_start"),
    )

    def publish(batch_df: DataFrame, batch_id: BatchId) -> None:
        upsert_sink(periods).deliver(batch_df, batch_id)
        topic.publish(
            result_messages.encode(analyses.top_periods(periods.read()), spec), batch_id
        )

    watermarked = records.withWatermark(
        "extracted_timestamp", f"{utc.PERIOD_DAYS} days"
    )
    updates = analyses.aggregate_country_periods(
        analyses.select_country_metrics(watermarked)
    )
    return Job(updates, Sink(publish, topic.has), checkpoint, mode="update")


def run_analyses(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    continents: DataFrame | None = None,
    options: Options = DEFAULT_OPTIONS,
    interval: str | None = None,
    text_files: bool = False,
) -> StreamingAnalyses:
    """Streaming entry point: analyse the feed at ``source`` using ``StreamingAnalyses.run``.

    ``source`` is a topic or, with ``text_files``, any directory of files containing feed lines.
    """
    if text_files:
        messages = stream_feed_lines(spark, source)
    else:
        messages = open_topic(spark, source).stream(past_losses=True)
    pipeline = StreamingAnalyses(spark, output, checkpoint, options)
    pipeline.run(messages, continents, interval)
    return pipeline


def describe_results(results: Mapping[Result, DataFrame]) -> DataFrame:
    """Return the row count and the totals of new cases and deaths for each result."""
    summaries = [
        df.agg(
            lit(spec.name).alias("result_name"),
            count("*").alias("row_count"),
            try_sum(spec.cases_column).alias("new_cases"),
            try_sum(spec.deaths_column).alias("new_deaths"),
        )
        for spec, df in results.items()
    ]
    return reduce(DataFrame.union, summaries)


def _analyse_stored_feed(
    spark: SparkSession, data_dir: str, *specs: Result
) -> StreamingAnalyses:
    run_dir = new_run_folder(spark, "analyses")
    needs_continents = model.CONTINENT_METRICS in specs
    return run_analyses(
        spark,
        source=table_path(data_dir, "feed_messages"),
        output=f"{run_dir}/topics",
        checkpoint=f"{run_dir}/checkpoints",
        continents=(
            read_table(spark, data_dir, "continent_map") if needs_continents else None
        ),
        options=Options(specs, parse_once=len(specs) > 1),
    )


def _run_single_analysis(spark: SparkSession, data_dir: str, spec: Result) -> DataFrame:
    return _analyse_stored_feed(spark, data_dir, spec).final_rows(spec)


def stream_country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each distinct country record with its recovery and death rate."""
    return _run_single_analysis(spark, data_dir, model.COUNTRY_METRICS)


def stream_global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and publish the global counts, which the feed repeats on every line."""
    return _run_single_analysis(spark, data_dir, model.GLOBAL_METRICS)


def stream_continent_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish new counts and mean rates per continent and week."""
    return _run_single_analysis(spark, data_dir, model.CONTINENT_METRICS)


def stream_country_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish new counts, mean death rate and growth rate per country and week."""
    return _run_single_analysis(spark, data_dir, model.WEEKLY_METRICS)


def stream_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top ten (country, 30-day period) pairs by new cases."""
    return _run_single_analysis(spark, data_dir, model.TOP_COUNTRIES_METRICS)


def stream_all_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five analyses concurrently and return a summary of each final result."""
    pipeline = _analyse_stored_feed(spark, data_dir, *RESULTS)
    return describe_results({spec: pipeline.final_rows(spec) for spec in RESULTS})
