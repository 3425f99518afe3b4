"""CLI with one subcommand per job. A topic is a directory or ``kafka://servers/name``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from epitally import catalog
from epitally.model import RESULTS, Result
from epitally.plans.maintenance.backfill import summarize_by_month, run_backfill
from epitally.plans.maintenance.incremental import IncrementalWeeklyTable
from epitally.plans.reporting.chain import run_pipeline
from epitally.plans.reporting.daily import RETRY_DELAY_SECONDS, DailyRun, run_daily
from epitally.plans.reporting.delivery import DeliveryConfig, Route
from epitally.session import build_session
from epitally.sources import inputs
from epitally.sources.continents import iso_continents
from epitally.sources.snapshots import find_orphaned_paths
from epitally.sources.text_tables import TextTables
from epitally.sources.topics import open_topic
from epitally.streaming.analyses import Options, Sending, run_analyses
from epitally.streaming.closed_windows import ClosedWindows
from epitally.streaming.corrected_weekly import CorrectedWeeklyTable
from epitally.streaming.dedupe import dedupe_job
from epitally.streaming.heavy_countries import CountryHeavyHitters
from epitally.streaming.ingest import ingest_files_job, ingest_job
from epitally.streaming.jobs import run_concurrently
from epitally.streaming.landing import landing_job
from epitally.streaming.live_tables import LatestRecords, StaleCountries, SlidingSums

Arguments = argparse.Namespace

_RESULTS_BY_NAME = {result.name: result for result in RESULTS}
_PER_RESULT_OPTION = {"nargs": 2, "action": "append", "default": []}

_OPTIONS = {
    "--polls": {"required": True, "help": "Parquet files of polled summary documents"},
    "--json": {
        "choices": ["lines", "files"],
        "help": "the polls are JSON, one per line or file",
    },
    "--text": {
        "action": "store_true",
        "help": "the feed is a folder of plain text files",
    },
    "--topic-name": {
        **_PER_RESULT_OPTION,
        "metavar": ("RESULT", "NAME"),
        "help": "a result's topic",
    },
    "--table-name": {
        **_PER_RESULT_OPTION,
        "metavar": ("RESULT", "NAME"),
        "help": "a result's table",
    },
    "--location": {
        **_PER_RESULT_OPTION,
        "metavar": ("RESULT", "FOLDER"),
        "help": "a table's folder",
    },
    "--feed": {"required": True, "help": "the topic of feed lines"},
    "--clean-feed": {
        "required": True,
        "help": "the topic for the feed without replays",
    },
    "--unusable": {
        "required": True,
        "help": "the topic for polls without a usable document",
    },
    "--topics": {
        "required": True,
        "help": "folder or Kafka prefix of the five result topics",
    },
    "--tables": {"required": True, "help": "the folder of the five text tables"},
    "--table": {"required": True, "help": "the folder of a stored table"},
    "--output": {"required": True, "help": "the folder to write to"},
    "--checkpoint": {"required": True, "help": "the folder in which progress is kept"},
    "--interval": {"help": "keep running with this trigger, such as '1 minute'"},
    "--continents": {
        "help": "Parquet lookup of country_code and continent; default: ISO codes"
    },
    "--registry": {
        "help": "Parquet list of country_code and country_name to watch for silence"
    },
    "--only": {"nargs": "+", "choices": list(_RESULTS_BY_NAME)},
    "--send": {
        "choices": [mode.name.lower() for mode in Sending],
        "default": "changes",
    },
    "--drop-late": {
        "action": "store_true",
        "help": "bound the state by dropping late records",
    },
    "--database": {
        "default": "epitally",
        "help": "the database to register the tables in",
    },
    "--retry-delay": {
        "type": float,
        "default": RETRY_DELAY_SECONDS,
        "metavar": "SECONDS",
    },
    "name": {"help": "a name shown by the list command"},
    "--data": {"required": True, "help": "the folder of input tables"},
    "--save": {
        "metavar": "FOLDER",
        "help": "write Parquet to this new folder instead of showing",
    },
}


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(inputs.SCHEMAS[table]).parquet(path)


def _continents(spark: SparkSession, args: Arguments) -> DataFrame:
    if not args.continents:
        return iso_continents(spark)
    return _read(spark, args.continents, "continent_map")


def _read_poll_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return inputs.stream_files(spark, args.polls, inputs.SCHEMAS["summary_polls"])


def _select_results(args: Arguments) -> list[Result]:
    return [result for result in RESULTS if not args.only or result.name in args.only]


def _per_result(pairs: Sequence[Sequence[str]]) -> dict[Result, str]:
    if unknown := {name for name, _ in pairs} - {*_RESULTS_BY_NAME}:
        raise SystemExit(
            f"There is no result {min(unknown)!r}; choose from {', '.join(_RESULTS_BY_NAME)}."
        )
    return {_RESULTS_BY_NAME[name]: value for name, value in pairs}


def _print_report_path(run: DailyRun) -> None:
    run.counts.show(truncate=False)
    print(run.page_path or "No report: the global table is empty.")


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Convert polled summary documents into feed lines."""
    feed = open_topic(spark, args.feed)
    dead_letter_topic = open_topic(spark, args.unusable)
    if args.json:
        one_per_file = args.json == "files"
        job = ingest_files_job(
            spark, args.polls, feed, dead_letter_topic, args.checkpoint, one_per_file
        )
    else:
        job = ingest_job(
            _read_poll_stream(spark, args), feed, dead_letter_topic, args.checkpoint
        )
    job.run(args.interval)


def dedupe(spark: SparkSession, args: Arguments) -> None:
    """Write a deduplicated copy of the feed, dropping replayed messages."""
    messages = open_topic(spark, args.feed).stream(past_losses=True)
    dedupe_job(messages, open_topic(spark, args.clean_feed), args.checkpoint).run(
        args.interval
    )


def analyse(spark: SparkSession, args: Arguments) -> None:
    """Run the five analyses on the feed and publish their results."""
    output_mode = Sending[args.send.upper()]
    topic_names = _per_result(args.topic_name)
    options = Options(_select_results(args), output_mode, args.drop_late, topic_names)
    locations = args.feed, args.topics, args.checkpoint
    run_analyses(
        spark, *locations, _continents(spark, args), options, args.interval, args.text
    )


def land(spark: SparkSession, args: Arguments) -> None:
    """Land messages from the result topics in the text tables."""
    topic_names = _per_result(args.topic_name)
    streams = {
        result: open_topic(
            spark, args.topics, topic_names.get(result, result.name)
        ).stream()
        for result in _select_results(args)
    }
    tables = TextTables(spark, args.tables, _per_result(args.location))
    landing_job(streams, tables, args.checkpoint).run(args.interval)


def report(spark: SparkSession, args: Arguments) -> None:
    """Register the text tables, record their row counts and write the daily report."""
    locations = _per_result(args.location)
    table_names = _per_result(args.table_name)
    tables = TextTables(spark, args.tables, locations, table_names)
    _print_report_path(run_daily(tables, args.database, args.output, args.retry_delay))


def chain(spark: SparkSession, args: Arguments) -> None:
    """Run the end-to-end pipeline, from poll ingestion to the report."""
    polls = _read_poll_stream(spark, args)
    continents = _continents(spark, args)
    _print_report_path(
        run_pipeline(polls, continents, args.output, args.database, args.retry_delay)
    )


def deliver(spark: SparkSession, args: Arguments) -> None:
    """Analyse the feed and deliver each finalized row to its table once, via existing topics."""
    topic_names, locations, table_names = map(
        _per_result, (args.topic_name, args.location, args.table_name)
    )
    routes = {
        result: Route(
            topic_names.get(result, result.name),
            locations.get(result, f"{args.tables}/{result.name}"),
            table_names.get(result, result.name),
        )
        for result in _select_results(args)
    }
    config = DeliveryConfig(spark, routes, args.topics, args.database, args.checkpoint)
    config.deliver(args.feed, _continents(spark, args)).show(truncate=False)


def track(spark: SparkSession, args: Arguments) -> None:
    """Update the live dashboard tables from the feed."""
    messages = open_topic(spark, args.feed).stream(past_losses=True)
    continents = _continents(spark, args)
    jobs = [
        LatestRecords(spark, f"{args.output}/latest").job(messages),
        CorrectedWeeklyTable(spark, f"{args.output}/corrected").job(messages),
        CountryHeavyHitters(spark, f"{args.output}/heavy").job(messages),
        SlidingSums(spark, f"{args.output}/sliding").job(messages, continents),
        ClosedWindows(spark, f"{args.output}/closed").job(messages, continents),
    ]
    if args.registry:
        registry = _read(spark, args.registry, "country_registry")
        jobs.append(
            StaleCountries(spark, f"{args.output}/silent").job(messages, registry)
        )
    run_concurrently(jobs, args.interval)


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the five results as typed tables from the full feed history."""
    messages = open_topic(spark, args.feed).read()
    summarize_by_month(
        run_backfill(messages, _continents(spark, args), args.output)
    ).show()


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Apply the feed's new monthly loads to the corrected weekly table."""
    IncrementalWeeklyTable(spark, args.output).refresh(
        open_topic(spark, args.feed).read()
    )


def unused(spark: SparkSession, args: Arguments) -> None:
    """List a stored table's orphaned paths from earlier runs that readers no longer need."""
    for path in find_orphaned_paths(spark, args.table):
        print(path)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a directory of input tables."""
    queries = catalog.all_queries()
    if args.name not in queries:
        raise SystemExit(
            f"There is no query {args.name!r}; the list command shows them all."
        )
    result_df = queries[args.name](spark, args.data)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


_COMMANDS: dict[Callable[[SparkSession, Arguments], None], str] = {
    ingest: "--polls --json --feed --unusable --checkpoint --interval",
    dedupe: "--feed --clean-feed --checkpoint --interval",
    analyse: "--feed --text --topics --topic-name --checkpoint --continents --only --send"
    " --drop-late --interval",
    land: "--topics --topic-name --tables --location --checkpoint --only --interval",
    report: "--tables --location --table-name --output --database --retry-delay",
    chain: "--polls --output --database --continents --retry-delay",
    deliver: "--feed --topics --topic-name --tables --location --table-name --database"
    " --checkpoint --continents --only",
    track: "--feed --output --continents --registry --interval",
    backfill: "--feed --output --continents",
    refresh: "--feed --output",
    unused: "--table",
    query: "name --data --save",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="epitally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Show the named queries.")
    for job, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in catalog.all_queries().items():
            print(f"{name:33} {function.__doc__}")
    else:
        args.job(build_session(f"epitally {args.command}"), args)
