"""Land JSON messages from the result topics as text files in the result tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json, when

from epitally import model
from epitally.formats import result_messages, stored_lines
from epitally.model import Result
from epitally.sources import files
from epitally.sources.inputs import stream_table
from epitally.sources.text_tables import TextTables
from epitally.sources.workspace import new_run_folder
from epitally.streaming.jobs import Job, Sink

# Dead-letter folder next to the table folders, with one JSON line per rejected message.
REJECTED_FOLDER = "rejected"
REJECTED_SCHEMA = "message_id bigint, topic string, reason string, payload binary"

# SQL expressions for the area, death rate and growth rate of each windowed table.
_WINDOW_COLUMNS = {
    model.CONTINENT_METRICS: ("continent", "avg_death_rate", "double(NULL)"),
    model.WEEKLY_METRICS: ("country_code", "weekly_death_rate", "weekly_growth_rate"),
    model.TOP_COUNTRIES_METRICS: ("country_code", "average_death_rate", "double(NULL)"),
}


def to_stored_lines(topics: Mapping[Result, DataFrame]) -> DataFrame:
    """Return the target ``folder`` and serialized ``line_text`` for every result message."""

    def route_messages(spec: Result, messages: DataFrame) -> DataFrame:
        reason = when(~col("is_object"), "not_a_json_object").when(
            ~stored_lines.is_serializable(spec), "unstorable_text"
        )
        rejected_record = struct(
            "message_id", lit(spec.name).alias("topic"), "reason", "payload"
        )
        is_valid = col("reason").isNull()
        return (
            result_messages.parse(messages, spec)
            .withColumn("reason", reason)
            .select(
                when(is_valid, spec.name).otherwise(REJECTED_FOLDER).alias("folder"),
                when(is_valid, stored_lines.serialize(spec))
                .otherwise(to_json(rejected_record))
                .alias("line_text"),
            )
        )

    return reduce(
        DataFrame.union, [route_messages(spec, df) for spec, df in topics.items()]
    )


def read_rejected_messages(tables: TextTables) -> DataFrame:
    """Read the rejected messages and their rejection reasons."""
    rejected_dir = files.make_folder(tables.spark, f"{tables.root}/{REJECTED_FOLDER}")
    return tables.spark.read.json(
        rejected_dir, schema=REJECTED_SCHEMA, recursiveFileLookup=True
    )


def landing_job(
    topics: Mapping[Result, DataFrame], tables: TextTables, checkpoint: str
) -> Job:
    """Build a job that lands or rejects each message of the result streams exactly once."""
    # A batch's target folders are known only after routing, so a retried batch is routed again.
    sink = Sink(
        lambda lines, batch_id: tables.deliver(lines, batch_id.name),
        has=lambda _: False,
    )
    return Job(to_stored_lines(topics), sink, checkpoint)


def _land_results(
    spark: SparkSession, data_dir: str, specs: Sequence[Result]
) -> TextTables:
    run_dir = new_run_folder(spark, "landing")
    messages = stream_table(spark, data_dir, "result_messages")
    topics = {spec: messages.filter(col("topic") == spec.name) for spec in specs}
    tables = TextTables(spark, f"{run_dir}/tables")
    landing_job(topics, tables, f"{run_dir}/checkpoint").run()
    return tables


def land_country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the country topic and read its table back."""
    return _land_results(spark, data_dir, [model.COUNTRY_METRICS]).read(
        model.COUNTRY_METRICS
    )


def land_global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the global topic and read its table back."""
    return _land_results(spark, data_dir, [model.GLOBAL_METRICS]).read(
        model.GLOBAL_METRICS
    )


def land_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the three windowed topics and union their tables under a common schema."""
    tables = _land_results(spark, data_dir, model.WINDOWED_RESULTS)
    landed_dfs = [
        tables.read(spec).selectExpr(
            f"'{spec.name}' AS table_name",
            f"{area} AS area",
            "window_start",
            "window_end",
            f"{spec.cases_column} AS new_cases",
            f"{spec.deaths_column} AS new_deaths",
            f"{death_rate} AS death_rate",
            f"{growth_rate} AS growth_rate",
        )
        for spec, (area, death_rate, growth_rate) in _WINDOW_COLUMNS.items()
    ]
    return reduce(DataFrame.union, landed_dfs)
