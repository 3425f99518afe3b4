"""Backfill the five result tables from the stored feed."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, try_sum

from epitally.formats import feed_lines
from epitally.functions import utc
from epitally.model import RESULTS, Result
from epitally.operators.analyses import analyse
from epitally.session import run_in_parallel
from epitally.sources.inputs import read_table
from epitally.sources.snapshots import SnapshotTable
from epitally.sources.workspace import new_run_folder, staged


def run_backfill(
    messages: DataFrame, continents: DataFrame, output_dir: str
) -> dict[Result, DataFrame]:
    """Overwrite and return the five typed tables under ``output_dir``, parsing the feed once."""
    spark = messages.sparkSession
    tables = {
        spec: SnapshotTable(spark, f"{output_dir}/{spec.name}") for spec in RESULTS
    }
    with staged(
        feed_lines.parse(messages.select("payload")).drop("country_slug")
    ) as records:
        write_tasks = [
            partial(table.replace, analyse(spec, records, continents))
            for spec, table in tables.items()
        ]
        run_in_parallel(spark, *write_tasks)
    return {spec: table.read() for spec, table in tables.items()}


def summarize_by_month(tables: dict[Result, DataFrame]) -> DataFrame:
    """Count rows and sum new cases per table and month; null timestamps yield a null month."""
    case_dfs = [
        df.select(
            lit(spec.name).alias("table_name"),
            utc.month_of(spec.time_column).alias("month_start"),
            col(spec.cases_column).alias("cases"),
        )
        for spec, df in tables.items()
    ]
    return (
        reduce(DataFrame.union, case_dfs)
        .groupBy("table_name", "month_start")
        .agg(count("*").alias("row_count"), try_sum("cases").alias("new_cases"))
    )


def backfill_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the five tables in one batch run and return a monthly summary."""
    messages = read_table(spark, data_dir, "feed_messages")
    continents = read_table(spark, data_dir, "continent_map")
    return summarize_by_month(
        run_backfill(messages, continents, new_run_folder(spark, "backfill"))
    )
