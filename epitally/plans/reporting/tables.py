"""Row counts and column completeness profiles for the five landed tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from epitally.model import RESULTS, Result
from epitally.sources import files
from epitally.sources.inputs import read_table
from epitally.sources.text_tables import TextTables
from epitally.sources.workspace import new_run_folder


def count_by_folder(lines: DataFrame) -> DataFrame:
    """Return each result table's title and row count by ``folder``, including zero counts."""
    counts = [
        struct(
            lit(result.title).alias("table_name"),
            count_if(col("folder") == result.name).alias("record_count"),
        )
        for result in RESULTS
    ]
    return lines.agg(array(*counts).alias("counts")).select(inline("counts"))


def count_rows(tables: Mapping[Result, DataFrame]) -> DataFrame:
    """Return each result table's title and row count."""
    tagged = [
        table.select(lit(result.name).alias("folder"))
        for result, table in tables.items()
    ]
    return count_by_folder(reduce(DataFrame.union, tagged))


def profile_columns(tables: Mapping[Result, DataFrame]) -> DataFrame:
    """Return the row count and non-null count for every column of every table."""

    def profile_table(result: Result, table: DataFrame) -> DataFrame:
        stats_sql = ", ".join(
            f"struct('{name}' AS column_name, {position} AS column_position,"
            f" count(*) AS row_count, count({name}) AS filled_count)"
            for position, name in enumerate(table.columns, start=1)
        )
        return table.selectExpr(f"array({stats_sql}) AS columns").select(
            lit(result.name).alias("table_name"), inline("columns")
        )

    return reduce(
        DataFrame.union,
        [profile_table(result, table) for result, table in tables.items()],
    )


def restore_tables(landed_lines: DataFrame, root: str) -> TextTables:
    """Write the landed lines as text files for the five tables under ``root``."""
    tables = TextTables(landed_lines.sparkSession, root)
    tables.add_lines(landed_lines, delivery="restored")
    return tables


def generate_database_name() -> str:
    """Generate a unique database name so that runs on different data do not share tables."""
    return f"epitally_{files.unique_name()}"


def register_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five text directories as typed tables and profile their columns."""
    lines = read_table(spark, data_dir, "landed_lines")
    tables = restore_tables(lines, new_run_folder(spark, "result-tables"))
    return profile_columns(tables.register(generate_database_name()))


def validate_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the five result tables."""
    return count_by_folder(read_table(spark, data_dir, "landed_lines"))
