"""Build small input tables for tests. All codes, names and numbers are synthetic."""

import itertools
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from epitally.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_ids = itertools.count(1)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows and a flat Spark DDL schema."""
    columns = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def add_file(source_dir: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Atomically add a Parquet file of input table rows to a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    temp_path = source_dir / "_draft"
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), temp_path)
    temp_path.rename(source_dir / f"{next(_ids)}.parquet")


def feed_line(code: str, day: str, cases: int, deaths: int = 0) -> str:
    """Build a valid feed line timestamped at midnight on ``day``, with a death rate of 2%."""
    return f"9,8,7,90,80,70,{code},Land {code},{deaths},1,{cases},2,100,50,land,{day}T00:00:00Z"


def message(
    line: str | None, arrival: str = "2024-01-01", message_id: int | None = None
) -> tuple:
    """Build a ``feed_messages`` row. The id is auto-incremented unless given."""
    row_id = next(_ids) if message_id is None else message_id
    return (
        row_id,
        None,
        None if line is None else line.encode(),
        0,
        row_id,
        parse_utc(arrival),
    )


def report(
    code: str, report_time: datetime, cases: int = 0, total: int = 0, name: str = "Land"
) -> tuple:
    """Build a ``country_reports`` row with an auto-incremented id."""
    return (next(_ids), code, name, report_time, cases, 0, 0, total, 0, 0)
