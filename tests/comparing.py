"""Compare Spark results with each other and with DuckDB, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from epitally import expected
from epitally.sources.inputs import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_glob = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_glob)).create_view(name)
    return connection


def expected_table(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB and return its result."""
    return connect_duckdb(data_dir).sql(expected.build_sql(query_name)).to_arrow_table()


def to_normalized_arrow(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first and float columns as the last sort keys."""
    table = to_normalized_arrow(data)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    sort_columns = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_columns]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, reference: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and with a float tolerance of 1e-9."""
    actual = to_normalized_arrow(actual)
    reference = to_normalized_arrow(reference)
    assert (
        actual.schema == reference.schema
    ), f"{actual.schema}\n--- instead of ---\n{reference.schema}"
    assert (
        actual.num_rows == reference.num_rows
    ), f"{actual.num_rows} rows, not {reference.num_rows}"
    for actual_row, reference_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(reference), strict=True
    ):
        assert all(
            map(_same_value, actual_row, reference_row)
        ), f"{actual_row} instead of {reference_row}"


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
