r"""Stored lines: the rows of a result table as comma-separated text, with ``\N`` for null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col

from epitally.functions import values
from epitally.model import FieldType, Result

NULL_MARKER = r"\N"


def fields_sql(result: Result) -> str:
    """Build the SQL select expression that splits ``line_text`` into ``_fields`` once per line."""
    return f"explode(array({values.split_sql('line_text', result.stored_columns)})) AS _fields"


def columns_sql(result: Result) -> list[str]:
    """Build the SQL select expressions that parse ``_fields`` into the result's typed columns."""
    parse_exprs = values.positional_sql("_fields", result.stored_columns)
    return [
        (
            f"nullif({expr}, r'{NULL_MARKER}') AS {name}"
            if result.stored_columns[name] is FieldType.TEXT
            else f"{expr} AS {name}"
        )
        for name, expr in parse_exprs.items()
    ]


def parse(lines: DataFrame, result: Result) -> DataFrame:
    """Add the result's typed columns, parsed from ``line_text``. No lines are dropped."""
    return lines.selectExpr("*", fields_sql(result)).selectExpr(
        "* EXCEPT (_fields)", *columns_sql(result)
    )


def parse_folder(landed_lines: DataFrame, result: Result) -> DataFrame:
    """Parse only the landed lines whose ``folder`` matches the result's name."""
    return parse(landed_lines.filter(col("folder") == result.name), result)


def serialize(result: Result) -> Column:
    """Serialize the result's columns to a stored line. The row must satisfy ``is_serializable``."""
    field_strings = [
        values.format_value(name, field_type)
        for name, field_type in result.stored_columns.items()
    ]
    return array_join(array(*field_strings), ",", null_replacement=NULL_MARKER)


def is_serializable(result: Result) -> Column:
    """Check whether the row's text fields can round-trip through this unquoted format."""
    invalid_conditions = [
        rf"coalesce({name} = r'{NULL_MARKER}' OR {name} RLIKE r'[,\r\n]', false)"
        for name, field_type in result.stored_columns.items()
        if field_type is FieldType.TEXT
    ]
    return ~F.expr(" OR ".join(invalid_conditions) or "false")
