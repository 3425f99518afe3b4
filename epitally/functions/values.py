r"""Parse and format individual values in the text formats.

Missing or malformed values become null without affecting others, regardless of the session's ANSI
mode and time zone. The parsers are SQL strings rather than Columns because catalog views embed them.

Each parser validates with a regex before casting: Spark's casts accept more than the formats allow
(``NaN``, ``1d``, a bare year, a trailing ``\t``), and each failed cast incurs exception overhead.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    transform,
    when,
)

from epitally.functions import utc
from epitally.model import FieldType

_COUNT_PATTERN = r" *[+-]?\d+ *"
_NUMBER_PATTERN = r" *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *"
_TIME_PATTERN = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?"
_PATTERNS_BY_TYPE = {
    FieldType.COUNT: _COUNT_PATTERN,
    FieldType.DOUBLE: _NUMBER_PATTERN,
    FieldType.DECIMAL: _NUMBER_PATTERN,
    FieldType.TIME: _TIME_PATTERN,
}

_UNZONED_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "_end_of_text"


def parse_value_sql(text_expr: str, field_type: FieldType) -> str:
    """Build SQL that parses the string ``text_expr`` as ``field_type``, or null if malformed."""
    if field_type is FieldType.TEXT:
        return text_expr
    cast_input = text_expr
    if field_type is FieldType.TIME:
        cast_input = f"if(octet_length({text_expr}) = {_UNZONED_TIME_LENGTH}, {text_expr} || 'Z', {text_expr})"
    return (
        rf"CASE WHEN {text_expr} RLIKE r'\A{_PATTERNS_BY_TYPE[field_type]}\z' "
        f"THEN try_cast({cast_input} AS {field_type.value}) END"
    )


def split_sql(line_expr: str, columns: Mapping[str, FieldType]) -> str:
    """Build SQL that splits a line on commas into one field per column, plus any remainder."""
    return f"split({line_expr}, ',', {len(columns) + 1})"


def positional_sql(
    fields_expr: str, columns: Mapping[str, FieldType]
) -> dict[str, str]:
    """Map each column to SQL that parses it by position from the string array ``fields_expr``."""
    return {
        name: parse_value_sql(f"get({fields_expr}, {position})", field_type)
        for position, (name, field_type) in enumerate(columns.items())
    }


def format_value(column: str, field_type: FieldType) -> Column:
    """Format a column as a string that ``parse_value_sql`` can parse back, preserving nulls."""
    return (
        utc.time_text(column)
        if field_type is FieldType.TIME
        else col(column).cast("string")
    )


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse ``text`` with a struct or map schema. Return null unless it is exactly one JSON object.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the text
    is wrapped in an array with a random sentinel, which must then parse as the second element.
    """
    is_struct = schema.startswith("struct<")
    sentinel = uuid.uuid4().hex
    schema_with_sentinel = (
        f"{schema[:-1]}, {_SENTINEL_KEY}: string>" if is_struct else schema
    )
    wrapped_json = concat(lit("["), text, lit(f',{{"{_SENTINEL_KEY}":"{sentinel}"}}]'))

    def unwrap_if_valid(elements: Column) -> Column:
        first = elements[0].dropFields(_SENTINEL_KEY) if is_struct else elements[0]
        return when(get(elements, 1)[_SENTINEL_KEY] == sentinel, first)

    parsed_array = from_json(
        wrapped_json, f"array<{schema_with_sentinel}>", _STRICT_JSON
    )
    return transform(array(parsed_array), unwrap_if_valid)[0]


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, even if downstream filters and projections reuse it.

    The optimizer inlines an expression into every filter that references it, repeating expensive
    parsing several times per row. A single-element ``explode`` acts as an optimization barrier.
    Like any generator, this must be a top-level column of a ``select``.
    """
    return explode(array(value))
