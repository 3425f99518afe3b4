"""Result messages: one compact JSON object per result row, with null fields omitted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, struct, to_json

from epitally.functions import utc, values
from epitally.model import FieldType, Result

# JSON has no timestamp type. Rates are serialized unrounded; only stored tables reduce precision.
_JSON_TYPES = {FieldType.TIME: "string", FieldType.DECIMAL: "double"}


def render(result: Result) -> Column:
    """Serialize the result's columns to a JSON string."""
    return _build_json_object(result, result.message_keys)


def encode(df: DataFrame, result: Result) -> DataFrame:
    """Encode result rows as messages. Revisions of a row share a key to allow topic compaction."""
    key = (
        _build_json_object(result, result.key)
        if result.key
        else lit(None).cast("string")
    )
    return df.select(
        key.alias("message_key"), render(result).cast("binary").alias("payload")
    )


def decode(messages: DataFrame, result: Result) -> DataFrame:
    """Replace ``payload`` with the result's columns. This is the exact inverse of ``encode``.

    Use ``parse`` for messages from other producers.
    """
    field_types = {
        key: result.stored_columns[key.lower()] for key in result.message_keys
    }
    schema = ", ".join(
        f"{key} {_JSON_TYPES.get(field_type, field_type.value)}"
        for key, field_type in field_types.items()
    )

    def build_column_sql(key: str) -> str:
        value = f"_row.{key}"
        return (
            f"try_cast({value} || 'Z' AS timestamp)"
            if field_types[key] is FieldType.TIME
            else value
        )

    return messages.withColumn(
        "_row", from_json(col("payload").cast("string"), schema)
    ).selectExpr(
        "* EXCEPT (payload, _row)",
        *[f"{build_column_sql(key)} AS {key.lower()}" for key in field_types],
    )


def parse(messages: DataFrame, result: Result) -> DataFrame:
    """Parse ``payload`` permissively, adding ``is_object`` and the result's stored columns.

    Keys match column names regardless of case or order, and unknown keys are ignored. If the
    payload is not exactly one JSON object, ``is_object`` is false and all parsed columns are null.
    """
    json_map = values.parse_strict_json(
        col("payload").cast("string"), "map<string, string>"
    )
    raw_values_sql = ", ".join(
        f"get(_values, int(array_position(_keys, '{name}')) - 1)"
        for name in result.stored_columns
    )
    parse_exprs = values.positional_sql("_texts", result.stored_columns)
    return (
        messages.select("*", values.evaluate_once(json_map).alias("_members"))
        .selectExpr(
            "* EXCEPT (_members)",
            "_members IS NOT NULL AS is_object",
            "transform(map_keys(_members), key -> lower(key)) AS _keys",
            "map_values(_members) AS _values",
        )
        .select(
            "*",
            values.evaluate_once(F.expr(f"array({raw_values_sql})")).alias("_texts"),
        )
        .selectExpr(
            "* EXCEPT (_keys, _values, _texts)",
            *[f"{expr} AS {name}" for name, expr in parse_exprs.items()],
        )
    )


def _build_json_object(result: Result, keys: Sequence[str]) -> Column:
    def build_field(key: str) -> Column:
        name = key.lower()
        is_timestamp = result.stored_columns[name] is FieldType.TIME
        return (utc.time_text(name) if is_timestamp else col(name)).alias(key)

    return to_json(struct(*map(build_field, keys)), {"ignoreNullFields": "true"})
