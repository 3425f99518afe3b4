"""Feed lines: 16 positional, comma-separated fields with no quoting or header."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    get,
    lit,
    shiftright,
    size,
    split,
    when,
)

from epitally.functions import measures, values
from epitally.model import FEED_FIELDS, FieldType

_LINE = "CAST(payload AS string)"
_FIELD_INDEX = {name: position for position, name in enumerate(FEED_FIELDS)}


def parse(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with the 16 typed fields in a batch or streaming DataFrame.

    No messages are dropped. Missing and malformed fields become null, and extra fields are ignored.
    Text is kept verbatim, so a comma in a name shifts all subsequent fields.
    """
    return _with_fields(messages, _split_fields()).drop("payload", "_fields")


def parse_with_embedded_commas(messages: DataFrame) -> DataFrame:
    """Like ``parse``, but keep only lines with commas in the name and realign their fields.

    The slug repeats the name's commas, so each accounts for half of the extra tokens. A line is
    kept only if the reconstructed slug matches the slug derived from the name.
    """
    extra_token_count = size("_pieces") - len(FEED_FIELDS)
    name_comma_count = shiftright(extra_token_count, 1)
    fields, start = [], lit(1)
    for name in FEED_FIELDS:
        length = 1 + name_comma_count if name in ("country_name", "country_slug") else 1
        fields.append(array_join(F.slice("_pieces", start, length), ","))
        start += length
    split_df = messages.select(
        "*", values.evaluate_once(split(F.expr(_LINE), ",")).alias("_pieces")
    )
    return (
        _with_fields(
            split_df.filter(
                (extra_token_count > 0) & (extra_token_count == 2 * name_comma_count)
            ),
            array(*fields),
        )
        .filter(col("country_slug") == measures.slug("country_name"))
        .drop("payload", "_pieces", "_fields")
    )


def validate(messages: DataFrame) -> DataFrame:
    """Add the typed fields, ``field_count`` and a rejection ``reason`` (null for valid messages).

    An empty count is valid: it means the source did not report that value.
    """
    bad_count_sql = " OR ".join(
        f"({name} IS NULL AND get(_fields, {_FIELD_INDEX[name]}) <> '')"
        for name, field_type in FEED_FIELDS.items()
        if field_type is FieldType.COUNT
    )
    comma_count_sql = f"octet_length(payload) - octet_length(replace({_LINE}, ','))"
    reason = (
        when(col("payload").isNull() | (F.length("payload") == 0), "no_payload")
        .when(size("_fields") != len(FEED_FIELDS), "field_count")
        .when(F.expr(bad_count_sql), "bad_count")
        .when(col("extracted_timestamp").isNull(), "bad_time")
        .when(col("country_code") == "", "no_code")
    )
    return (
        _with_fields(messages, _split_fields())
        .withColumns({"field_count": F.expr(comma_count_sql) + 1, "reason": reason})
        .drop("_fields")
    )


def raw_field(name: str) -> Column:
    """Extract one field from ``payload`` as a raw string, or null if the line is too short."""
    return get(_split_fields(), _FIELD_INDEX[name])


def serialize(fields: Mapping[str, Column]) -> Column:
    """Serialize the 16 named fields to a feed line, writing nulls as empty fields."""
    field_strings = array(*[fields[name].cast("string") for name in FEED_FIELDS])
    return array_join(field_strings, ",", null_replacement="")


def _split_fields() -> Column:
    return F.expr(values.split_sql(_LINE, FEED_FIELDS))


def _with_fields(messages: DataFrame, fields: Column) -> DataFrame:
    """Add the raw ``_fields`` array and typed columns. Unused typed columns are never evaluated."""
    parse_exprs = values.positional_sql("_fields", FEED_FIELDS)
    timestamp = F.expr(parse_exprs.pop("extracted_timestamp"))
    return (
        messages.select("*", values.evaluate_once(fields).alias("_fields"))
        .select("*", values.evaluate_once(timestamp).alias("_time"))
        .selectExpr(
            "* EXCEPT (_time)",
            *[f"{expr} AS {name}" for name, expr in parse_exprs.items()],
            "_time AS extracted_timestamp",
        )
    )
