"""Summary documents: ``{"Global": {...}, "Countries": [{...}, ...]}`` as published upstream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    from_json,
    lit,
    octet_length,
    posexplode_outer,
    raise_error,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from epitally.functions import measures, utc, values
from epitally.model import FEED_FIELDS, GLOBAL_CODE

# JSON key of each count, in document order.
COUNT_KEYS = {
    "new_confirmed": "NewConfirmed",
    "total_confirmed": "TotalConfirmed",
    "new_deaths": "NewDeaths",
    "total_deaths": "TotalDeaths",
    "new_recovered": "NewRecovered",
    "total_recovered": "TotalRecovered",
}

# Spark's 2 GB limit on a single value, and the approximate size of an entry excluding text fields.
_MAX_DOCUMENT_BYTES, _ENTRY_BYTES = 2**31 - 1, 200

# Read leaf fields as strings and cast them later, so one malformed value does not affect others.
_FIGURES = ", ".join(f"{key}: string" for key in (*COUNT_KEYS.values(), "Date"))
_GLOBAL_SCHEMA = f"struct<{_FIGURES}>"
_ENTRY_SCHEMA = (
    f"struct<Country: string, CountryCode: string, Slug: string, {_FIGURES}>"
)
_DOCUMENT_SCHEMA = f"struct<Global: {_GLOBAL_SCHEMA}, Countries: array<{_ENTRY_SCHEMA}>, message: string>"
_SHALLOW_SCHEMA = "struct<Global: string, Countries: array<string>, message: string>"

# Column path of each feed field in a flattened document.
_FIELD_PATHS = {
    **{
        f"global_{count_col}": f"global_block.{key}"
        for count_col, key in COUNT_KEYS.items()
    },
    **{f"country_{count_col}": f"entry.{key}" for count_col, key in COUNT_KEYS.items()},
    "country_code": "entry.CountryCode",
    "country_name": "entry.Country",
    "country_slug": "entry.Slug",
    "extracted_timestamp": "entry.Date",
}


def parse(polls: DataFrame) -> DataFrame:
    """Parse each poll's response into a nested ``document`` and add its ``status``.

    The status is ``usable`` for a complete JSON object with a Countries array, ``not_ready`` for
    any other complete object with a message, and ``broken`` for everything else.
    """
    body = col("response_body")
    document = col("document")
    document_with_fallback = when(document.Countries.isNotNull(), document).otherwise(
        _parse_in_two_passes(body)
    )
    status = (
        when(document.Countries.isNotNull(), "usable")
        .when(document.message.isNotNull(), "not_ready")
        .otherwise("broken")
    )
    return (
        polls.withColumn(
            "document",
            values.evaluate_once(values.parse_strict_json(body, _DOCUMENT_SCHEMA)),
        )
        .withColumn("document", values.evaluate_once(document_with_fallback))
        .withColumn("status", status)
    )


def _parse_in_two_passes(body: Column) -> Column:
    """Parse the top level, then each entry, so a non-object entry cannot fail the whole array."""

    def parse_nested_fields(shallow_doc: Column) -> Column:
        countries = transform(
            shallow_doc.Countries,
            lambda entry_json: from_json(entry_json, _ENTRY_SCHEMA),
        )
        return struct(
            from_json(shallow_doc.Global, _GLOBAL_SCHEMA).alias("Global"),
            countries.alias("Countries"),
            shallow_doc.message.alias("message"),
        )

    return transform(
        array(values.parse_strict_json(body, _SHALLOW_SCHEMA)), parse_nested_fields
    )[0]


def explode_entries(documents: DataFrame) -> DataFrame:
    """Explode ``document`` into one row per country entry, with the 16 typed feed fields.

    ``entry_index`` is the position in the Countries array and ``date_text`` is the entry's raw Date
    string. Entries with country code ``Global`` are dropped. A poll without entries yields one row
    with a null ``entry_index``.
    """
    return (
        documents.selectExpr(
            "* EXCEPT (document)",
            "document.Global AS global_block",
            "document.Countries AS countries",
        )
        .select("*", posexplode_outer("countries").alias("entry_index", "entry"))
        .filter(~col("entry.CountryCode").eqNullSafe(GLOBAL_CODE))
        .selectExpr(
            "* EXCEPT (global_block, countries, entry)",
            *[
                f"{values.parse_value_sql(_FIELD_PATHS[name], field_type)} AS {name}"
                for name, field_type in FEED_FIELDS.items()
            ],
            "entry.Date AS date_text",
        )
    )


def flatten(polls: DataFrame) -> DataFrame:
    """Flatten usable polls into one typed feed record per country entry, keeping poll metadata."""
    return (
        explode_entries(parse(polls).drop("response_body", "status"))
        .filter(col("entry_index").isNotNull())
        .drop("date_text")
    )


def build(reports: DataFrame) -> DataFrame:
    """Build one compact ``document`` per report time. Reports must be unique by code and time.

    Global sums the counts and Countries lists the reports sorted by code. A document must fit in a
    single Spark value, so a report time with many millions of countries raises an error.
    """
    sums = struct(
        *[F.sum(count_col).alias(key) for count_col, key in COUNT_KEYS.items()]
    )
    text_fields = concat_ws("", "country_code", "country_name", "country_name")
    error_message = concat(
        lit("too many countries for a document: "), utc.format_iso("report_time")
    )
    sorted_reports = when(
        F.sum(octet_length(text_fields) + _ENTRY_BYTES) <= _MAX_DOCUMENT_BYTES,
        sort_array(collect_list(struct("country_code", "country_name", *COUNT_KEYS))),
    ).otherwise(raise_error(error_message))
    reports_by_time = (
        reports.groupBy("report_time")
        .agg(
            sorted_reports.alias("reports"),
            sums.alias("sums"),
            count("*").alias("country_count"),
        )
        .withColumn("Date", utc.format_iso("report_time"))
    )

    def build_entry(country: Column) -> Column:
        return struct(
            country.country_name.alias("Country"),
            country.country_code.alias("CountryCode"),
            measures.slug(country.country_name).alias("Slug"),
            *[country[count_col].alias(key) for count_col, key in COUNT_KEYS.items()],
            "Date",
        )

    document = struct(
        col("sums").withField("Date", col("Date")).alias("Global"),
        transform("reports", build_entry).alias("Countries"),
    )
    return reports_by_time.select(
        "report_time",
        "country_count",
        to_json(document, {"ignoreNullFields": "true"}).alias("document"),
    )
