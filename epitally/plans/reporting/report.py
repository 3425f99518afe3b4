"""Build the daily report from the latest global metrics and the top three daily country counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    format_number,
    format_string,
    lit,
    sort_array,
    struct,
)

from epitally.formats import stored_lines
from epitally.functions import utc
from epitally.model import COUNTRY_METRICS, GLOBAL_METRICS, MEASURES
from epitally.operators.ranking import top_n
from epitally.sources.inputs import read_table

TOP_COUNTRY_COUNT = 3

# HTML templates for the page and each country's list item, and the placeholder for null values.
PAGE_TEMPLATE = (
    "<h2>Daily Update Report</h2>"
    "<p><strong>Report Date:</strong> %s</p>"
    "<h3>Global Daily Numbers:</h3>"
    "<ul><li>New Cases: %s</li><li>New Deaths: %s</li><li>New Recoveries: %s</li></ul>"
    f"<h3>Top {TOP_COUNTRY_COUNT} Countries (New Cases):</h3>"
    "<ul>%s</ul>"
)
ITEM_TEMPLATE = "<li>%s: +%s new cases</li>"
NULL_PLACEHOLDER = "None"

_NEW_COUNTS = [f"global_new_{measure}" for measure in MEASURES]


def get_latest_global_row(global_table: DataFrame) -> DataFrame:
    """Return the latest global row's new counts and timestamp, breaking ties by highest counts."""
    order_by = [desc_nulls_last(name) for name in ("extracted_timestamp", *_NEW_COUNTS)]
    return (
        global_table.select(*_NEW_COUNTS, "extracted_timestamp")
        .orderBy(*order_by)
        .limit(1)
    )


def get_top_country_rows(country_table: DataFrame) -> DataFrame:
    """Return the top rows by new cases across all days; a country can appear more than once."""
    columns = ("country_name", "country_new_confirmed")
    order_by = [desc("country_new_confirmed"), asc_nulls_last("country_name")]
    with_cases = country_table.filter("country_new_confirmed > 0").select(*columns)
    return top_n(with_cases, order_by, TOP_COUNTRY_COUNT).select("place", *columns)


def render_report(global_table: DataFrame, country_table: DataFrame) -> DataFrame:
    """Return one row of ``report_time`` and ``html``, or no rows if the global table is empty.

    Country names are inserted as stored, without HTML escaping.
    """

    def fill_null(text: Column | str) -> Column:
        return coalesce(text, lit(NULL_PLACEHOLDER))

    item = format_string(
        ITEM_TEMPLATE,
        fill_null("country_name"),
        format_number("country_new_confirmed", 0),
    )
    sorted_items = sort_array(collect_list(struct("place", item.alias("item"))))
    items_html = (
        get_top_country_rows(country_table)
        .agg(array_join(sorted_items.item, ""))
        .scalar()
    )
    page = format_string(
        PAGE_TEMPLATE,
        fill_null(utc.time_text("extracted_timestamp")),
        *[fill_null(format_number(count, 0)) for count in _NEW_COUNTS],
        items_html,
    )
    return get_latest_global_row(global_table).select(
        col("extracted_timestamp").alias("report_time"), page.alias("html")
    )


def report_latest_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest global metrics from the landed tables."""
    lines = read_table(spark, data_dir, "landed_lines")
    return get_latest_global_row(stored_lines.parse_folder(lines, GLOBAL_METRICS))


def report_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three landed country rows with the most new cases."""
    lines = read_table(spark, data_dir, "landed_lines")
    return get_top_country_rows(stored_lines.parse_folder(lines, COUNTRY_METRICS))
