"""Export the archive as feed lines, summary documents and result messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, when

from epitally.formats import feed_lines, result_messages, summary_documents
from epitally.functions import measures, utc
from epitally.model import COUNTRY_METRICS, COUNTS
from epitally.operators.analyses import select_report_metrics
from epitally.operators.lookups import with_group_aggregates
from epitally.operators.versions import filter_countries, get_current_versions
from epitally.sources.inputs import read_table
from epitally.sources.workspace import materialize, new_run_folder


def _get_current_country_reports(reports: DataFrame) -> DataFrame:
    return get_current_versions(filter_countries(reports), "country_name", *COUNTS)


def as_feed_lines(reports: DataFrame) -> DataFrame:
    """Serialize current country reports as feed lines, with global totals per report time."""
    totals = [F.sum(count_col).alias(f"global_{count_col}") for count_col in COUNTS]
    line = feed_lines.serialize(
        {
            **{
                f"global_{count_col}": col(f"global_{count_col}")
                for count_col in COUNTS
            },
            **{f"country_{count_col}": col(count_col) for count_col in COUNTS},
            "country_code": col("country_code"),
            "country_name": col("country_name"),
            "country_slug": measures.slug("country_name"),
            "extracted_timestamp": utc.format_iso("report_time"),
        }
    )
    with_totals = with_group_aggregates(
        _get_current_country_reports(reports), ["report_time"], *totals
    )
    return with_totals.select("report_id", line.alias("feed_line"))


def as_documents(reports: DataFrame) -> DataFrame:
    """Build one summary document per report time from the current country reports."""
    return summary_documents.build(_get_current_country_reports(reports))


def as_country_messages(reports: DataFrame) -> DataFrame:
    """Serialize each report version as a country topic message and list the keys it contains."""
    message = result_messages.render(COUNTRY_METRICS)
    keys = [
        when(col(key.lower()).isNotNull(), key) for key in COUNTRY_METRICS.message_keys
    ]
    return (
        select_report_metrics(reports)
        .distinct()
        .select(
            "report_id",
            message.alias("message"),
            concat_ws(",", *keys).alias("key_names"),
        )
    )


def export_text(df: DataFrame, column: str, output_dir: str) -> DataFrame:
    """Write one column as text lines to a new folder and return the exported rows."""
    export_df = materialize(df, "export")
    export_df.select(column).write.text(output_dir)
    return export_df


def encode_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as text files of feed lines."""
    lines = as_feed_lines(read_table(spark, data_dir, "country_reports"))
    return export_text(lines, "feed_line", new_run_folder(spark, "feed-lines"))


def publish_summary_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as summary documents, one per line."""
    documents = as_documents(read_table(spark, data_dir, "country_reports"))
    return export_text(
        documents, "document", new_run_folder(spark, "summary-documents")
    )


def country_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive as JSON messages for the country topic."""
    return as_country_messages(read_table(spark, data_dir, "country_reports"))
