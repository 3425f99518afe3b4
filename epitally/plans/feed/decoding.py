"""Parse raw feed messages and polled summary documents into typed records."""

from pyspark.sql import DataFrame, SparkSession

from epitally.formats import feed_lines, summary_documents
from epitally.model import FEED_FIELDS
from epitally.sources.inputs import feed_records, read_table


def parse_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into a 16-field record, even if its line is malformed."""
    return feed_records(spark, data_dir).select("message_id", *FEED_FIELDS)


def recover_shifted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from lines whose fields are shifted by a comma in the country name."""
    messages = read_table(spark, data_dir, "feed_messages")
    return feed_lines.parse_with_embedded_commas(messages).select(
        "message_id", *FEED_FIELDS
    )


def flatten_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each summary to one 16-field record per country entry, including global counts."""
    polls = read_table(spark, data_dir, "summary_polls")
    return summary_documents.flatten(polls).select(
        "poll_id", "entry_index", *FEED_FIELDS
    )
