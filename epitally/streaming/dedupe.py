"""Deduplicate feed lines so that replayed messages do not inflate the windowed aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from epitally.formats import feed_lines
from epitally.operators.distinct import first_sightings
from epitally.sources.inputs import stream_table
from epitally.sources.topics import FolderTopic, Topic
from epitally.sources.workspace import new_run_folder
from epitally.streaming.jobs import Job, topic_sink


def dedupe_job(messages: DataFrame, output_topic: Topic, checkpoint: str) -> Job:
    """Build a job that publishes each distinct non-empty payload to ``output_topic``.

    Payloads are compared byte for byte. State never expires, since a replay can arrive at any time.
    Each line keeps the lowest ID and earliest arrival time from the batch where it first appears.
    """
    deduplicated = first_sightings(
        messages.filter(length("payload") > 0).select(
            "payload", "message_id", "broker_time"
        ),
        earliest=["message_id", "broker_time"],
    )
    keyed = deduplicated.withColumn("message_key", feed_lines.raw_field("country_code"))
    return Job(keyed, topic_sink(output_topic), checkpoint, mode="update")


def stream_dedupe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored feed and return the published lines."""
    run_dir = new_run_folder(spark, "dedupe")
    output_topic = FolderTopic(spark, f"{run_dir}/clean")
    messages = stream_table(spark, data_dir, "feed_messages")
    dedupe_job(messages, output_topic, f"{run_dir}/checkpoint").run()
    return output_topic.read().selectExpr(
        "make_valid_utf8(string(payload)) AS feed_line"
    )
