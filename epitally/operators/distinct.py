"""Streaming deduplication that tolerates skew from heavily duplicated rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def first_sightings(rows: DataFrame, earliest: Sequence[str] = ()) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears.

    Run the result in update mode. ``dropDuplicates`` would shuffle every duplicate of a row to the
    one task that holds its state; an aggregation combines duplicates before the shuffle. A row is
    new if its first and last batch are the same. Batches are identified by ``current_timestamp``,
    which in a stream is the batch timestamp and is stored in the checkpoint.

    Columns in ``earliest`` are excluded from the deduplication key and take their minimum value.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        rows.withColumn("_batch_time", current_timestamp())
        .groupBy(*[name for name in rows.columns if name not in earliest])
        .agg(is_new.alias("_is_new"), *[F.min(name).alias(name) for name in earliest])
        .filter("_is_new")
        .drop("_is_new")
    )


def all_sightings(rows: DataFrame) -> DataFrame:
    """Return all distinct rows so far, as an aggregation that a stream can run in complete mode."""
    return rows.groupBy(*rows.columns).count().drop("count")
