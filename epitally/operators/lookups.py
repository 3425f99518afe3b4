"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from epitally.model import OTHER_CONTINENT

# Salt buckets per key when a stream joins a large lookup table, which is replicated once per salt.
STREAM_SALTS = 64

# Maximum number of values in a pushed-down IN filter, and maximum number of keys to broadcast.
_PUSHED_VALUES, _BROADCAST_KEYS = 200, 1_000_000


def _size_in_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's size is known to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _size_in_bytes(df) <= threshold


def lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join ``lookup_df``, which must have one row per key.

    A small lookup table is broadcast. A larger one is shuffled, and adaptive query execution (AQE)
    splits skewed keys. Stateful streams run without AQE, so streaming joins salt every key. If the
    stateful step need not come after the join, pre-aggregate each batch by the key instead.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, "left")
    if not df.isStreaming:
        return df.join(lookup_df, key, "left")
    # Include the partition id in the salt so that duplicate rows are also spread across tasks.
    salt = pmod(F.hash(spark_partition_id(), *df.columns), STREAM_SALTS)
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(STREAM_SALTS - 1)))
    )
    salted = df.withColumn("_salt", salt)
    return salted.join(replicated.hint("merge"), [key, "_salt"], "left").drop("_salt")


def with_continent(df: DataFrame, continents: DataFrame) -> DataFrame:
    """Add ``continent`` by exact country code match, using ``Other`` for null or unknown codes."""
    return lookup(df, continents, "country_code").withColumn(
        "continent", coalesce("continent", lit(OTHER_CONTINENT))
    )


def with_group_aggregates(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to every row. The key must not be null.

    Aggregates first and joins the result back, since a window would move each group into one task.
    """
    return skew_aware_join(df, df.groupBy(*key).agg(*aggregates), key, "left")


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join ``lookup_df``, which has one row per key, in a way that lets AQE split skewed keys.

    AQE splits a join only if no upstream or downstream operator relies on its partitioning. Adding
    a hash of the key to the join keys produces a partitioning that no other operator can reuse.

    Prefer ``left`` or ``semi`` for ``how``: an inner join may broadcast ``df`` if it is small.
    """
    left, right = (side.withColumn("_hash", xxhash64(*key)) for side in (df, lookup_df))
    return left.join(right, ["_hash", *key], how).drop("_hash")


def semi_join(df: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other_df``. Both sides may be skewed.

    Up to a size limit, the distinct keys are broadcast to avoid shuffling ``df``. If the first key
    column has low cardinality, its values are also pushed down to the scan to skip files and pages.
    """
    distinct_keys = other_df.select(*key).distinct()
    value_counts = distinct_keys.groupBy(key[0]).count().take(_PUSHED_VALUES + 1)
    if len(value_counts) <= _PUSHED_VALUES:
        df = df.filter(col(key[0]).isin([value for value, _ in value_counts]))
        key_count = sum(count for _, count in value_counts)
    else:
        key_count = distinct_keys.count()
    if key_count <= _BROADCAST_KEYS:
        return df.join(broadcast(distinct_keys), list(key), "semi")
    return skew_aware_join(df, distinct_keys, key, "semi")
