"""A fixed-size heavy-hitters summary using weighted Misra-Gries counters.

Merging follows Agarwal et al., "Mergeable Summaries" (PODS 2012). With ``size`` counters, a key's
weight is underestimated by at most ``total / (size + 1)``, regardless of input order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, desc, explode, lit, when

from epitally.operators.ranking import top_n

# Wide enough to sum 64-bit weights without overflow.
_WEIGHT_TYPE = "decimal(38,0)"


def update_summary(summary: DataFrame, updates: DataFrame, size: int) -> DataFrame:
    """Merge rows with a non-null ``key`` and a positive ``weight`` into the summary.

    A summary has the same two columns: at most ``size`` counters, and the exact total weight under
    the null key. An empty summary has no rows.
    """
    with_total = updates.select(explode(array("key", lit(None))).alias("key"), "weight")
    weight_sum = F.sum(col("weight").cast(_WEIGHT_TYPE)).alias("weight")
    merged = summary.unionByName(with_total).groupBy("key").agg(weight_sum)
    is_total = col("key").isNull()
    # The total and the retained counters rank first. The next weight is subtracted from all counters.
    eviction_rank = size + 2
    ranked = top_n(merged, [is_total.desc(), desc("weight"), asc("key")], eviction_rank)
    evicted_weight = when(col("place") == eviction_rank, col("weight")).otherwise(0)
    decrement = when(is_total, 0).otherwise(
        F.max(evicted_weight).over(Window.partitionBy())
    )
    return ranked.select("key", (col("weight") - decrement).alias("weight")).filter(
        "weight > 0"
    )


def find_heavy_hitters(summary: DataFrame, min_share: float, size: int) -> DataFrame:
    """Return the counters of all keys that may hold at least ``min_share`` of the total weight."""
    total = summary.filter("key IS NULL").select("weight").scalar()
    return summary.filter(
        col("key").isNotNull() & (col("weight") >= total * (min_share - 1 / (size + 1)))
    )
