"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingle sets.

1. Deduplicate documents with identical shingle sets into a single point.
2. Prune sets that have too many exclusive shingles to link to any other set.
3. Assign the remaining sets to pivot regions. Random pivots would not work here: unrelated texts
   are all at distance 1, so every window would contain the whole corpus. However, two linked sets
   share one of their rarest shingles (Xiao et al., "Efficient Similarity Joins for Near Duplicate
   Detection", WWW 2008), so each such prefix shingle maps its sets to one pivot that contains it.
4. Join each region using recursive Voronoi partitioning; see ``voronoi``.
5. Compute the connected components of the links to get the clusters.

No step loses a link, barring collisions of the 64-bit hashes that identify shingles and sets.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from epitally.llm.corpus import (
    select_keyed_texts,
    only,
    read_corpus,
    stored,
    exclude_by_keys,
)
from epitally.llm.shingles import count_exclusive_shingles, with_shingle_sets
from epitally.llm.voronoi import JoinConfig, join_regions
from epitally.operators.components import connected_components
from epitally.operators.lookups import skew_aware_join, with_group_aggregates

# Shingles in fewer sets than this are treated as equally rare to keep the frequency table small.
_RARE_SHINGLE_THRESHOLD = 3


@dataclass(frozen=True)
class JaccardJoinResult:
    """The result of ``jaccard_join``."""

    # One row per input row: doc_id, text_hash, set_id and n_shingles.
    membership: DataFrame
    # Pairs of linked sets (set_id, other), with set_id < other.
    links: DataFrame
    all_links: bool

    def link_counts(self) -> DataFrame:
        """Count the other rows that each row links to as ``n_links``, including its duplicates."""
        if not self.all_links:
            raise ValueError("links can be counted only after a join with all_links")
        counts = self.membership.filter("n_shingles > 0").groupBy("set_id").count()
        edges = self.links.selectExpr(
            "stack(2, set_id, other, other, set_id) AS (counted, set_id)"
        )
        linked = skew_aware_join(edges, counts, ["set_id"], "left").select(
            "counted", "count"
        )
        totals = (
            counts.union(linked)
            .groupBy("set_id")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        with_counts = skew_aware_join(self.membership, totals, ["set_id"], "left")
        return with_counts.select("doc_id", "text_hash", "n_links").fillna(
            {"n_links": 0}
        )

    def components(self) -> DataFrame:
        """Assign each row a ``component_id``: the smallest ``doc_id`` in its connected component.

        Unlinked rows get their own id. ``is_first`` marks one (id, text) pair per component. A null
        id is first only if all ids in the component are null.
        """
        rank = struct(isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
        with_roots = _with_roots(self.membership, self.links).withColumn("rank", rank)
        first = when(col("n_shingles") > 0, col("first")).otherwise(col("rank"))
        return with_group_aggregates(
            with_roots, ["root"], F.min("rank").alias("first")
        ).select(
            "doc_id",
            "text_hash",
            "n_shingles",
            first["doc_id"].alias("component_id"),
            (first == col("rank")).alias("is_first"),
        )


def jaccard_join(
    documents: DataFrame,
    width: int = 5,
    config: JoinConfig = JoinConfig(),
    all_links: bool = False,
) -> JaccardJoinResult:
    """Link documents with Jaccard similarity >= ``config.percent`` on ``width``-word shingles.

    By default, only enough links to preserve the connected components are returned, which avoids a
    quadratic number of pairs for large near-duplicate clusters. With ``all_links``, every linked
    pair of distinct sets is returned.

    ``shingle_sets`` defines the sets for texts of any length. Empty or null texts never link, even
    to each other. Repeated rows are duplicates, while rows that only share an id or have a null id
    are separate documents. Other columns are ignored, and an empty table produces no rows.
    """
    membership = stored(
        with_shingle_sets(select_keyed_texts(documents), width, whole=False),
        "membership",
    )
    sets = stored(_get_candidate_sets(documents, membership, width, config), "sets")
    members = stored(_assign_initial_regions(sets, config), "members")

    links = members.filter("linked").select("set_id", col("region").alias("other"))
    roles = {"seeker": lit(all_links) | ~col("linked"), "partner": lit(True)}
    members = members.withColumns(roles).drop("linked")
    if not all_links:
        members, links = _prune_dense_regions(members, links, sets, config)
    links = links.union(join_regions(members, sets, config, all_links))
    ordered = links.selectExpr(
        "least(set_id, other) AS set_id", "greatest(set_id, other) AS other"
    )
    return JaccardJoinResult(membership, ordered.distinct(), all_links)


def _get_candidate_sets(
    documents: DataFrame, membership: DataFrame, width: int, config: JoinConfig
) -> DataFrame:
    """Return the distinct sets and their ``shingles``, pruning those that provably cannot link."""
    total = membership.agg(F.sum("n_shingles")).first()[0] or 0
    # Checking twice the fraction that a linked set may lack prunes nearly every unique text.
    fraction = min(2 * (100 - config.percent) / 100, 1)
    exclusive_counts = count_exclusive_shingles(
        select_keyed_texts(documents), width, total, fraction
    )
    representatives = (
        membership.filter("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min(struct("doc_id", "text_hash", "n_shingles")).alias("row"))
        .join(exclusive_counts, "set_id", "left")
        .filter(f"100 * coalesce(n_own, 0) <= {100 - config.percent} * row.n_shingles")
        .select("row.*")
    )
    sets = with_shingle_sets(
        select_keyed_texts(only(documents, representatives)), width, whole=True
    )
    return sets.select("set_id", "n_shingles", "shingles").dropDuplicates(["set_id"])


def _assign_initial_regions(sets: DataFrame, config: JoinConfig) -> DataFrame:
    """Assign each set to one ``region`` per pivot, and flag whether it is ``linked`` to that pivot.

    Any two linked sets share a region, unless one is a pivot of the other. A shingle's pivot is the
    set with the smallest fraction of rarer shingles, which makes it the most central in its group.
    """
    size = col("n_shingles")
    suffix_size = col("rest")
    candidates = with_group_aggregates(
        stored(_get_prefix_shingles(sets, config), "rarest"),
        ["shingle"],
        F.max(struct(suffix_size / size, "set_id"))["set_id"].alias("region"),
        F.min(size).alias("smallest"),
    )
    # Positional filter: skip sets whose suffix is too short to link even to the smallest set.
    members = candidates.filter(config.is_link(suffix_size, size + col("smallest")))
    members = members.filter("set_id <> region").select("region", "set_id").distinct()

    pivots = sets.toDF("region", "pivot_size", "pivot_shingles")
    member_sets = skew_aware_join(members, sets, ["set_id"], "left")
    overlap = F.size(array_intersect("shingles", "pivot_shingles")).cast("long")
    return skew_aware_join(member_sets, pivots, ["region"], "left").select(
        "region",
        "set_id",
        size,
        config.is_link(overlap, size + col("pivot_size")).alias("linked"),
    )


def _prune_dense_regions(
    members: DataFrame, links: DataFrame, sets: DataFrame, config: JoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Shrink the probe side (``seeker``) of oversized regions; return the new members and links.

    In a dense cluster, nearly every set links to some set in any sample of a thousand. An oversized
    region is therefore first joined in salted partitions, at linear cost. The sets in its largest
    component can then leave the probe side, because all other members still probe against them.
    This repeats as long as each pass at least halves the number of probe tasks.
    """
    prev_n_tasks = math.inf
    while True:
        oversized = members.groupBy("region").agg(
            config.tasks_for(col("seeker")).alias("seeking"),
            config.tasks_for(col("partner")).alias("parts"),
        )
        oversized = oversized.filter("seeking > 1")
        n_tasks = oversized.agg(F.sum("seeking")).first()[0]
        if not n_tasks or 2 * n_tasks > prev_n_tasks:
            return members, links
        prev_n_tasks = n_tasks

        salted_key = xxhash64("region", pmod(xxhash64("set_id", lit(n_tasks)), "parts"))
        salted = skew_aware_join(members, oversized, ["region"], "inner").withColumn(
            "region", salted_key
        )
        links = links.union(join_regions(salted, sets, config, all_links=False))
        with_roots = _with_roots(members, links)
        sizes = with_roots.groupBy("region", "root").count()
        largest = sizes.groupBy("region").agg(
            F.max(struct("count", "root")).alias("largest")
        )
        with_roots = skew_aware_join(with_roots, largest, ["region"], "left")
        is_probe = col("root") != col("largest.root")
        members = stored(
            with_roots.withColumn("seeker", is_probe).select(members.columns), "members"
        )


def _with_roots(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``root`` column with the smallest ``set_id`` in each row's connected component."""
    roots = connected_components(links).toDF("set_id", "root")
    joined = skew_aware_join(df, roots, ["set_id"], "left")
    return joined.withColumn("root", coalesce("root", "set_id"))


def _get_prefix_shingles(sets: DataFrame, config: JoinConfig) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest it shares with a linked set.

    ``rest`` is the size of the suffix starting at the shingle, an upper bound on the sets' overlap.
    """
    postings = sets.select("set_id", explode("shingles").alias("shingle"))
    counts = (
        postings.groupBy("shingle")
        .count()
        .filter(col("count") >= _RARE_SHINGLE_THRESHOLD)
    )
    by_set = Window.partitionBy("set_id")
    suffix_size = (
        row_number().over(by_set.orderBy(desc("count"), "shingle")).cast("long")
    )
    return (
        postings.join(stored(counts, "frequencies"), "shingle", "left")
        .withColumns({"rest": suffix_size, "n_shingles": count("*").over(by_set)})
        .filter(100 * col("rest") >= config.percent * col("n_shingles"))
        .drop("count")
    )


def keep_one_per_component(documents: DataFrame, components: DataFrame) -> DataFrame:
    """Deduplicate documents to a single copy of each component's first row, keeping all columns."""
    counts = stored(
        components.groupBy("doc_id", "text_hash", "is_first").count(), "firsts"
    )
    unique_docs = exclude_by_keys(documents, counts.filter("NOT is_first OR count > 1"))
    duplicate_keys = counts.filter("is_first AND count > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        only(documents, duplicate_keys).dropDuplicates(["doc_id", "text"])
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at 0.8 similarity on 5-word shingles."""
    return (
        jaccard_join(read_corpus(spark, data_dir))
        .components()
        .drop("text_hash", "is_first")
    )


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS i FROM split)
    WINDOW five AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY i = 0 OR i + 5 <= n
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
