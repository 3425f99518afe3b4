"""Audit replicas of a WARC archive against each other with Merkle trees.

Each replica is hashed once, in place, into a table of tree nodes. A leaf covers a record's raw
bytes, and its parent is the offset range in which the record starts. Ranges grow 16-fold per level
up to the file root, and the replica root covers all files. An audit compares two such tables top
down and follows only the branches that differ, so it never transfers the archives themselves. A
saved table can also be used to audit the same replica later.
"""

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.llm.corpus import Batches, stored
from epitally.llm.raw_files import RawFile, map_files
from epitally.llm.warc import Record, find_records

# Ranges are 32 KB at level 1 and 128 MB at level 4. Level 5 spans the file regardless of its size.
RANGE_BYTES, FANOUT, FILE_LEVEL = 32 * 1024, 16, 5

# Number of hash buckets that files are grouped into when computing a replica's root digest.
_FILE_GROUPS = 4096

_NODE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "level": pa.int32(),
        "node": pa.int64(),
        "parent": pa.int64(),
        "digest": pa.binary(),
        "length": pa.int64(),
        "readable": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)


def build_merkle_tree(file: RawFile) -> Iterator[dict]:
    """Yield the Merkle tree nodes of one file, leaves first. A leaf's node id is its byte offset.

    An internal node hashes its level and its children's ids and digests in order, so its digest
    changes even if a record has only moved.
    """
    children = list(map(_build_leaf, find_records(file)))
    if file.skipped:
        children.insert(0, _build_leaf(Record(0, bytearray(file.skipped))))
    offset = 0
    for leaf in children:
        leaf |= {"node": offset, "parent": offset // RANGE_BYTES}
        offset += leaf["length"]
    yield from children
    for level in range(1, FILE_LEVEL + 1):
        parents = []
        for node, siblings in itertools.groupby(
            children, lambda child: child["parent"]
        ):
            payload = b"".join(
                child["node"].to_bytes(8) + child["digest"] for child in siblings
            )
            digest = hashlib.sha256(bytes([level]) + payload).digest()
            parent = node // FANOUT if level + 1 < FILE_LEVEL else 0
            parents.append(dict(level=level, node=node, parent=parent, digest=digest))
        yield from parents
        children = parents


def _build_leaf(record: Record) -> dict:
    return {
        "level": 0,
        "digest": hashlib.sha256(b"\0" + record.content).digest(),
        "length": len(record.content),
        "readable": record.readable,
        "record_id": record.record_id,
        "target_uri": record.target_uri,
    }


def hash_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Build Merkle trees for all ``.warc`` and ``.warc.gz`` files under ``folder``.

    The result is materialized and partitioned by level. Files of any size are streamed, so a task
    holds only the current record and the file's nodes. Unreadable byte ranges become separate
    leaves. Files that are empty or contain only a byte order mark are treated as absent.
    """

    def hash_file(file: RawFile) -> Batches:
        nodes = build_merkle_tree(file)
        while batch := [
            node | {"file": file.name} for node in itertools.islice(nodes, 10_000)
        ]:
            yield pa.RecordBatch.from_pylist(batch, _NODE_SCHEMA)

    nodes = map_files(
        spark, folder, (".warc", ".warc.gz"), hash_file, from_arrow_schema(_NODE_SCHEMA)
    )
    return stored(nodes, "tree", "level")


def compute_root_digest(tree: DataFrame) -> str:
    """Compute a single SHA-256 digest over the names and contents of all files in a replica."""

    def aggregate_digest(*columns: str) -> Column:
        return sha2(to_json(sort_array(collect_list(struct(*columns)))), 256)

    return (
        tree.where(col("level") == FILE_LEVEL)
        .groupBy(pmod(xxhash64("file"), _FILE_GROUPS).alias("group"))
        .agg(aggregate_digest("file", "digest").alias("digest"))
        .agg(aggregate_digest("group", "digest"))
        .first()[0]
    )


def find_mismatched_leaves(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Return the leaves of both trees whose ancestors all differ, tagged with ``is_expected``."""
    nodes = expected.withColumn("is_expected", lit(True))
    nodes = nodes.unionByName(found.withColumn("is_expected", lit(False)))
    if compute_root_digest(expected) == compute_root_digest(found):
        return nodes.limit(0)
    frontier = nodes.where(col("level") == FILE_LEVEL)
    for level in reversed(range(FILE_LEVEL)):
        digest_counts = frontier.groupBy(
            "file", col("node").alias("parent"), "digest"
        ).count()
        mismatched = stored(
            digest_counts.where("count = 1").select("file", "parent"), "branches"
        )
        frontier = nodes.where(col("level") == level).join(
            mismatched, ["file", "parent"], "semi"
        )
    return frontier


def audit(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Return one row per record that differs between the ``expected`` and ``found`` replicas.

    Both inputs are trees from ``hash_replica``. The ``status`` is ``moved`` if the same bytes are
    at another offset in the file, ``altered`` if different bytes start at the record's offset, and
    otherwise ``missing`` or ``extra``. Identical records are paired in offset order. Each side's
    readable flag shows which one to restore from. Identical or empty replicas produce no rows.
    """
    is_expected = col("is_expected")
    by_digest = Window.partitionBy("file", "digest")
    rank = row_number().over(
        Window.partitionBy("file", "digest", is_expected).orderBy("node")
    )
    n_pairs = least(
        *(count_if(side).over(by_digest) for side in (is_expected, ~is_expected))
    )
    unmatched = (
        find_mismatched_leaves(expected, found)
        .withColumn(
            "sides", count("*").over(by_digest.orderBy("node").rangeBetween(0, 0))
        )
        .where("sides = 1")
        .withColumn("move", when(rank <= n_pairs, struct("digest", rank.alias("turn"))))
    )
    leaf = struct("node", "length", "readable", "record_id", "target_uri", "digest")
    paired = unmatched.groupBy("file", "move", when(isnull("move"), col("node"))).agg(
        F.max(when(is_expected, leaf)).alias("expected"),
        F.max(when(~is_expected, leaf)).alias("found"),
    )
    return paired.selectExpr(
        "file",
        """CASE WHEN move IS NOT NULL THEN 'moved' WHEN found IS NULL THEN 'missing'
            WHEN expected IS NULL THEN 'extra' ELSE 'altered' END AS status""",
        "coalesce(expected.record_id, found.record_id) AS record_id",
        "coalesce(expected.target_uri, found.target_uri) AS target_uri",
        *(
            column
            for side in ("expected", "found")
            for column in (
                f"{side}.node AS {side}_offset",
                f"{side}.length AS {side}_length",
                f"{side}.readable AS {side}_readable",
                f"lower(hex({side}.digest)) AS {side}_digest",
            )
        ),
    )
