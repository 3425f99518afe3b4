"""Parquet tables with atomic commits.

Overwriting Parquet in place loses the table if the job fails midway. Instead, each write goes to a
new folder, followed by a small commit file listing the folders that make up the table::

    data/<id>/part=2024-03-01/*.parquet
    commits/000000000007.json

A failed write therefore changes nothing, and unaffected partitions are not rewritten. A commit also
records the writer's progress, so a restarted job can skip batches it has already applied.
Concurrent writers are not supported.
"""

import json
from collections import deque
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from epitally.operators.lookups import semi_join
from epitally.operators.versions import get_latest_per_key
from epitally.sources import files
from epitally.sources.topics import BatchId

Progress = Mapping[str, int]

# Partition used for unpartitioned tables and for rows with a null partition value.
_DEFAULT_PARTITION = "all"

# Number of recent commits that cleanup retains, so that their readers are not affected.
_RETAINED_COMMITS = 10


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        return f"{self.version:012d}.json"

    def names_used(self) -> set[str]:
        """Return the names of the commit file and the data folders it references."""
        write_ids = (
            folder.partition("/")[0]
            for layers in self.folders.values()
            for folder in layers
        )
        return {self.file_name, *write_ids}


def _read_latest_commits(spark: SparkSession, path: str, count: int) -> list[_Commit]:
    names = files.list_names(spark, f"{path}/commits")[-count:]
    json_texts = (files.read_text(spark, f"{path}/commits/{name}") for name in names)
    return [_Commit(**json.loads(json_text)) for json_text in json_texts]


def find_orphaned_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the table's paths left by earlier runs that no retained commit references.

    They are safe to delete while the table has no active writer.
    """
    commits = _read_latest_commits(spark, path, _RETAINED_COMMITS)
    if not commits:
        raise FileNotFoundError(f"no table has been written to {path}")
    referenced_names = set().union(*(commit.names_used() for commit in commits))
    return [
        f"{path}/{folder}/{name}"
        for folder in ("commits", "data")
        for name in files.list_names(spark, f"{path}/{folder}")
        if name not in referenced_names
    ]


def get_batch_progress(batch_id: BatchId) -> dict[str, int]:
    """Return the progress marker to commit with a micro-batch so ``has`` reports it as applied."""
    return {batch_id.stream: batch_id.number}


class SnapshotTable:
    """A table at ``path``, optionally partitioned by a date or other short value computed per row.

    An instance sees the snapshot that was current when it was opened, plus its own writes.

    Each task writes one file per partition it has rows for. With many partitions, ``gather`` adds
    a shuffle to produce a few well-sized files per partition instead. Files are sorted by
    ``order``, which enables data skipping for filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        gather: bool = False,
        order: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self._partition = partition
        self._gather = gather
        self._order = order
        self._commits = deque(
            _read_latest_commits(spark, path, 1) or [_Commit()], _RETAINED_COMMITS
        )
        self._written: list[files.OwnedPath] = []

    @property
    def version(self) -> int:
        """The number of commits so far, or 0 if the table has never been written."""
        return self._commits[-1].version

    @property
    def progress(self) -> Progress:
        """The latest committed value of each progress marker."""
        return self._commits[-1].progress

    @property
    def folders(self) -> Mapping[str, Sequence[str]]:
        """Each partition's data folders, relative to ``data`` and ordered oldest first."""
        return self._commits[-1].folders

    def has(self, batch_id: BatchId) -> bool:
        """Return whether the micro-batch has already been committed."""
        return self.progress.get(batch_id.stream, -1) >= batch_id.number

    def partitions_holding(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that rows in ``df`` map to."""
        if not self.folders:
            return set()
        return {row[0] for row in df.select(self._label()).distinct().collect()} & {
            *self.folders
        }

    def create(self, schema: StructType) -> None:
        """Create an empty table with the given schema if it does not already exist."""
        if not self.version:
            self._commit(schema, {}, None)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in any others."""
        if not self.version:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        paths = [
            f"{self.path}/data/{folder}"
            for partition, folders in self.folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]
        df = self.spark.read.schema(
            StructType.fromJson(self._commits[-1].schema)
        ).parquet(*paths)
        # limit(0) marks the relation as empty, so the optimizer prunes downstream joins and unions.
        return df if paths else df.limit(0)

    def replace(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(df.schema, self._write(df), progress)

    def replace_partitions(
        self, df: DataFrame, progress: Progress | None = None
    ) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._commit(df.schema, {**self.folders, **self._write(df)}, progress)

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append ``df`` to the table."""
        updated_folders = {
            partition: [*self.folders.get(partition, ()), *folders]
            for partition, folders in self._write(df).items()
        }
        self._commit(df.schema, {**self.folders, **updated_folders}, progress)

    def _label(self) -> Column:
        default = lit(_DEFAULT_PARTITION)
        if self._partition is None:
            return default
        return coalesce(self._partition.cast("string"), default)

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        folder = files.new_folder(self.spark, f"{self.path}/data")
        self._written.append(folder)
        if self._partition is None:
            sorted_df = df.sortWithinPartitions(*self._order) if self._order else df
            sorted_df.write.parquet(folder.path)
            return {_DEFAULT_PARTITION: [folder.name]}
        output_df = df.withColumn("part", self._label())
        if self._gather:
            # Unlike repartitioning, rebalancing splits a skewed partition across multiple tasks.
            output_df = output_df.hint("rebalance", "part")
        sorted_df = output_df.sortWithinPartitions("part", *self._order)
        sorted_df.write.partitionBy("part").parquet(folder.path)
        return {
            name.removeprefix("part="): [f"{folder.name}/{name}"]
            for name in files.list_names(self.spark, folder.path)
        }

    def _commit(
        self,
        schema: StructType,
        folders: dict[str, list[str]],
        progress: Progress | None,
    ) -> None:
        commit = _Commit(
            self.version + 1,
            schema.jsonValue(),
            folders,
            {**self.progress, **(progress or {})},
        )
        commits_dir = f"{self.path}/commits"
        json_text = json.dumps(asdict(commit))
        self._written.append(
            files.write_text(self.spark, commits_dir, commit.file_name, json_text)
        )
        self._commits.append(commit)
        self._delete_superseded()

    def _delete_superseded(self) -> None:
        """Delete paths written by this instance that no retained commit references.

        Files from earlier runs are left in place.
        """
        referenced_names = set().union(
            *(commit.names_used() for commit in self._commits)
        )
        for stale_path in [
            path for path in self._written if path.name not in referenced_names
        ]:
            stale_path.delete()
            self._written.remove(stale_path)


class KeyedTable:
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    Each upsert appends a layer, and reads return the latest row per key. A partition that reaches
    ``max_layers`` is compacted into one layer. The partition value must be determined by the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition: Column | None = None,
        gather: bool = False,
        max_layers: int = 8,
        order: Sequence[str] = (),
    ) -> None:
        self.key = tuple(key)
        self.layers = SnapshotTable(spark, path, partition, gather, order)
        self._max_layers = max_layers

    def has(self, batch_id: BatchId) -> bool:
        """Return whether the micro-batch has already been committed."""
        return self.layers.has(batch_id)

    def partitions_holding(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that rows in ``df`` map to."""
        return self.layers.partitions_holding(df)

    def create(self, schema: StructType) -> None:
        """Create an empty table with the given schema if it does not already exist."""
        self.layers.create(schema)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest row per key from the given partitions (all by default)."""
        return self._newest(partitions).drop("_layer")

    def read_sharing(
        self, partitions: Collection[str], other_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Read the current rows in the given partitions that match ``other_df`` on ``join_keys``.

        The join keys must be determined by the table key. The semi join is applied before
        deduplicating across layers, so only matching rows are shuffled.
        """
        df = self.layers.read(partitions)
        if partitions:
            df = semi_join(df, other_df, join_keys)
        if self._partitions_with(2).intersection(partitions):
            df = get_latest_per_key(df, self.key, ["_layer"])
        return df.drop("_layer")

    def upsert(self, changes: DataFrame, batch_id: BatchId) -> None:
        """Upsert ``changes``, which must have unique keys. Already committed batches are skipped."""
        if self.has(batch_id):
            return
        layer_df = changes.withColumn("_layer", lit(self.layers.version).cast("long"))
        self.layers.append(layer_df, get_batch_progress(batch_id))
        if partitions_to_compact := self._partitions_with(self._max_layers):
            self.layers.replace_partitions(self._newest(partitions_to_compact))

    def _partitions_with(self, min_layers: int) -> set[str]:
        return {
            name
            for name, folders in self.layers.folders.items()
            if len(folders) >= min_layers
        }

    def _newest(self, partitions: Collection[str] | None) -> DataFrame:
        requested = set(self.layers.folders if partitions is None else partitions)
        to_merge = requested & self._partitions_with(2)
        single_layer_df = self.layers.read(requested - to_merge)
        if not to_merge:
            return single_layer_df
        return single_layer_df.unionByName(
            get_latest_per_key(self.layers.read(to_merge), self.key, ["_layer"])
        )
