"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from epitally.session import is_local
from epitally.sources import files


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="epitally-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage for one run's outputs and checkpoints."""
    return f"{_workspace_root(spark)}/{label}-{files.unique_name()}"


def materialize(rows: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write the DataFrame to shared storage and read it back to truncate its lineage."""
    return _write_and_read(
        rows, new_run_folder(rows.sparkSession, label), *partition_by
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame in a staging directory for the duration of the ``with`` block."""
    spark = rows.sparkSession
    with files.staging_folder(spark, _workspace_root(spark)) as staging_dir:
        yield _write_and_read(rows, f"{staging_dir}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame until exit. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _workspace_root(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark).rstrip('/')}/epitally"


def _write_and_read(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
