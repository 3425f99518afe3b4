"""File system utilities that complement Spark's readers and writers.

They use the Hadoop FileSystem API, so they work wherever Spark can write. Output is published by
renaming a fully written folder, which requires atomic renames, as on HDFS and POSIX systems.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_name() -> str:
    """Generate a unique name for a file, folder or run."""
    return uuid.uuid4().hex


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder if it does not exist and return its fully qualified path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, folder)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(hadoop_path):
        raise FileExistsError(target)
    file_system.mkdirs(hadoop_path.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@dataclass(frozen=True)
class OwnedPath:
    """A file or folder created by this run. The library never deletes any other path."""

    spark: SparkSession
    path: str

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def delete(self) -> None:
        """Delete the path recursively."""
        file_system, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        file_system.delete(hadoop_path, True)


def new_folder(spark: SparkSession, parent: str, prefix: str = "") -> OwnedPath:
    """Return a unique path under ``parent`` for this run to write to."""
    return OwnedPath(spark, f"{parent}/{prefix}{unique_name()}")


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> OwnedPath:
    """Write a small UTF-8 file atomically. The file must not already exist."""
    temp_path = f"{folder}/_draft-{unique_name()}"
    target = f"{folder}/{name}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, target)
    return OwnedPath(spark, target)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging path under ``parent`` that is hidden from readers and deleted on exit."""
    folder = new_folder(spark, parent, prefix="_staging-")
    try:
        yield folder.path
    finally:
        folder.delete()


def write_once(
    spark: SparkSession, parent: str, name: str, write: Callable[[str], None]
) -> None:
    """Create the folder ``parent/name`` atomically using ``write``, unless it already exists."""
    target = f"{parent}/{name}"
    if not exists(spark, target):
        with staging_folder(spark, parent) as staging_path:
            write(staging_path)
            move(spark, staging_path, target)


def write_text_by_folder_once(lines: DataFrame, root: str, name: str) -> None:
    """Write rows of ``folder`` and ``line_text`` to ``root/<folder>/name`` in a single pass.

    The write is idempotent: folders that already contain ``name`` are skipped, so a retry after a
    failure only adds the missing output.
    """
    spark = lines.sparkSession
    with staging_folder(spark, root) as staging_path:
        lines.select("folder", "line_text").write.partitionBy("folder").text(
            staging_path
        )
        for partition in list_names(spark, staging_path):
            target = f"{root}/{partition.removeprefix('folder=')}/{name}"
            if not exists(spark, target):
                move(spark, f"{staging_path}/{partition}", target)
