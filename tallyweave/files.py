"""File and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def make_directory(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def _list_paths(spark: SparkSession, path: str):
    file_system, hadoop_path = _resolve_path(spark, path)
    return spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    return (
        [child.getName() for child in _list_paths(spark, path)]
        if exists(spark, path)
        else []
    )


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """Return the values of the `column=N` partition directories under `path` in ascending order."""
    if not exists(spark, path):
        return []
    # Fetch the listing as one string, because thousands of separate JVM calls would take seconds.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(
        _list_paths(spark, path)
    )
    return sorted(map(int, re.findall(rf"/{column}=(-?[0-9]+)[,}}]", listing)))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not exist yet."""
    file_system, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


class ManagedDirectory:
    """A directory with a unique random name, owned exclusively by this process.

    These are the only paths that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self._path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def publish(self, target: str) -> None:
        """Rename the directory to its final path. An existing path is never overwritten."""
        move(self._spark, self._path, target)
        self._path = target

    def remove(self) -> None:
        file_system, hadoop_path = _resolve_path(self._spark, self._path)
        file_system.delete(hadoop_path, True)
