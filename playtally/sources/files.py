"""Directory listing and marker file helpers for any file system Spark is configured to use."""

from __future__ import annotations

from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> set[str]:
    """Return the names directly under ``folder``, or an empty set if it is missing or a file."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.isDirectory(path):
        return set()
    return {entry.getPath().getName() for entry in file_system.listStatus(path)}


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


@dataclass(frozen=True)
class MarkerStore:
    """A persistent set of short names, such as completed days, stored as empty marker files.

    Creating an empty file is atomic, so a failure cannot leave a partial record.
    """

    spark: SparkSession
    folder: str

    def add(self, name: str) -> None:
        file_system, path = _get_filesystem_and_path(
            self.spark, f"{self.folder}/{name}"
        )
        file_system.create(path).close()

    def __contains__(self, name: str) -> bool:
        return exists(self.spark, f"{self.folder}/{name}")

    def names(self) -> set[str]:
        return list_folder(self.spark, self.folder)
