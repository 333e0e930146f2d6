"""File and directory helpers for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark import SparkContext
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession | SparkContext, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return a path's modification time in epoch milliseconds, or None if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or []
    return sorted(status.getPath().toString() for status in statuses)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under a path."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at a path."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def write_new(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if the path already exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Return the full contents of a small text file."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
