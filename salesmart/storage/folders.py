"""File system operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it is missing, and return its fully qualified URI."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder."""
    fs, path = _resolve_hadoop_path(spark, source)
    if not fs.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it doesn't exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def get_modification_times(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the modification time of each path that matches a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return {
        status.getPath().toString(): status.getModificationTime()
        for status in fs.globStatus(path) or ()
    }


def find_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return one path that matches a glob pattern, or None if nothing matches."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(path)
    return matches[0].getPath().toString() if matches else None


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a new, uniquely named folder in ``parent``. It is removed when the application ends."""
    folder = make_folder(spark, f"{parent}/salesmart-{uuid.uuid4().hex}")
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a new, uniquely named folder in ``parent``. It is removed when the context exits."""
    folder = make_folder(spark, f"{parent}/block-{uuid.uuid4().hex}")
    try:
        yield folder
    finally:
        fs, path = _resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
