"""File utilities for any Hadoop-compatible file system that Spark can access."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted entry names matching a glob pattern, or an empty list if the folder doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, _get_hadoop_class(spark, "GlobFilter")(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return the size, file count and modification time of a file or folder, for change detection."""
    fs, hadoop_path = _resolve_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return [
        summary.getLength(),
        summary.getFileCount(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    ]


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def claim(spark: SparkSession, folder: str) -> Callable[[], None]:
    """Return a cleanup callback for a folder about to be created. Raise `FileExistsError` if the path exists."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    return lambda: fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Create a new folder and delete it when the context exits."""
    cleanup = claim(spark, folder)
    make_folder(spark, folder)
    try:
        yield folder
    finally:
        cleanup()


def move(spark: SparkSession, source: str, destination: str) -> None:
    fs, source_path = _resolve_path(spark, source)
    if not fs.rename(source_path, _resolve_path(spark, destination)[1]):
        raise OSError(f"Could not move {source} to {destination}.")


def write_json(spark: SparkSession, path: str, content) -> None:
    """Write a small JSON document to a new file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=2, default=str).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str):
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
