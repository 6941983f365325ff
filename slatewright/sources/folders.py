"""Directory and marker file utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def list_subfolders_with_marker(
    spark: SparkSession, path: str, marker: str
) -> list[str]:
    """Return the sorted names of subdirectories that contain a file named `marker`."""
    fs, pattern = _get_filesystem_and_path(spark, f"{path}/*/{marker}")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    )


def list_matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of files whose paths match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def count(spark: SparkSession, pattern: str) -> int:
    """Count the files that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def find_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of one data file in `folder`, if any, skipping files that Spark ignores."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return next(
        (f"{folder}/{name}" for name in names if not name.startswith(("_", "."))), None
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directory, unless the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"{path} could not be moved to {new_path}")


def generate_dated_name() -> str:
    """Generate a unique name prefixed with today's UTC date, so it can be expired by age."""
    return f"{datetime.now(UTC).date()}_{uuid.uuid4().hex}"


@contextmanager
def temporary(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new directory path under `parent` and delete it on exit, unless the block raises."""
    path = f"{parent}/{generate_dated_name()}"
    yield path
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def create_temp_dir(spark: SparkSession, parent: str, label: str) -> str:
    """Create a directory under `parent` that is deleted on application exit and return its path."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
