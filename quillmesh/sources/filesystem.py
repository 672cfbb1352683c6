"""File operations for any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without the URI scheme or host."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``ValueError`` if the output path is an empty string or already exists."""
    if not path:
        raise ValueError("the output path is empty")
    if exists(spark, path):
        raise ValueError(f"the output path already exists: {path}")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, atomically where supported. ``new_path`` must not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _resolve(spark, new_path)[1]
    ):
        raise OSError(f"could not rename {path} to {new_path}")


def list_hidden_paths(spark: SparkSession, directory: str) -> list[str]:
    """Recursively list directories and non-empty files that Spark skips (``_`` or ``.`` prefix)."""
    fs, _ = _resolve(spark, directory)
    hidden_paths = []
    while fs.globStatus(_resolve(spark, f"{directory}/*")[1]):
        statuses = fs.globStatus(_resolve(spark, f"{directory}/[_.]*")[1])
        hidden_paths += [
            s.getPath().toString() for s in statuses if s.isDirectory() or s.getLen()
        ]
        directory += "/[^_.]*"
    return sorted(hidden_paths)
