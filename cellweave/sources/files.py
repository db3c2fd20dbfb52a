"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    for path in paths:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        if fs.exists(hadoop_path):
            raise FileExistsError(f"output already exists: {path}")


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder that is renamed to ``path`` on success and deleted on failure."""
    fs, target_path = resolve_hadoop_path(spark, path)
    staging_dir = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    _, staging_path = resolve_hadoop_path(spark, staging_dir)
    try:
        yield staging_dir
        require_paths_absent(spark, path)
        if not fs.rename(staging_path, target_path):
            raise OSError(f"cannot move {staging_dir} to {path}")
    finally:
        fs.delete(staging_path, True)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()
