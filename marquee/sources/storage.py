"""Looking at folders of any file system that Spark can reach, through Hadoop's own client."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    files, target = _open(spark, path)
    return files.exists(target)


def is_directory(spark: SparkSession, path: str) -> bool:
    files, target = _open(spark, path)
    return files.getFileStatus(target).isDirectory()


def names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of what a folder holds; none if there is no such folder."""
    files, target = _open(spark, path)
    return sorted(status.getPath().getName() for status in files.listStatus(target)) if files.exists(target) else []


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, and the folders above it."""
    files, target = _open(spark, path)
    files.create(target, True).close()
