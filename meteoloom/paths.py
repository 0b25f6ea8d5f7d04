"""File-system checks on the shared storage, through Hadoop's file system
API so they work the same for local paths, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def size(spark: SparkSession, path: str) -> int:
    """Total bytes under ``path``."""
    fs, p = _fs_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def delete(spark: SparkSession, path: str) -> None:
    """Remove ``path``; callers pass only folders they created in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
