"""Questions to the file system that holds a path, local or remote."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and its path object."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _status(spark: SparkSession, path: str):
    files, hadoop_path = _located(spark, path)
    return files.getFileStatus(hadoop_path) if files.exists(hadoop_path) else None


def exists(spark: SparkSession, path: str) -> bool:
    return _status(spark, path) is not None


def is_folder(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files below a folder."""
    files, hadoop_path = _located(spark, path)
    return files.getContentSummary(hadoop_path).getLength()
