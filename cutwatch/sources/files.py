"""Files and folders in whatever store the session's paths name, through Hadoop's file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and the file system that holds it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    found, fs = file_system(spark, path)
    return fs.exists(found)


def files(spark: SparkSession, folder: str) -> set[str]:
    """Names of what lies in ``folder``; none if it is missing."""
    found, fs = file_system(spark, folder)
    return {status.getPath().getName() for status in fs.listStatus(found)} if fs.exists(found) else set()


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller made in this run."""
    found, fs = file_system(spark, folder)
    fs.delete(found, True)
