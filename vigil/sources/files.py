"""File-system checks through Hadoop's FileSystem API.

Paths may be local folders or any Hadoop-compatible store (hdfs://, s3a://,
abfss://, gs://); Python's ``os`` module only sees the driver's local disk, so the
engine never uses it to decide whether a table exists.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def list_names(spark: SparkSession, path: str, dirs_only: bool = False) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, jpath = filesystem(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if not dirs_only or s.isDirectory()]
