"""Intermediate tables in the folder that all executors share.

Long jobs cut their lineage here, so that a lost executor costs the work since the last table
and not the whole job. The folder comes from the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from vigil.session import ensure_checkpoint_dir
from vigil.sources.files import filesystem

#: Spark's setting to delete a query's shuffle files as soon as it has ended.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Where the tables of this process lie.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_path(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, in the session's shared folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def settled(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written as Parquet to the shared folder and read from there.

    The shuffle files behind them are no longer needed and go at once. The table stays for as long
    as results may be computed from it, until :func:`discard` or with the session's checkpoint folder.
    """
    spark, path = df.sparkSession, shared_path(df.sparkSession, name)
    before = spark.conf.get(CLEAN_UP, None)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(CLEAN_UP) if before is None else spark.conf.set(CLEAN_UP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that :func:`settled` returned, once nothing is computed from it any more."""
    files, path = filesystem(table.sparkSession, _written.pop(table))
    files.delete(path, True)
