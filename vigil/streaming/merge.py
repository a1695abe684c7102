"""Keyed micro-batch merge: the building block of landing and streaming aggregates.

For each micro-batch (``foreachBatch``):

1. clean the rows; rejected rows go to a quarantine folder with a reason;
2. drop copies within the batch, then anti-join the batch against the landed
   rows of the *same partitions only* (a row's partition is a function of the
   row, so copies always meet there) -- the landed table is the dedup state, so
   no key set grows in executor memory;
3. append the new rows under ``<partition>/_epoch=<batch id>`` with dynamic
   partition overwrite, so a retried batch replaces exactly its own output;
4. recompute the aggregate for the partitions the batch touched from the landed
   rows and overwrite just those aggregate partitions.

Every step is a function of the landed data, so replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import store
from vigil.sources.files import is_dir


@dataclass
class KeyedMerge:
    spark: SparkSession
    landed_path: str
    key: list[str]
    partition: str
    partition_expr: Column
    clean: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]] | None = None
    quarantine_path: str | None = None
    aggregate: Callable[[DataFrame], DataFrame] | None = None
    aggregate_path: str | None = None

    def within(self, df: DataFrame, touched: list) -> DataFrame:
        """The rows of ``df`` in the touched partitions."""
        return self._in(df, touched)

    def landed(self) -> DataFrame | None:
        if not store.path_exists(self.spark, self.landed_path):
            return None
        return self.spark.read.option("basePath", self.landed_path).parquet(self.landed_path)

    def _touched(self, rows: DataFrame) -> list:
        return [r[0] for r in rows.select(self.partition).distinct().collect()]

    def _in(self, df: DataFrame, values: list) -> DataFrame:
        present = [v for v in values if v is not None]
        cond = F.col(self.partition).isin(present) if present else F.lit(False)
        if any(v is None for v in values):
            cond = cond | F.col(self.partition).isNull()
        return df.where(cond)

    def process(self, batch: DataFrame, epoch_id: int) -> list:
        """Merge one micro-batch; returns the partitions that it touched."""
        batch = batch.persist()
        try:
            return self._merge(batch, epoch_id)
        finally:
            batch.unpersist()

    def _merge(self, batch: DataFrame, epoch_id: int) -> list:
        rows, rejected = (self.clean(batch) if self.clean else (batch, None))
        if rejected is not None and self.quarantine_path:
            (rejected.withColumn("_epoch", F.lit(epoch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("_epoch").parquet(self.quarantine_path))
        rows = rows.withColumn(self.partition, self.partition_expr).dropDuplicates(self.key)
        touched = self._touched(rows)
        if not touched:
            return []
        existing = self.landed()
        if existing is not None:
            earlier = self._in(existing, touched).where(F.col("_epoch") != epoch_id)
            rows = rows.join(earlier.select(*self.key), self.key, "left_anti")
        (rows.withColumn("_epoch", F.lit(epoch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(self.partition, "_epoch")
         .parquet(self.landed_path))
        if self.aggregate is not None and self.aggregate_path:
            current = self._in(self.landed(), touched)
            (self.aggregate(current).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(self.partition).parquet(self.aggregate_path))
        return touched


def run_stream(
    spark: SparkSession,
    source_path: str,
    schema: str,
    merge: KeyedMerge,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file available under ``source_path`` (a folder or glob), then stop.

    Progress lives in ``checkpoint``; rerunning resumes after the last committed batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path)
    query = (
        stream.writeStream.foreachBatch(lambda batch, epoch_id: merge.process(batch, epoch_id) and None)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a stream keeps; empty if no row has reached it yet."""
    found = store.read_parquet(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def source_glob(spark: SparkSession, root: str, table: str) -> str:
    """A file-source path for a table stored as ``<root>/<table>.parquet`` (file or folder)."""
    path = f"{root.rstrip('/')}/{table}.parquet"
    if is_dir(spark, path):
        return path
    return f"{root.rstrip('/')}/{table}*.parquet"
