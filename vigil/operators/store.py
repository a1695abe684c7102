"""Persistent tables of the engine, on any Hadoop-compatible file system.

Parquet has no transactions, so two layouts give safe writes without deleting
anything a run did not make itself:

* **Run-partitioned histories** (results, drift events, purge logs, profiles, SLA
  violations) are laid out as ``<table>/month=<first day>/run_key=<run>/``. A run
  writes its rows with dynamic partition overwrite, so a retry or rerun replaces
  exactly its own partitions and never duplicates rows.
* **Versioned keyed tables** (baselines, detector performance, quality scores,
  landed tables) are written as ``<table>/v=<n>/`` and become visible only when
  Spark's commit marker ``_SUCCESS`` exists; readers take the highest committed
  version, so replacing a table is atomic for readers. Superseded versions are
  left for the storage's lifecycle policy to expire.

History months past retention are hidden by a retention marker
(``_retention_cutoff``) that readers turn into a partition filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.files import filesystem, list_names, path_exists


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    return list_names(spark, path, dirs_only=True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = filesystem(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = filesystem(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def read_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A Parquet folder written by the engine, or None when it was never written.

    With ``schema`` (partition columns included) a folder whose writes produced no
    rows yet reads as an empty table instead of failing schema inference.
    """
    if not path_exists(spark, path):
        return None
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


# ------------------------------------------------------------ run-partitioned history


def append_run(df: DataFrame, path: str, month_of: str, run_key: str) -> None:
    """Append a run's rows, partitioned by the month of ``month_of``.

    Re-running with the same ``run_key`` replaces all rows of that run, also when the
    rerun has fewer months or none: months it no longer has rows for become empty.
    """
    spark = df.sparkSession
    rows = df.withColumn("month", F.trunc(F.col(month_of), "month")).withColumn(
        "run_key", F.lit(run_key)
    )
    folder = f"run_key={partition_folder_value(run_key)}"
    earlier = {m for m in list_dirs(spark, path) if m.startswith("month=") and path_exists(spark, f"{path}/{m}/{folder}")}
    if earlier:
        rows = rows.cache()
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month", "run_key")
        .parquet(path)
    )
    if earlier:
        kept = {f"month={r['month']}" for r in rows.select("month").distinct().collect()}
        for month in earlier - kept:
            rows.drop("month", "run_key").limit(0).write.mode("overwrite").parquet(f"{path}/{month}/{folder}")
        rows.unpersist()


# Characters Spark escapes as %XX when it writes a partition value into a folder name.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


def partition_folder_value(value: str) -> str:
    """A partition value as it appears in the folder name Spark writes for it."""
    return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED or ord(ch) < 0x20 else ch for ch in value)


def read_run(spark: SparkSession, path: str, run_key: str, month: dt.date) -> DataFrame | None:
    """The rows one run appended in ``month``, read from that run's folder only.

    Reading the whole history and filtering on ``run_key`` would list every run's
    files first; this lists one folder however long the history grows.
    """
    folder = f"{path}/month={month.isoformat()}/run_key={partition_folder_value(run_key)}"
    if not path_exists(spark, folder):
        return None
    return spark.read.option("basePath", path).parquet(folder)


def read_history(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A run-partitioned history, without months past its retention cutoff.

    None when nothing was ever stored (runs that produced no rows write no month
    folder), unless ``schema`` is given, which yields an empty table instead.
    """
    if schema is None and not any(n.startswith("month=") for n in list_dirs(spark, path)):
        return None
    df = read_parquet(spark, path, schema)
    if df is None:
        return None
    cutoff = read_text(spark, f"{path}/_retention_cutoff")
    if cutoff:
        df = df.where(F.col("month") >= F.lit(dt.date.fromisoformat(cutoff.strip())))
    return df


def set_retention_cutoff(spark: SparkSession, path: str, cutoff: dt.date) -> None:
    """Hide every month strictly before ``cutoff`` from readers of the history."""
    current = read_text(spark, f"{path}/_retention_cutoff")
    if current and dt.date.fromisoformat(current.strip()) >= cutoff:
        return
    write_text(spark, f"{path}/_retention_cutoff", cutoff.isoformat())


# ------------------------------------------------------------ versioned keyed tables


def _versions(spark: SparkSession, path: str) -> list[int]:
    found = []
    for name in list_dirs(spark, path):
        if name.startswith("v=") and name[2:].isdigit():
            if path_exists(spark, f"{path}/{name}/_SUCCESS"):
                found.append(int(name[2:]))
    return sorted(found)


def read_versioned(spark: SparkSession, path: str) -> DataFrame | None:
    versions = _versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(f"{path}/v={versions[-1]}")


def replace_versioned(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as the next version; readers switch when its commit lands."""
    spark = df.sparkSession
    versions = _versions(spark, path)
    nxt = (versions[-1] + 1) if versions else 1
    while path_exists(spark, f"{path}/v={nxt}"):
        nxt += 1
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/v={nxt}")
    return nxt


def upsert(current: DataFrame | None, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Insert-or-replace by key: an updated key takes its whole new row.

    Applying the same updates twice gives the same table.
    """
    if current is None:
        return updates
    kept = current.join(updates.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(updates, allowMissingColumns=True)


def upsert_versioned(updates: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Upsert into a versioned table and return the new version as stored."""
    spark = updates.sparkSession
    merged = upsert(read_versioned(spark, path), updates, keys)
    version = replace_versioned(merged, path)
    return spark.read.parquet(f"{path}/v={version}")
