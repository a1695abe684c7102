"""Retention: purge policies, month retention of histories and a storage report.

A purge keeps rows with ``NOT coalesce(expired, false)``: as with SQL DELETE, a
row whose expiry test is unknown is kept. Kept plus removed always equals the
input, replayed copies included. Rewrites publish a new version of the target
(see :mod:`vigil.operators.store`); nothing is deleted in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions import as_datetime, date_lit, ts_lit


@dataclass(frozen=True)
class Policy:
    name: str
    table: str
    expired: Callable[[dt.datetime], Column]


def _older(col: str, moment: dt.datetime) -> Column:
    return F.col(col) < ts_lit(moment)


# Shipped purge policies, each as a predicate on the clock.
POLICIES = {
    "purge_reset_tokens": Policy(
        "purge_reset_tokens", "password_reset_tokens",
        lambda a: (F.col("used") | _older("expires_at", a)) & _older("created_at", a - dt.timedelta(days=7)),
    ),
    "purge_unsubscribe_tokens": Policy(
        "purge_unsubscribe_tokens", "unsubscribe_tokens",
        lambda a: (F.col("used") == F.lit(False)) & _older("expires_at", a - dt.timedelta(days=30)),
    ),
    "purge_rate_logs": Policy(
        "purge_rate_logs", "rate_limit_log", lambda a: _older("hit_at", a - dt.timedelta(days=7)),
    ),
    "purge_notifications": Policy(
        "purge_notifications", "ses_notifications", lambda a: _older("received_at", a - dt.timedelta(days=90)),
    ),
}

ALL_OPERATIONS = ["purge_reset_tokens", "purge_unsubscribe_tokens", "purge_rate_logs", "purge_notifications"]


def kept_rows(df: DataFrame, expired: Column) -> DataFrame:
    return df.where(~F.coalesce(expired, F.lit(False)))


def removed_count(df: DataFrame, expired: Column) -> DataFrame:
    return df.agg(F.count_if(F.coalesce(expired, F.lit(False))).alias("rows_affected"))


def retention_cutoff(as_of, months: int) -> dt.date:
    """First day of ``as_of``'s month minus ``months`` months."""
    first = as_datetime(as_of).date().replace(day=1)
    total = first.year * 12 + (first.month - 1) - months
    return dt.date(total // 12, total % 12 + 1, 1)


def month_report(history: DataFrame, ts: str, as_of, months: int = 12) -> DataFrame:
    """Per calendar month of ``ts``: rows, oldest and newest, future rows, and whether
    the month lies strictly before the retention cutoff (the cutoff month stays)."""
    cutoff = retention_cutoff(as_of, months)
    moment = ts_lit(as_of)
    return (
        history.where(F.col(ts).isNotNull())
        .groupBy(F.trunc(F.col(ts), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(ts).alias("oldest"),
            F.max(ts).alias("newest"),
            F.count_if(F.col(ts) > moment).alias("future_rows"),
        )
        .withColumn("dropped", F.col("month") < date_lit(cutoff))
    )


def partition_report(partitioned: DataFrame, ts: str, as_of, months: int = 12) -> DataFrame:
    """Storage report of a month-partitioned table: files, bytes, rows, range, misplaced rows.

    File sizes come from the scan's ``_metadata`` (one value per file); a row is
    misplaced when it lies in the future or outside its partition's month.
    """
    cutoff = retention_cutoff(as_of, months)
    current = as_datetime(as_of).date().replace(day=1)
    rows = partitioned.select(
        "month", F.col(ts).alias("_ts"),
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size"),
    )
    files = rows.select("month", "_file", "_size").distinct().groupBy("month").agg(
        F.count(F.lit(1)).alias("files"), F.sum("_size").cast("bigint").alias("bytes")
    )
    stats = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("_ts").alias("oldest"),
        F.max("_ts").alias("newest"),
        F.count_if(F.col("_ts") > ts_lit(as_of)).alias("future_rows"),
        F.count_if(F.trunc("_ts", "month") != F.col("month")).alias("misplaced_rows"),
    )
    expected = (F.col("month") >= date_lit(cutoff)) & (F.col("month") <= date_lit(current))
    return stats.join(files, "month").withColumn("in_expected_range", expected)
