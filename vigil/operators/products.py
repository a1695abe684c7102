"""Data products: daily quality scores, trends, quality and freshness SLAs, digests.

A product is a monitored table with an optional freshness SLA (hours) and a
minimum quality score. Scores are computed for a list of days in one grouped
plan; the product table is tiny and broadcast.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions import as_datetime, day_start, ts_lit

# Shipped data products: (id, code, table, freshness SLA hours or None, minimum score).
PRODUCTS = [
    (1, "SEND_LOG_DAILY", "send_log", 24, 95.0),
    (2, "SUPPRESSION_LIST", "suppression_list", 1, 99.0),
    (3, "SENDERS_CONFIG", "senders", None, 90.0),
    (4, "SEND_QUEUE", "send_queue", 6, 90.0),
    (5, "EMAIL_VERIFY_JOBS", "email_verify_jobs", None, 85.0),
    (6, "SES_NOTIFICATIONS", "ses_notifications", 1, 95.0),
]

# Candidate freshness columns, in order of preference.
FRESHNESS_COLUMNS = ["sent_at", "updated_at", "created_at", "received_at", "executed_at", "finished_at"]

# Severity ranks, worst first.
SEVERITY_RANK = {"critical": 1, "high": 2, "medium": 3, "low": 4}

OUTAGE_SCHEMA = (
    "product_id INT, product_code STRING, last_update TIMESTAMP_NTZ, next_update TIMESTAMP_NTZ, delay_hours DOUBLE, severity STRING"
)

PRODUCT_SCHEMA = (
    "product_id INT, product_code STRING, table_name STRING, freshness_sla_hours INT, quality_threshold DOUBLE"
)


def products_frame(spark: SparkSession, products=None) -> DataFrame:
    return spark.createDataFrame(products or PRODUCTS, PRODUCT_SCHEMA)


def quality_score(results: DataFrame, products: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per product and day: verdict counts and scores of rules on the product's table.

    passed / failed (action fail or NULL) / warned (action warn) / errors; Skipped is
    ignored. quality = 100 * passed / total; weighted credits half a point per
    warning. Both rounded to 2 places; ``_raw_score`` keeps the unrounded value.
    """
    spark = results.sparkSession
    day_frame = spark.createDataFrame([(d,) for d in days], "score_date DATE")
    first, last = min(days, default=dt.date.max), max(days, default=dt.date.min)
    span = (F.col("run_date") >= ts_lit(day_start(first))) & (F.col("run_date") < ts_lit(day_start(last)) + F.expr("INTERVAL 1 DAY"))
    rows = results.where(span).withColumn("score_date", F.to_date("run_date")).join(
        F.broadcast(day_frame), "score_date", "left_semi"
    )
    action = F.coalesce(F.col("action"), F.lit("fail"))
    failed = F.col("result_status") == "Failed"
    counts = rows.groupBy("table_name", "score_date").agg(
        F.count_if(F.col("result_status") == "Passed").alias("passed"),
        F.count_if(failed & (action == "fail")).alias("failed"),
        F.count_if(failed & (action == "warn")).alias("warned"),
        F.count_if(F.col("result_status") == "Error").alias("errors"),
    )
    joined = counts.join(F.broadcast(products), "table_name")
    total = F.col("passed") + F.col("failed") + F.col("warned") + F.col("errors")
    scored = joined.withColumn("total", total.cast("bigint")).where(F.col("total") > 0)
    raw = F.col("passed") * 100.0 / F.col("total")
    weighted = (F.col("passed") + F.col("warned") * 0.5) * 100.0 / F.col("total")
    return scored.select(
        "score_date", "product_id", "product_code", "total",
        F.col("passed").cast("bigint").alias("passed"),
        F.col("failed").cast("bigint").alias("failed"),
        F.col("warned").cast("bigint").alias("warned"),
        F.col("errors").cast("bigint").alias("errors"),
        F.round(raw, 2).alias("quality_score"),
        F.round(weighted, 2).alias("weighted_score"),
        F.col("quality_threshold").alias("threshold"),
        (raw < F.col("quality_threshold")).alias("is_below_threshold"),
        raw.alias("_raw_score"),
    )


def quality_trend(scores: DataFrame) -> DataFrame:
    """Change from the same product's score of the previous calendar day (else stable)."""
    order = Window.partitionBy("product_id").orderBy("score_date")
    prev_day = F.lag("score_date").over(order)
    prev_score = F.lag("quality_score").over(order)
    with_prev = scores.withColumn(
        "previous_score", F.when(F.datediff(F.col("score_date"), prev_day) == 1, prev_score)
    )
    delta = F.col("quality_score") - F.col("previous_score")
    trend = F.when(delta >= 5, "improving").when(delta <= -5, "degrading").otherwise("stable")
    return with_prev.select(
        "score_date", "product_id", "quality_score", "previous_score",
        delta.alias("score_delta"), trend.alias("trend"),
    )


def severity(gap: Column, critical: float | Column, high: float | Column, medium: float | Column) -> Column:
    return (
        F.when(gap > critical, "critical").when(gap > high, "high").when(gap > medium, "medium").otherwise("low")
    )


def quality_sla(scores: DataFrame) -> DataFrame:
    """Products whose unrounded score is below threshold, graded by the gap."""
    below = scores.where(F.col("_raw_score") < F.col("threshold"))
    gap = F.col("threshold") - F.col("_raw_score")
    return below.select(
        "score_date", "product_id", "product_code", F.lit("quality").alias("violation_type"),
        F.col("threshold").alias("expected_score"), F.col("quality_score").alias("actual_score"),
        gap.alias("score_gap"), severity(gap, 20, 10, 5).alias("severity"),
    )


def newest_update(df: DataFrame) -> Column | None:
    """Aggregate: the maximum of the first freshness column present whose maximum is not NULL."""
    present = [c for c in FRESHNESS_COLUMNS if c in df.columns]
    if not present:
        return None
    return F.coalesce(*[F.max(c) for c in present])


def freshness_sla(tables: dict[str, DataFrame | None], products: list, as_of) -> DataFrame:
    """Age of each SLA product's newest row against its allowed hours.

    One single-row aggregate per product table (the tables are scanned once
    each), unioned. A table without a usable timestamp is ``unknown``.
    """
    spark = next(df for df in tables.values() if df is not None).sparkSession
    moment = ts_lit(as_of)
    parts = []
    for pid, code, table, sla, _threshold in products:
        if sla is None:
            continue
        df = tables.get(table)
        newest = newest_update(df) if df is not None else None
        if newest is None:
            part = spark.range(1).select(F.lit(None).cast("timestamp_ntz").alias("last_update"))
        else:
            part = df.agg(newest.cast("timestamp_ntz").alias("last_update"))
        parts.append(part.select(
            F.lit(pid).cast("int").alias("product_id"), F.lit(code).alias("product_code"),
            F.lit(sla).cast("int").alias("sla_hours"), "last_update",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    delay = F.timestamp_diff("MICROSECOND", F.col("last_update"), moment) / 3.6e9
    out = out.withColumn("delay_hours", delay)
    sla_h = F.col("sla_hours")
    status = F.when(F.col("last_update").isNull(), "unknown").when(F.col("delay_hours") > sla_h, "violated").otherwise("ok")
    sev = severity(F.col("delay_hours"), sla_h * 4, sla_h * 2, sla_h * 1.5)
    return out.withColumn("status", status).select(
        "product_id", "product_code", "last_update", "delay_hours", "status",
        F.when(F.col("status") == "violated", sev).alias("severity"), "sla_hours",
    )


def sla_outages(tables: dict[str, DataFrame | None], products: list, as_of) -> DataFrame:
    """Every period in which a product's table got no new row for longer than its SLA, the last one open at ``as_of``.

    Allowed hours are whole hours, so an outage never lies within one hour of the clock: each table is reduced to the first
    and last time of every hour before times are put in order, and what is ordered grows with the hours on record, not the rows.
    Products without an SLA, a table or a time have no outages.
    """
    spark = next(df for df in tables.values() if df is not None).sparkSession
    moment, parts = ts_lit(as_of), []
    for pid, code, table, sla, _threshold in products:
        df = tables.get(table)
        column = next((c for c in FRESHNESS_COLUMNS if df is not None and c in df.columns), None)
        if sla is None or column is None:
            continue
        times = df.select(F.col(column).cast("timestamp_ntz").alias("time")).where(F.col("time") <= moment)
        hours = times.groupBy(F.date_trunc("hour", "time").alias("hour")).agg(F.min("time").alias("first"), F.max("time").alias("last"))
        parts.append(hours.select(F.lit(pid).cast("int").alias("product_id"), F.lit(code).alias("product_code"), F.lit(sla).alias("sla"), "first", "last"))
    if not parts:
        return spark.createDataFrame([], OUTAGE_SCHEMA)
    following = F.lead("first").over(Window.partitionBy("product_id").orderBy("first"))
    gaps = reduce(DataFrame.unionByName, parts).withColumn("next_update", following)
    delay = F.timestamp_diff("MICROSECOND", F.col("last"), F.coalesce("next_update", moment)) / 3.6e9
    late = gaps.withColumn("delay_hours", delay).where(F.col("delay_hours") > F.col("sla"))
    grade = severity(F.col("delay_hours"), F.col("sla") * 4, F.col("sla") * 2, F.col("sla") * 1.5)
    return late.select("product_id", "product_code", F.col("last").alias("last_update"), "next_update", "delay_hours", grade.alias("severity"))


def violations(quality: DataFrame, freshness: DataFrame, as_of) -> DataFrame:
    """Quality and freshness SLA violations in one shape."""
    q = quality.select(
        "product_id", "product_code", "violation_type", "severity",
        F.col("score_date").cast("timestamp_ntz").alias("violation_at"),
        "expected_score", "actual_score", "score_gap",
        F.lit(None).cast("double").alias("delay_hours"),
    )
    f = freshness.where(F.col("status") == "violated").select(
        "product_id", "product_code", F.lit("freshness").alias("violation_type"), "severity",
        ts_lit(as_of).alias("violation_at"),
        F.lit(None).cast("double").alias("expected_score"), F.lit(None).cast("double").alias("actual_score"),
        F.lit(None).cast("double").alias("score_gap"), "delay_hours",
    )
    return q.unionByName(f)


def resolve_violations(found: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Attach the latest matching resolution (time and note) to each violation."""
    order = Window.partitionBy("product_id", "violation_type").orderBy(F.col("resolved_at").desc_nulls_last())
    latest = resolutions.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1).drop("_r")
    return found.join(latest, ["product_id", "violation_type"], "left")


def severity_rank(col: Column) -> Column:
    expr = F.lit(None).cast("int")
    for name, rank in sorted(SEVERITY_RANK.items(), key=lambda kv: -kv[1]):
        expr = F.when(col == name, rank).otherwise(expr)
    return expr


def open_violations(resolved: DataFrame) -> DataFrame:
    """Unresolved violations ranked by severity, then newest (freshness before quality), then product."""
    still_open = resolved.where(F.col("resolved_at").isNull())
    order = Window.orderBy(
        severity_rank(F.col("severity")), F.col("violation_at").desc(),
        F.when(F.col("violation_type") == "freshness", 0).otherwise(1), "product_id",
    )
    return still_open.withColumn("rank", F.row_number().over(order).cast("int"))


def weekly_quality(scores: DataFrame, trends: DataFrame) -> DataFrame:
    """Per product: mean and lowest score, latest trend by date, days below threshold."""
    with_trend = scores.join(trends.select("score_date", "product_id", "trend"), ["score_date", "product_id"], "left")
    return with_trend.groupBy("product_id", "product_code", "threshold").agg(
        F.avg("quality_score").alias("avg_score"),
        F.min("quality_score").alias("min_score"),
        F.max_by("trend", "score_date").alias("latest_trend"),
        F.count_if(F.col("is_below_threshold")).alias("days_below"),
    ).select("product_id", "product_code", "avg_score", "min_score", "latest_trend", "days_below", "threshold")


def weekly_sla(found: DataFrame) -> DataFrame:
    """Per product and type: count, worst severity by rank, number resolved."""
    return found.groupBy("product_id", "violation_type").agg(
        F.count(F.lit(1)).alias("violations"),
        F.min_by("severity", severity_rank(F.col("severity"))).alias("worst_severity"),
        F.count_if(F.col("resolved_at").isNotNull()).alias("resolved"),
    )


def daily_health(drifts: int | Column, low: int | Column, stale: int | Column) -> Column:
    d, lo, st = (F.lit(x) if isinstance(x, int) else x for x in (drifts, low, stale))
    return (
        F.when((d > 3) | (lo > 2), "CRITICAL")
        .when((d > 0) | (lo > 0) | (st > 0), "WARN")
        .otherwise("HEALTHY")
    )


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def date_of(value) -> dt.date:
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    return as_datetime(value).date()
