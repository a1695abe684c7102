"""Routing verdicts to notification channels and rolling a run up.

A violation in test mode is only recorded; otherwise it goes to the channel named
by the rule's action (``fail`` when unset). An error always warns, even in test
mode, because a check that cannot run is itself worth a look.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIGEST_LIMIT = 20


def channel(status: Column, action: Column, test_flag: Column) -> Column:
    """'warn' for Error; for Failed NULL in test mode, else the action ('fail' if NULL)."""
    testing = F.coalesce(test_flag, F.lit(False))
    return (
        F.when(status == "Error", F.lit("warn"))
        .when((status == "Failed") & ~testing, F.coalesce(action, F.lit("fail")))
        .otherwise(F.lit(None).cast("string"))
    )


def route(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``channel`` to stored results; ``test_flag`` comes from the rule by id."""
    flags = rules.select(F.col("id").alias("rule_id"), F.col("test_flag").alias("_test"))
    joined = results.join(flags, "rule_id", "left")
    return joined.withColumn("channel", channel(F.col("result_status"), F.col("action"), F.col("_test"))).drop("_test")


def is_blocking(status: Column, action: Column) -> Column:
    """A failure whose action is fail (or unset) blocks the run."""
    return (status == "Failed") & (F.coalesce(action, F.lit("fail")) == "fail")


def run_summary(results: DataFrame) -> DataFrame:
    """State per rule domain and an overall FAIL/PASS.

    A failed ``schema`` domain blocks everything after it, so every other domain
    then reports failed as well.
    """
    per_domain = results.groupBy("rule_domain").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("result_status") == "Passed").alias("passed"),
        F.count_if(F.col("result_status") == "Failed").alias("failed"),
        F.count_if(F.col("result_status") == "Error").alias("errors"),
        F.coalesce(F.bool_or(is_blocking(F.col("result_status"), F.col("action"))), F.lit(False)).alias("_failed"),
    )
    everything = Window.partitionBy()
    schema_failed = F.coalesce(
        F.max(F.when(F.col("rule_domain") == "schema", F.col("_failed"))).over(everything), F.lit(False)
    )
    out = per_domain.withColumn("domain_failed", F.col("_failed") | schema_failed)
    overall = F.when(F.max(F.col("domain_failed").cast("int")).over(everything) == 1, "FAIL").otherwise("PASS")
    return out.withColumn("overall_state", overall).select(
        "rule_domain", "total", "passed", "failed", "errors", "domain_failed", "overall_state"
    )


def alert_digest(routed: DataFrame, limit: int = DIGEST_LIMIT) -> DataFrame:
    """One row per (domain, channel): number of alerts and the first ``limit`` rule ids
    by (rule_id, run_date), duplicates kept. The per-group top-``limit`` is computed
    before the shuffle, so a domain holding most alerts still costs one bounded list."""
    alerts = routed.where(F.col("channel").isNotNull())
    counts = alerts.groupBy("rule_domain", "channel").agg(F.count(F.lit(1)).alias("alerts"))
    order = Window.partitionBy("rule_domain", "channel").orderBy("rule_id", "run_date", "execution_id")
    first = (
        alerts.withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") <= limit)
        .groupBy("rule_domain", "channel")
        .agg(F.sort_array(F.collect_list(F.struct("_n", "rule_id"))).alias("_first"))
    )
    joined = counts.join(
        first, counts["rule_domain"].eqNullSafe(first["rule_domain"]) & (counts["channel"] == first["channel"])
    )
    return joined.select(
        counts["rule_domain"],
        counts["channel"],
        counts["alerts"],
        F.transform(F.col("_first"), lambda s: s["rule_id"]).alias("rule_ids"),
    )
