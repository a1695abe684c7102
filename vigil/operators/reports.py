"""Reports over the stored verdict history.

Every report is a filter pushed to the history scan followed by one aggregate or
one bounded top-N; none of them materialises the history on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions import as_date, as_datetime, date_lit, on_day, ts_lit

STATUS_ORDER = ["Error", "Failed", "Passed", "Skipped"]


def select_definitions(rules: DataFrame, domain=None, subdomain=None, slot=None) -> DataFrame:
    """Active rules in scope; a rule with no execution time matches every slot."""
    cond = F.coalesce(F.col("active_flag"), F.lit(False))
    if domain is not None:
        cond = cond & (F.col("rule_domain") == domain)
    if subdomain is not None:
        cond = cond & (F.col("rule_subdomain") == subdomain)
    if slot is not None:
        cond = cond & (F.col("execute_time").isNull() | (F.col("execute_time") == slot))
    return rules.where(cond)


def since(results: DataFrame, moment: dt.datetime, strict: bool = False) -> DataFrame:
    bound = ts_lit(moment)
    return results.where(F.col("run_date") > bound if strict else F.col("run_date") >= bound)


def export_counts(rows: DataFrame) -> DataFrame:
    """Total, passed and not-passed counts of a slice of history."""
    return rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("result_status") == "Passed").alias("passed"),
        F.count_if(F.coalesce(F.col("result_status") != "Passed", F.lit(True))).alias("failed"),
    )


def _status_rank(col: Column) -> Column:
    expr = F.lit(len(STATUS_ORDER))
    for i, name in reversed(list(enumerate(STATUS_ORDER))):
        expr = F.when(col == name, i).otherwise(expr)
    return expr


def result_details(results: DataFrame, day, domain=None, status=None, n: int = 200) -> DataFrame:
    """A day's verdicts filtered first, the newest ``n`` kept, ranked worst status first."""
    rows = results.where(on_day("run_date", day))
    if domain is not None:
        rows = rows.where(F.col("rule_domain") == domain)
    if status is not None:
        rows = rows.where(F.col("result_status") == status)
    newest = rows.orderBy(F.col("run_date").desc(), F.col("execution_id").desc()).limit(n)
    order = Window.orderBy(_status_rank(F.col("result_status")), F.col("run_date").desc(), "execution_id")
    return newest.withColumn("rank", F.row_number().over(order).cast("int")).select(
        "rank", "execution_id", "rule_id", "rule_domain", "result_status", "result_value", "run_date"
    )


def daily_pass_fail(results: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Passed, failed and error counts for every date of the span, empty days as zeros."""
    last = as_date(as_of)
    first = last - dt.timedelta(days=days - 1)
    spark = results.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(date_lit(first), date_lit(last))).alias("day")
    )
    start = dt.datetime.combine(first, dt.time())
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    counts = (
        results.where((F.col("run_date") >= ts_lit(start)) & (F.col("run_date") < ts_lit(end)))
        .groupBy(F.to_date("run_date").alias("day"))
        .agg(
            F.count_if(F.col("result_status") == "Passed").alias("passed"),
            F.count_if(F.col("result_status") == "Failed").alias("failed"),
            F.count_if(F.col("result_status") == "Error").alias("errors"),
        )
    )
    return calendar.join(counts, "day", "left").select(
        "day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("passed", "failed", "errors")],
    )


def most_failing_rules(results: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Rules that failed in the span: runs, failures, failure percentage (1 place)."""
    rows = since(results, as_datetime(as_of) - dt.timedelta(days=days))
    newest = F.struct("run_date", "execution_id")
    per_rule = rows.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("result_status") == "Failed").alias("failures"),
        F.max_by("rule_domain", newest).alias("rule_domain"),
        F.max_by("rule_subdomain", newest).alias("rule_subdomain"),
    )
    return per_rule.where(F.col("failures") > 0).select(
        "rule_id", "rule_domain", "rule_subdomain", "runs", "failures",
        F.round(F.col("failures") * 100.0 / F.col("runs"), 1).alias("fail_pct"),
    )


def _blocking(status: Column, action: Column) -> Column:
    return (status == "Failed") & (F.coalesce(action, F.lit("fail")) == "fail")


def status_overview(results: DataFrame, as_of) -> DataFrame:
    """Headline of the last 24 hours (strictly): totals, pass percentage, PASS/WARN/FAIL."""
    rows = since(results, as_datetime(as_of) - dt.timedelta(hours=24), strict=True)
    status, action = F.col("result_status"), F.col("action")
    agg = rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(status == "Passed").alias("passed"),
        F.count_if(status == "Failed").alias("failed"),
        F.count_if((status == "Failed") & (action == "warn")).alias("warned"),
        F.count_if(status == "Error").alias("errors"),
        F.count_if(_blocking(status, action)).alias("_blocking"),
    )
    pass_pct = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(F.round(F.col("passed") * 100.0 / F.col("total"), 1))
    overall = F.when(F.col("_blocking") > 0, "FAIL").when(F.col("warned") > 0, "WARN").otherwise("PASS")
    return agg.select("total", "passed", "failed", "warned", "errors", pass_pct.alias("pass_pct"), overall.alias("overall"))


def domain_health(results: DataFrame, as_of) -> DataFrame:
    """Per domain, last 24 hours: anything not passed is split by action into failed and warned."""
    rows = since(results, as_datetime(as_of) - dt.timedelta(hours=24), strict=True)
    status = F.col("result_status")
    not_passed = F.coalesce(status != "Passed", F.lit(True))
    warn = F.coalesce(F.col("action") == "warn", F.lit(False))
    return rows.groupBy("rule_domain").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(status == "Passed").alias("passed"),
        F.count_if(not_passed & ~warn).alias("failed"),
        F.count_if(not_passed & warn).alias("warned"),
        F.count_if(status == "Error").alias("errors"),
    ).withColumn("pass_pct", F.round(F.col("passed") * 100.0 / F.col("rows"), 1))


def anomaly_history(results: DataFrame, n: int = 50) -> DataFrame:
    """Newest scored anomaly results, banded: abs z > 3 fail, > 2 warn, else pass."""
    scored = results.where((F.col("check_type") == "anomaly") & F.col("z_score").isNotNull())
    newest = scored.orderBy(F.col("run_date").desc(), F.col("execution_id").desc()).limit(n)
    z = F.abs(F.col("z_score"))
    band = F.when(z > 3, "fail").when(z > 2, "warn").otherwise("pass")
    return newest.select("execution_id", "rule_id", "run_date", "result_value", "z_score", band.alias("band"))


def newest_per(df: DataFrame, key: str, order: list[Column], n: int) -> DataFrame:
    """The ``n`` newest rows per ``key`` (a per-key top-N, computed before the shuffle)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= n).drop("_n")


# ----------------------------------------------------------------- stored-history look-ups


def recent_failed_samples(samples: DataFrame, rule_name: str, n: int = 5) -> DataFrame:
    """The ``n`` newest stored samples of a rule."""
    rows = samples.where(F.col("rule_name") == rule_name)
    return rows.orderBy(F.col("sampled_at").desc()).limit(n)


def column_trend(profiles: DataFrame, table: str, column: str, as_of, days: int = 30) -> DataFrame:
    """A profiled column's statistics over the last ``days``, oldest first."""
    start = as_datetime(as_of) - dt.timedelta(days=days)
    return profiles.where(
        (F.col("table_name") == table) & (F.col("column_name") == column) & (F.col("collected_at") >= ts_lit(start))
    ).orderBy("collected_at")


def distribution_history(verdicts: DataFrame, check_name: str, as_of, days: int = 7) -> DataFrame:
    """Past verdicts of a distribution check, newest first."""
    start = as_datetime(as_of) - dt.timedelta(days=days)
    return verdicts.where((F.col("check_name") == check_name) & (F.col("run_date") >= ts_lit(start))).orderBy(
        F.col("run_date").desc()
    )


def rule_change_history(changes: DataFrame, n: int = 20, preview: int = 100) -> DataFrame:
    """Newest rule changes with the first ``preview`` characters of the old and new SQL."""
    return changes.orderBy(F.col("changed_at").desc(), F.col("rule_id")).limit(n).select(
        "*", F.left(F.col("old_sql"), F.lit(preview)).alias("old_sql_preview"),
        F.left(F.col("new_sql"), F.lit(preview)).alias("new_sql_preview"),
    )


def purge_history(log: DataFrame, day) -> DataFrame:
    """What the purges of a day removed."""
    return log.where(on_day("executed_at", day))


def rule_incidents(results: DataFrame) -> DataFrame:
    """Unbroken series of failed or broken runs of a rule, with their opening and recovery.

    Runs are taken in order of time, ties by execution id; skipped ones don't count. An
    incident is open (``resolved_at`` NULL) until a passed run follows it.
    """
    runs = results.where(F.col("result_status") != "Skipped")
    good = F.col("result_status") == "Passed"
    order = Window.partitionBy("rule_id").orderBy("run_date", "execution_id")
    series = F.count_if(good).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # A passed run opens each series but the first, so the next series says when this one's incident ended.
    bad = lambda value: F.when(~good, value)
    grouped = runs.withColumn("series", series).groupBy("rule_id", "series").agg(
        F.min(bad(F.struct("run_date", "execution_id"))).alias("first"), F.max(bad(F.col("run_date"))).alias("last_bad_at"),
        F.min(F.when(good, F.col("run_date"))).alias("good_at"), F.count_if(~good).alias("bad_runs"), F.count_if(F.col("result_status") == "Error").alias("error_runs"),
    )
    resolved = grouped.withColumn("resolved_at", F.lead("good_at").over(Window.partitionBy("rule_id").orderBy("series"))).where("bad_runs > 0")
    return resolved.withColumns({"first_execution_id": F.col("first.execution_id"), "opened_at": F.col("first.run_date")}).select("first_execution_id", "rule_id", "opened_at", "last_bad_at", "resolved_at", "bad_runs", "error_runs")
