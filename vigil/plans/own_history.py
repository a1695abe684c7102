"""A monitor that starts without a history: it learns from its own runs, or from the raw tables of past days."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import deque
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import as_date, date_lit, day_end, norm, ts_lit
from vigil.operators import anomaly, products, store
from vigil.plans.daily_run import BOOTSTRAP_KEY, DAILY_COLUMNS, execution_id, measured_days, run_daily, run_id_for
from vigil.session import store_for
from vigil.sources import Tables


def daily_run_series(spark: SparkSession, root: str, first_day="2024-12-22", last_day="2024-12-31", store_path: str | None = None) -> DataFrame:
    """The daily runs of successive days, each judged against the monitor's own earlier verdicts.

    The store starts empty unless ``store_path`` names one to go on with; the data set's own ``dq_results`` isn't read. A blocking
    failure is recorded for its day and doesn't stop the next. A day that is run again replaces its rows.
    What the rules measure doesn't depend on other days and is worked out ahead, for all days together; judging goes day by day.
    """
    base = store_path or f"{store_for(spark, root)}/series-{uuid.uuid4().hex}"
    tables, days = Tables(spark, root), products.days_between(as_date(first_day), as_date(last_day))
    measured = measured_days(tables, [day_end(d) for d in days])
    runs = [run_daily(spark, tables, day_end(d), base, imported=False, measured=m).verdicts.select(date_lit(d).alias("day"), *DAILY_COLUMNS) for d, m in zip(days, measured, strict=True)]
    return reduce(DataFrame.unionByName, runs)


def _counted() -> dict[str, tuple[str, str, Column]]:
    """The anomaly rules whose past values the raw tables still hold: table, time and the rows that count."""
    return {
        "failed_ratio_anomaly": ("send_log", "sent_at", norm("status") == "failed"),
        "daily_volume": ("send_log", "sent_at", F.lit(True)),
        "daily_growth_anomaly": ("suppression_list", "created_at", F.lit(True)),
        "ses_notification_volume": ("ses_notifications", "received_at", norm("notif_type").isin("bounce", "complaint")),
    }


def past_values(tables: Tables, first: dt.date, last: dt.date) -> DataFrame:
    """``rule_name``, ``day`` and ``result_value`` for every rule and day, also days without rows. Each table is read once."""
    spark, rules = tables.spark, _counted()
    days = spark.range(1).select(F.explode(F.sequence(date_lit(first), date_lit(last))).alias("day"))
    parts = []
    for table, time in dict.fromkeys((t, c) for t, c, _ in rules.values()):
        counts = {name: F.count_if(F.coalesce(which, F.lit(False))) for name, (t, _, which) in rules.items() if t == table}
        span = (F.col(time) >= date_lit(first)) & (F.col(time) < date_lit(last + dt.timedelta(days=1)))
        found = tables.get(table).where(span).groupBy(F.to_date(time).alias("day")).agg(*(c.alias(n) for n, c in counts.items()))
        whole = days.join(found, "day", "left").na.fill(0, list(counts))
        parts.append(whole.unpivot("day", list(counts), "rule_name", "result_value"))
    return reduce(DataFrame.unionByName, parts).select("rule_name", "day", F.col("result_value").cast("double").alias("result_value"))


JUDGED = "rule_name STRING, day DATE, result_value DOUBLE, sample_count BIGINT, baseline_mean DOUBLE, baseline_std DOUBLE, z_score DOUBLE, anomaly_status STRING"


def judge_days(values: pd.DataFrame) -> pd.DataFrame:
    """Judge one rule's days in order. Only values that passed, of the 30 days before, count for a later day.

    A day costs the same however long the history is: the window takes one value in and lets old ones go.
    """
    window: deque[tuple[dt.date, float]] = deque()
    rows = []
    for name, day, value in values.sort_values("day").itertuples(index=False):
        while window and window[0][0] < day - dt.timedelta(days=anomaly.WINDOW_DAYS):
            window.popleft()
        known = np.array([v for _, v in window])
        mean = std = z = None
        if len(known) >= anomaly.MIN_HISTORY:
            mean, std = float(known.mean()), float(known.std(ddof=1))
            z = (value - mean) / std if std else 0.0
        status = "Failed" if z is not None and abs(z) > anomaly.DEFAULT_THRESHOLD else "Passed"
        rows.append((name, day, value, len(known), mean, std, z, status))
        if status == "Passed":
            window.append((day, value))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in JUDGED.split(", ")])


def detector_bootstrap(spark: SparkSession, root: str, first_day="2024-09-03", last_day="2024-12-31", store_path: str | None = None) -> DataFrame:
    """The anomaly rules' verdicts for past days, worked out from the raw tables and stored for later daily runs.

    So a newly installed monitor can judge from its first run. Where a daily run has judged a day itself, its verdict counts.
    Verdicts and baselines are stored for rules that the catalogue lists; a rerun replaces them.
    """
    tables, base = Tables(spark, root), store_for(spark, root, store_path)
    first, last = as_date(first_day), as_date(last_day)
    judged = past_values(tables, first, last).groupBy("rule_name").applyInPandas(judge_days, JUDGED).cache()
    if tables.exists("dq_rules"):
        rules = tables.dq_rules.where(F.col("rule_name").isin(*_counted())).groupBy("rule_name").agg(F.min_by(F.struct("id", "rule_domain", "rule_subdomain", "dataset_name", "table_name", "check_type", "action"), "id").alias("rule"))
        ids = {r["id"] for r in rules.select("rule.id").collect()}
        days = products.days_between(first, last)
        names = spark.createDataFrame([(i, d, execution_id(run_id_for(day_end(d)), i)) for i in sorted(ids) for d in days], "rule_id BIGINT, day DATE, execution_id STRING")
        known = judged.join(rules, "rule_name").select("*", "rule.*", F.col("rule.id").alias("rule_id")).drop("rule", "id").join(names, ["rule_id", "day"])
        rows = known.withColumns({
            "suite": F.lit(BOOTSTRAP_KEY), "run_id": F.lit(BOOTSTRAP_KEY), "retry": F.lit(0), "result_status": F.col("anomaly_status"),
            "run_date": F.col("day").cast("timestamp_ntz") + F.expr("INTERVAL '23:59:59' HOUR TO SECOND"),
        }).drop("anomaly_status", "day", "rule_name").cache()
        store.append_run(rows, f"{base}/dq_results", "run_date", BOOTSTRAP_KEY)
        moment = day_end(last)
        current = rows.where(F.col("run_date") == ts_lit(moment)).select("execution_id", "rule_id", "run_date", "result_value")
        baselines = anomaly.baseline(current, rows, moment).drop("as_of", "window_days").withColumn("last_updated", ts_lit(moment))
        store.upsert_versioned(baselines, f"{base}/anomaly_baselines", ["rule_id"])
        rows.unpersist()
    return judged
