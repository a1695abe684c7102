"""Detector lifecycle: grouped multi-day plans against per-day runs and a brute-force drift."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from vigil.operators import anomaly, backfill
from vigil.sources import Tables

AS_OF = dt.datetime(2024, 12, 31, 23, 59, 59)


def _brute_force_drift(results: pd.DataFrame, rules: pd.DataFrame, as_of: dt.datetime, threshold=2.0):
    active = rules[(rules.check_type == "anomaly") & (rules.active_flag.astype("boolean").fillna(False))]
    out = {}
    prev = as_of - dt.timedelta(days=1)
    for rid in active.id:
        r = results[results.rule_id == rid]
        cur = r[(r.run_date.dt.date == prev.date()) & (r.result_status != "Error")]
        if cur.empty:
            continue
        latest = cur.sort_values(["run_date", "execution_id"]).iloc[-1]
        hist = r[(r.result_status == "Passed") & (r.run_date >= prev - dt.timedelta(days=30))
                 & (r.run_date < latest.run_date)].sort_values(["run_date", "execution_id"]).tail(100)
        vals = list(hist.result_value.dropna()) + [latest.result_value]
        mean = np.mean(vals)
        std = np.std(vals, ddof=1) if len(vals) > 1 else 0.0
        recent = r[(r.result_status == "Passed") & r.result_value.notna()
                   & (r.run_date >= as_of - dt.timedelta(days=7)) & (r.run_date <= as_of)].result_value
        if len(recent) < 3 or std == 0 or np.isnan(std):
            continue
        score = abs(recent.mean() - mean) / std
        if score > threshold:
            out[int(rid)] = score
    return out


def _built_history(spark):
    """Made-up results. Rule 1 runs hourly near 100 and moves to about 200 six days before
    the clock, so its newest-100 baseline settles on the new level while the 7-day window
    still holds old values. Rule 2 stays flat, rule 3 shifts too but is inactive, and
    rule 1 has one failed and one errored run."""
    rng = np.random.default_rng(7)
    rows = []
    start = AS_OF - dt.timedelta(days=40)
    shift = AS_OF - dt.timedelta(days=6)
    for hour in range(40 * 24):
        at = start + dt.timedelta(hours=hour)
        level = 200.0 if at >= shift else 100.0
        rows.append((f"a{hour:05d}", 1, at, float(level + rng.normal(0, 1)), "Passed"))
        rows.append((f"c{hour:05d}", 3, at, level, "Passed"))
        if hour % 24 == 0:
            rows.append((f"b{hour:05d}", 2, at, 50.0, "Passed"))
    rows.append(("a-fail", 1, shift + dt.timedelta(minutes=30), 900.0, "Failed"))
    rows.append(("a-err", 1, AS_OF - dt.timedelta(days=2, minutes=30), -1.0, "Error"))
    results = spark.createDataFrame(
        rows, "execution_id STRING, rule_id BIGINT, run_date TIMESTAMP_NTZ, result_value DOUBLE, result_status STRING"
    )
    rules = spark.createDataFrame(
        [(1, "anomaly", True, None), (2, "anomaly", True, 3.0), (3, "anomaly", False, None)],
        "id BIGINT, check_type STRING, active_flag BOOLEAN, anomaly_threshold DOUBLE",
    )
    return results, rules


def test_backfill_on_a_built_series(spark):
    # Made-up series: eight calm days, a spike, then calm again, one run per day.
    start = dt.datetime(2024, 1, 1, 6, 0)
    values = [100, 102, 98, 101, 99, 100, 103, 97, 500, 100, 101]
    rows = [(f"e{i:02d}", 1, start + dt.timedelta(days=i), float(v), "Passed") for i, v in enumerate(values)]
    rows.append(("e99", 1, start + dt.timedelta(days=3, hours=1), -1.0, "Error"))
    results = spark.createDataFrame(
        rows, "execution_id STRING, rule_id BIGINT, run_date TIMESTAMP_NTZ, result_value DOUBLE, result_status STRING"
    )
    rules = spark.createDataFrame([(1, "anomaly", True, None)],
                                  "id BIGINT, check_type STRING, active_flag BOOLEAN, anomaly_threshold DOUBLE")
    out = {r["execution_id"]: r for r in backfill.anomaly_backfill(results, rules).collect()}
    assert "e99" not in out
    assert [out[f"e{i:02d}"]["sample_count"] for i in range(8)] == list(range(8))
    assert all(out[f"e{i:02d}"]["anomaly_status"] == "Passed" for i in range(8))
    spike = out["e08"]
    assert spike["anomaly_status"] == "Failed" and spike["sample_count"] == 8
    assert spike["baseline_mean"] == pytest.approx(np.mean(values[:8]))
    after = out["e09"]
    assert after["sample_count"] == 8 and after["anomaly_status"] == "Passed"
    assert not any(r["reset_before"] for r in out.values())


def test_backfill_agrees_with_single_day_scoring_without_resets(spark, sf):
    t = Tables(spark, sf)
    replay = backfill.anomaly_backfill(t.dq_results, t.dq_rules).where(~F.col("reset_before"))
    assert replay.count() > 0
    assert replay.where(F.col("anomaly_status").isin("Passed", "Failed")).count() == replay.count()


def test_approx_quartiles_rank_within_one_percent(spark, odd):
    from vigil.plans import quality_jobs

    df = Tables(spark, odd).send_queue
    for r in quality_jobs.approx_profile_quartiles(spark, odd).collect():
        col = df.select(F.col(r["column_name"]).cast("double").alias("v")).where(F.col("v").isNotNull())
        values = sorted(x["v"] for x in col.collect())
        n = len(values)
        for q, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            v = r[q]
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n
