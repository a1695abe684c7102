"""Replaying anomaly scoring over the whole stored history.

Each day's verdicts feed the next day's baselines, and a detected drift resets
the rule's learning from the following day, so the replay is a recursion over
days. It is independent per rule, so the history is grouped by rule and each
group is replayed in order inside one task (``applyInPandas``). A group holds
one rule's runs, bounded by the number of days it ran, never the whole table.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators import anomaly, lifecycle

OUTPUT_SCHEMA = (
    "execution_id STRING, rule_id BIGINT, sample_count BIGINT, baseline_mean DOUBLE, baseline_std DOUBLE, "
    "z_score DOUBLE, anomaly_status STRING, reset_before BOOLEAN"
)

DAY = np.timedelta64(1, "D")
END_OF_DAY = np.timedelta64(86399, "s")


def _history(times, values, passed, end, start, reset_at, limit):
    mask = passed & (times < end) & (times >= start)
    if reset_at is not None:
        mask &= times >= reset_at
    idx = np.nonzero(mask)[0]
    return idx[-limit:] if len(idx) > limit else idx


def replay_rule(group: pd.DataFrame) -> pd.DataFrame:
    """Replay one rule's runs day by day (rows sorted by run time, then execution id)."""
    g = group.sort_values(["run_date", "execution_id"], kind="mergesort").reset_index(drop=True)
    times = g["run_date"].to_numpy(dtype="datetime64[us]")
    values = g["result_value"].to_numpy(dtype="float64")
    usable = (g["result_status"] != "Error").to_numpy()
    threshold = float(g["threshold"].iloc[0]) if pd.notna(g["threshold"].iloc[0]) else anomaly.DEFAULT_THRESHOLD
    days = times.astype("datetime64[D]")
    passed = np.zeros(len(g), dtype=bool)
    scored = {}
    resets: list[np.datetime64] = []
    window = np.timedelta64(anomaly.WINDOW_DAYS, "D")
    first, last = days.min(), days.max()

    def latest_reset(upto):
        effective = [r for r in resets if r <= upto]
        return max(effective) if effective else None

    def stats(hist_idx):
        vals = values[hist_idx]
        vals = vals[~np.isnan(vals)]
        return vals

    day = first
    while day <= last:
        day_start = day.astype("datetime64[us]")
        end = day_start + END_OF_DAY
        reset_at = latest_reset(day_start)
        for i in np.nonzero((days == day) & usable)[0]:
            hist = _history(times, values, passed, day_start, end - window, reset_at, anomaly.HISTORY_LIMIT)
            vals = stats(hist)
            n = len(vals)
            if n < anomaly.MIN_HISTORY:
                mean = std = z = None
                status = "Passed"
            else:
                mean = float(vals.mean())
                std = float(vals.std(ddof=1))
                if std == 0:
                    z, status = 0.0, "Passed"
                else:
                    z = (values[i] - mean) / std
                    status = "Failed" if abs(z) > threshold else "Passed"
            passed[i] = status == "Passed"
            scored[i] = (n, mean, std, z, status, reset_at is not None)
        # Drift at the end of the day against the baseline computed a day earlier.
        prev = day - DAY
        prev_rows = np.nonzero((days == prev) & usable)[0]
        if len(prev_rows):
            j = prev_rows[-1]
            prev_end = prev.astype("datetime64[us]") + END_OF_DAY
            base_reset = latest_reset(prev_end)
            hist = _history(times, values, passed, times[j], prev_end - window, base_reset, anomaly.HISTORY_LIMIT)
            base = np.append(stats(hist), values[j]) if not np.isnan(values[j]) else stats(hist)
            if len(base):
                old_mean = base.mean()
                old_std = base.std(ddof=1) if len(base) > 1 else 0.0
                recent_mask = passed & ~np.isnan(values) & (times >= end - np.timedelta64(lifecycle.DRIFT_WINDOW_DAYS, "D")) & (times <= end)
                recent = values[recent_mask]
                if len(recent) >= lifecycle.DRIFT_MIN_VALUES and old_std != 0:
                    if abs(recent.mean() - old_mean) / old_std > lifecycle.DEFAULT_DRIFT_THRESHOLD:
                        resets.append((day + DAY).astype("datetime64[us]"))
        day = day + DAY

    rows = []
    for i, (n, mean, std, z, status, reset_before) in sorted(scored.items()):
        rows.append((g.at[i, "execution_id"], int(g.at[i, "rule_id"]), n, mean, std, z, status, reset_before))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in OUTPUT_SCHEMA.split(", ")])


def anomaly_backfill(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Re-score every stored run of every active anomaly rule in date order."""
    thresholds = rules.where(
        (F.col("check_type") == "anomaly") & F.coalesce(F.col("active_flag"), F.lit(False))
    ).select(F.col("id").alias("rule_id"), F.col("anomaly_threshold").alias("threshold"))
    rows = results.join(thresholds, "rule_id").select(
        "execution_id", "rule_id", F.col("run_date").cast("timestamp"), "result_value", "result_status", "threshold"
    )
    return rows.groupBy("rule_id").applyInPandas(replay_rule, OUTPUT_SCHEMA)
