"""Replays under several thresholds against a plain version, on runs and reviews made up for the test."""

import datetime as dt
import random
import statistics

from vigil.operators import backtest


def plain(runs, labels, threshold):
    counts, passed = {}, []
    for run, rule, time, value in sorted(runs, key=lambda r: (r[1], r[2], r[0])):
        known = sorted((t, e, v) for e, r, t, v in passed if r == rule and time - dt.timedelta(days=30) <= t < time)[-100:]
        known = [v for _, _, v in known]
        alarm = len(known) >= 7 and len(set(known)) > 1 and abs(value - statistics.mean(known)) / statistics.stdev(known) > threshold
        if not alarm:
            passed.append((run, rule, time, value))
        c, label = counts.setdefault(rule, [0, 0, 0, 0, 0]), labels.get(run)
        for k, holds in enumerate([True, alarm, alarm and label is True, alarm and label is False, not alarm and label is True]):
            c[k] += holds
    return {(rule, threshold): (*c, c[3] / (c[2] + c[3]) if c[2] + c[3] else None) for rule, c in counts.items()}


def test_replays(spark):
    chance, start = random.Random(5), dt.datetime(2024, 1, 1)
    runs, reviews, labels = [], [], {}
    for rule, n in ((1, 260), (2, 90), (3, 5), (4, 40)):
        for k in range(n):
            # Times repeat, and rule 1 has more than a hundred runs in thirty days.
            time = start + dt.timedelta(hours=(4 if rule == 1 else 30) * (k - k % 7 % 2))
            value = 5.0 if rule == 4 and k < 30 else chance.gauss(100, 5) * (1.5 if chance.random() < 0.05 else 1)
            runs.append((f"run-{rule}-{k:04}", rule, time, value))
            if chance.random() < 0.5:
                label = chance.choice([True, False, None])
                labels[runs[-1][0]] = label
                reviews += [(runs[-1][0], label, start + dt.timedelta(days=9)), (runs[-1][0], True, start), (runs[-1][0], False, None)]
    rows = [(*r, "anomaly", chance.choice(["Passed", "Failed"])) for r in runs]
    rows += [("error", 1, start, -1.0, "anomaly", "Error"), ("other", 9, start, 1.0, "threshold", "Passed")]
    results = spark.createDataFrame(rows, "execution_id STRING, rule_id BIGINT, run_date TIMESTAMP_NTZ, result_value DOUBLE, check_type STRING, result_status STRING")
    feedback = spark.createDataFrame(reviews, "execution_id STRING, was_true_anomaly BOOLEAN, reviewed_at TIMESTAMP_NTZ")
    out = {tuple(r)[:2]: tuple(r)[2:] for r in backtest.threshold_backtest(results.repartition(5), feedback, [1.5, 2, 3]).collect()}
    assert out == plain(runs, labels, 1.5) | plain(runs, labels, 2) | plain(runs, labels, 3)
    assert any(c[2] for c in out.values()) and any(c[3] for c in out.values())
    assert backtest.threshold_backtest(results.limit(0), feedback).count() == 0
