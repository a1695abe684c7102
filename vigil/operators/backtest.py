"""Replaying anomaly rules under several thresholds, to choose one with fewer false alarms.

A run that passes joins the history that later runs are judged on, so every threshold leads to a history
of its own. Rules are spread over tasks and their runs streamed in order: a task holds the newest
passed runs of one rule, however long its record is.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators import anomaly, lifecycle

THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0)
COUNTS = "runs BIGINT, alarms BIGINT, true_positives BIGINT, false_positives BIGINT, missed_anomalies BIGINT"


class Replay:
    """One rule under one threshold; :meth:`judge` takes its runs in order of time."""

    def __init__(self, threshold: float):
        self.threshold = threshold
        self.passed: deque[tuple[np.datetime64, float]] = deque(maxlen=anomaly.HISTORY_LIMIT)
        self.waiting: list[tuple[np.datetime64, float]] = []  # passed runs of the current moment, which don't judge each other
        self.runs = self.alarms = self.right = self.false = self.missed = 0

    def judge(self, time: np.datetime64, value: float, label: bool | None) -> None:
        if self.waiting and self.waiting[-1][0] < time:
            self.passed.extend(self.waiting)
            self.waiting.clear()
        while self.passed and self.passed[0][0] < time - np.timedelta64(anomaly.WINDOW_DAYS, "D"):
            self.passed.popleft()
        known = np.array([v for _, v in self.passed])
        usual = len(known) < anomaly.MIN_HISTORY or known.min() == known.max()
        alarm = not usual and abs(value - known.mean()) / known.std(ddof=1) > self.threshold
        if not alarm:
            self.waiting.append((time, value))
        self.runs += 1
        self.alarms += alarm
        self.right += alarm and label is True
        self.false += alarm and label is False
        self.missed += not alarm and label is True

    def counts(self) -> tuple:
        return self.threshold, self.runs, self.alarms, self.right, self.false, self.missed


def threshold_backtest(results: DataFrame, feedback: DataFrame, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """Alarms of every anomaly rule under each threshold, compared with the human reviews of its runs.

    Runs that ended in an error are left out; otherwise the stored verdicts don't matter. ``fp_rate`` is the share of false
    alarms among the reviewed ones, NULL if none was reviewed.
    """
    labels = lifecycle.latest_reviews(feedback).select("execution_id", F.col("was_true_anomaly").alias("label"))
    runs = results.where((F.col("check_type") == "anomaly") & F.col("result_status").isin("Passed", "Failed"))
    runs = runs.select("execution_id", "rule_id", "run_date", "result_value").join(labels, "execution_id", "left")
    levels = [float(t) for t in thresholds]

    def replayed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rule, replays = None, []
        columns = ["rule_id", "threshold", *(c.split()[0] for c in COUNTS.split(", "))]
        ended = lambda: pd.DataFrame([(rule, *r.counts()) for r in replays], columns=columns)
        for batch in batches:
            times = batch["run_date"].to_numpy(dtype="datetime64[us]")
            for rule_id, time, value, label in zip(batch["rule_id"], times, batch["result_value"], batch["label"], strict=True):
                if rule_id != rule:
                    if replays:
                        yield ended()
                    rule, replays = rule_id, [Replay(t) for t in levels]
                for replay in replays:
                    replay.judge(time, value, None if label is None else bool(label))
        if replays:
            yield ended()

    ordered = runs.repartition("rule_id").sortWithinPartitions("rule_id", "run_date", "execution_id")
    found = ordered.mapInPandas(replayed, f"rule_id BIGINT, threshold DOUBLE, {COUNTS}")
    reviewed = F.col("true_positives") + F.col("false_positives")
    return found.withColumn("fp_rate", F.try_divide(F.col("false_positives").cast("double"), reviewed))
