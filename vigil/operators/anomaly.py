"""Z-score anomaly detection against each rule's recent passed history.

For a current value of rule r at time t, judged at clock ``as_of``, the history is
r's ``Passed`` values with run time in [as_of - 30 days, t), the newest 100 of them
(ties: larger execution id first), NULLs then dropped. Optional reset events
(rule_id, reset_at) discard history before a rule's latest reset that is not after
the clock, so learning restarts after a drift.

Current rows carry their own clock in an ``as_of`` column, so one plan scores
one day or many days at once. Scoring is an equi-join on rule id between current
rows and the bounded history, then a per-row top-N window (planned as a
WindowGroupLimit) and an aggregate; it scores four rules or a million series
with the same shape.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions import as_datetime, on_day, ts_lit

WINDOW_DAYS = 30
HISTORY_LIMIT = 100
MIN_HISTORY = 7
DEFAULT_THRESHOLD = 3.0


def anomaly_rules(rules: DataFrame) -> DataFrame:
    """Active anomaly rules with their effective z threshold (3 only when NULL)."""
    return rules.where(
        (F.col("check_type") == "anomaly") & F.coalesce(F.col("active_flag"), F.lit(False))
    ).select(
        F.col("id").alias("rule_id"),
        F.coalesce(F.col("anomaly_threshold"), F.lit(DEFAULT_THRESHOLD)).alias("threshold"),
    )


def clocks_frame(spark, moments) -> DataFrame:
    """A small table of evaluation clocks, one row per moment."""
    return spark.createDataFrame([(as_datetime(m),) for m in moments], "as_of TIMESTAMP_NTZ")


def current_rows(results: DataFrame, rules: DataFrame, as_of) -> DataFrame:
    """Stored non-error results of active anomaly rules on the calendar date of ``as_of``."""
    return (
        results.where(on_day("run_date", as_of) & (F.col("result_status") != "Error"))
        .join(anomaly_rules(rules), "rule_id", "left_semi")
        .select("execution_id", "rule_id", "run_date", "result_value", ts_lit(as_of).alias("as_of"))
    )


def current_rows_at(results: DataFrame, rules: DataFrame, clocks: DataFrame) -> DataFrame:
    """Like :func:`current_rows` for every clock in ``clocks`` (column ``as_of``)."""
    days = clocks.select("as_of", F.to_date("as_of").alias("_day"))
    rows = results.where(F.col("result_status") != "Error").join(
        anomaly_rules(rules), "rule_id", "left_semi"
    )
    return rows.join(F.broadcast(days), F.to_date(rows["run_date"]) == days["_day"]).select(
        "execution_id", "rule_id", "run_date", "result_value", "as_of"
    )


def _with_clock(current: DataFrame, as_of) -> DataFrame:
    if "as_of" in current.columns:
        return current
    return current.withColumn("as_of", ts_lit(as_of if as_of is not None else as_datetime(None)))


def history_values(
    current: DataFrame,
    results: DataFrame,
    resets: DataFrame | None = None,
    window_days: int = WINDOW_DAYS,
    limit: int = HISTORY_LIMIT,
    scan_from=None,
) -> DataFrame:
    """(as_of, execution_id, value) history of each current row, per the rules above.

    ``scan_from`` optionally bounds the history scan for partition and row-group pruning.
    """
    passed = results.where(F.col("result_status") == "Passed")
    if scan_from is not None:
        passed = passed.where(F.col("run_date") >= ts_lit(scan_from))
    passed = passed.select(
        F.col("rule_id").alias("h_rule"),
        F.col("execution_id").alias("h_id"),
        F.col("run_date").alias("h_time"),
        F.col("result_value").alias("h_value"),
    )
    cur = current.select("execution_id", "rule_id", F.col("run_date").alias("c_time"), "as_of")
    if resets is not None:
        effective = resets.join(cur.select("rule_id", "as_of").distinct(), "rule_id").where(
            F.col("reset_at") <= F.col("as_of")
        )
        latest = effective.groupBy("rule_id", "as_of").agg(F.max("reset_at").alias("reset_at"))
        cur = cur.join(latest, ["rule_id", "as_of"], "left")
    start = cur["as_of"] - F.expr(f"INTERVAL {window_days} DAYS")
    cond = (
        (cur["rule_id"] == passed["h_rule"])
        & (passed["h_time"] < cur["c_time"])
        & (passed["h_time"] >= start)
    )
    if resets is not None:
        cond = cond & (cur["reset_at"].isNull() | (passed["h_time"] >= cur["reset_at"]))
    joined = cur.join(passed, cond, "inner")
    order = Window.partitionBy("as_of", "execution_id").orderBy(F.col("h_time").desc(), F.col("h_id").desc())
    newest = joined.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= limit)
    return newest.where(F.col("h_value").isNotNull()).select(
        "as_of", "execution_id", F.col("h_value").alias("value")
    )


def zscore(
    current: DataFrame,
    results: DataFrame,
    rules: DataFrame,
    as_of=None,
    resets: DataFrame | None = None,
    scan_from=None,
) -> DataFrame:
    """Judge each current row (execution_id, rule_id, run_date, result_value[, as_of]).

    Fewer than 7 history values: Passed with NULL statistics. Sample std of 0:
    Passed with z = 0. Otherwise Failed when abs(z) exceeds the rule's threshold.
    """
    current = _with_clock(current, as_of)
    if scan_from is None and as_of is not None:
        scan_from = as_datetime(as_of) - dt.timedelta(days=WINDOW_DAYS)
    hist = history_values(current, results, resets, scan_from=scan_from)
    stats = hist.groupBy("as_of", "execution_id").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
    )
    thresholds = rules.select(
        F.col("id").alias("rule_id"),
        F.coalesce(F.col("anomaly_threshold"), F.lit(DEFAULT_THRESHOLD)).alias("threshold"),
    )
    scored = (
        current.join(stats, ["as_of", "execution_id"], "left")
        .join(thresholds, "rule_id", "left")
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    )
    enough = F.col("n") >= MIN_HISTORY
    flat = enough & (F.col("std") == 0)
    z = F.when(~enough, F.lit(None).cast("double")).when(flat, F.lit(0.0)).otherwise(
        (F.col("result_value") - F.col("mean")) / F.col("std")
    )
    threshold = F.coalesce(F.col("threshold"), F.lit(DEFAULT_THRESHOLD))
    return scored.select(
        "as_of",
        "execution_id",
        "rule_id",
        "run_date",
        "result_value",
        F.col("n").alias("sample_count"),
        F.when(enough, F.col("mean")).alias("baseline_mean"),
        F.when(enough, F.col("std")).alias("baseline_std"),
        z.alias("z_score"),
        F.when(enough & ~flat & (F.abs(z) > threshold), "Failed").otherwise("Passed").alias("anomaly_status"),
    )


def _quartile(values: Column, pos: Column) -> Column:
    return F.get(F.sort_array(values), pos.cast("int"))


def baseline(
    current: DataFrame,
    results: DataFrame,
    as_of=None,
    resets: DataFrame | None = None,
    scan_from=None,
) -> DataFrame:
    """Per (clock, rule): statistics of the latest current row's history plus its value.

    At most 101 values per rule and clock, so collecting them for the quartile
    positions (``n div 4`` and ``3n div 4``, zero-based) is bounded.
    """
    current = _with_clock(current, as_of)
    if scan_from is None and as_of is not None:
        scan_from = as_datetime(as_of) - dt.timedelta(days=WINDOW_DAYS)
    order = Window.partitionBy("as_of", "rule_id").orderBy(
        F.col("run_date").desc(), F.col("execution_id").desc()
    )
    latest = current.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1).drop("_r")
    hist = history_values(latest, results, resets, scan_from=scan_from)
    own = latest.where(F.col("result_value").isNotNull()).select(
        "as_of", "execution_id", F.col("result_value").alias("value")
    )
    values = hist.unionByName(own).join(latest.select("as_of", "execution_id", "rule_id"), ["as_of", "execution_id"])
    agg = values.groupBy("as_of", "rule_id").agg(
        F.count("value").alias("sample_count"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.collect_list("value").alias("_values"),
    )
    n = F.col("sample_count")
    return agg.select(
        "as_of",
        "rule_id",
        F.lit(WINDOW_DAYS).alias("window_days"),
        n.cast("bigint").alias("sample_count"),
        "mean_value",
        F.when(n == 1, F.lit(0.0)).otherwise(F.col("std_value")).alias("std_value"),
        "min_value",
        "max_value",
        _quartile(F.col("_values"), F.floor(n / 4)).alias("p25"),
        _quartile(F.col("_values"), F.floor(n * 3 / 4)).alias("p75"),
    )
