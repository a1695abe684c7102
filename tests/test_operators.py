"""Operator behaviour on small rows built here, including the awkward cases.

All rows below are made up for these tests.
"""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.operators import anomaly, audit, reconcile, retention, routing, store
from vigil.operators.checks import row_check
from vigil.sources import Tables

AS_OF = dt.datetime(2024, 12, 31, 23, 59, 59)
H = [95, 100, 105, 98, 102, 97, 103, 99, 101, 96]

RESULTS = (
    "execution_id STRING, rule_id BIGINT, run_date TIMESTAMP_NTZ, result_value DOUBLE, result_status STRING"
)
RULES = "id BIGINT, check_type STRING, active_flag BOOLEAN, anomaly_threshold DOUBLE"


def _history(spark, values, rule_id=1, threshold=None):
    rows = [
        (f"h{i:03d}", rule_id, AS_OF - dt.timedelta(days=len(values) - i), float(v), "Passed")
        for i, v in enumerate(values)
    ]
    results = spark.createDataFrame(rows, RESULTS)
    rules = spark.createDataFrame([(rule_id, "anomaly", True, threshold)], RULES)
    return results, rules


def _current(spark, value, rule_id=1):
    return spark.createDataFrame([("cur", rule_id, AS_OF, float(value))],
                                 "execution_id STRING, rule_id BIGINT, run_date TIMESTAMP_NTZ, result_value DOUBLE")


def _score(spark, values, current, threshold=None):
    results, rules = _history(spark, values, threshold=threshold)
    return anomaly.zscore(_current(spark, current), results, rules, AS_OF).first()


def _baseline(spark, values, current):
    results, _ = _history(spark, values)
    return anomaly.baseline(_current(spark, current), results, AS_OF).first()


def test_short_history_passes_with_null_statistics(spark):
    row = _score(spark, [100, 110, 105, 95, 108], 500)
    assert row["anomaly_status"] == "Passed"
    assert row["z_score"] is None and row["baseline_mean"] is None
    base = _baseline(spark, [100, 110, 105, 95, 108], 500)
    assert base["sample_count"] == 6
    assert base["mean_value"] == pytest.approx(169.6667, abs=1e-4)
    assert base["std_value"] == pytest.approx(161.9218, abs=1e-4)
    assert (base["p25"], base["p75"]) == (100.0, 110.0)


def test_outlier_fails(spark):
    row = _score(spark, H, 200)
    assert row["anomaly_status"] == "Failed"
    assert row["z_score"] == pytest.approx(31.3342, abs=1e-4)
    base = _baseline(spark, H, 200)
    assert base["sample_count"] == 11
    assert base["mean_value"] == pytest.approx(108.7273, abs=1e-4)
    assert base["std_value"] == pytest.approx(30.4240, abs=1e-4)
    assert (base["p25"], base["p75"]) == (97.0, 103.0)


def test_inlier_passes(spark):
    row = _score(spark, H, 104)
    assert row["anomaly_status"] == "Passed"
    assert row["z_score"] == pytest.approx(1.3732, abs=1e-4)
    base = _baseline(spark, H, 104)
    assert base["mean_value"] == pytest.approx(100.0)
    assert base["std_value"] == pytest.approx(3.3166, abs=1e-4)


def test_flat_history_passes_with_zero_z(spark):
    row = _score(spark, [100] * 10, 100)
    assert row["anomaly_status"] == "Passed" and row["z_score"] == 0.0


def test_threshold_zero_is_kept_and_null_means_three(spark):
    assert _score(spark, H, 104, threshold=0.0)["anomaly_status"] == "Failed"
    assert _score(spark, H, 104, threshold=None)["anomaly_status"] == "Passed"


def test_history_keeps_newest_hundred(spark):
    values = [1000.0] * 20 + [100.0 + (i % 3) for i in range(100)]
    results, rules = _history(spark, values)
    row = anomaly.zscore(_current(spark, 101), results, rules, AS_OF - dt.timedelta(days=0)).first()
    assert row["sample_count"] <= 100


def test_reset_discards_older_history(spark):
    results, rules = _history(spark, H)
    resets = spark.createDataFrame([(1, AS_OF - dt.timedelta(days=3))], "rule_id BIGINT, reset_at TIMESTAMP_NTZ")
    row = anomaly.zscore(_current(spark, 200), results, rules, AS_OF, resets=resets).first()
    assert row["sample_count"] == 3 and row["anomaly_status"] == "Passed"


def test_routing(spark):
    rows = [("a", 1, "Failed", "fail", False), ("b", 2, "Failed", "warn", False), ("c", 3, "Failed", "fail", True),
            ("d", 4, "Error", "fail", True), ("e", 5, "Passed", "fail", False), ("f", 6, "Failed", None, None)]
    df = spark.createDataFrame(rows, "id STRING, rule_id INT, s STRING, a STRING, t BOOLEAN")
    out = {r["id"]: r["ch"] for r in df.select("id", routing.channel(F.col("s"), F.col("a"), F.col("t")).alias("ch")).collect()}
    assert out == {"a": "fail", "b": "warn", "c": None, "d": "warn", "e": None, "f": "fail"}


def test_reconcile_vectors(spark):
    def one(rows, schema="a INT, b STRING"):
        return spark.createDataFrame(rows, schema)

    same = reconcile.reconcile_exact(one([(1, "a"), (2, "b")]), one([(2, "b"), (1, "a")])).first()
    assert same["result_status"] == "Passed"
    diff = reconcile.reconcile_exact(one([(1, "a"), (2, "b")]), one([(1, "a"), (2, "x")])).first()
    assert diff["result_status"] == "Failed" and diff["source_surplus"] == 1 and diff["target_surplus"] == 1
    dup = reconcile.reconcile_exact(one([(1, "a"), (1, "a")]), one([(1, "a")])).first()
    assert dup["source_surplus"] == 1 and dup["target_surplus"] == 0
    nulls = reconcile.reconcile_exact(one([(None, None)]), one([(None, None)])).first()
    assert nulls["result_status"] == "Passed"
    ints = spark.createDataFrame([(1,)], "v INT")
    doubles = spark.createDataFrame([(1.0,)], "v DOUBLE")
    assert reconcile.reconcile_exact(ints, doubles).first()["result_status"] == "Failed"
    neg_zero = spark.createDataFrame([(-0.0,)], "v DOUBLE")
    zero = spark.createDataFrame([(0.0,)], "v DOUBLE")
    assert reconcile.reconcile_exact(neg_zero, zero).first()["result_status"] == "Passed"
    empty = one([])
    assert reconcile.reconcile_exact(empty, empty).first()["result_status"] == "Passed"
    assert reconcile.reconcile_exact(empty, one([(1, "a")])).first()["result_status"] == "Failed"
    counts = reconcile.reconcile_count(one([(1, "a"), (2, "b"), (3, "c")]), one([(9, "x"), (8, "y"), (7, "z")])).first()
    assert counts["result_status"] == "Passed"
    assert reconcile.reconcile_count(one([(1, "a"), (2, "b")]), one([(9, "x")])).first()["result_status"] == "Failed"
    near = spark.createDataFrame([(1000,)], "v INT")
    assert reconcile.reconcile_tolerance(near, spark.createDataFrame([(1005,)], "v INT"), 2).first()["result_status"] == "Passed"
    assert reconcile.reconcile_tolerance(near, spark.createDataFrame([(1050,)], "v INT"), 2).first()["result_status"] == "Failed"
    negative = spark.createDataFrame([(-1000,)], "v INT")
    assert reconcile.reconcile_tolerance(near, negative, 2).first()["result_status"] == "Failed"
    zero_t = spark.createDataFrame([(0,)], "v INT")
    assert reconcile.reconcile_tolerance(zero_t, zero_t, 0).first()["result_status"] == "Passed"
    assert reconcile.reconcile_tolerance(near, zero_t, 0).first()["result_status"] == "Failed"
    sums = reconcile.reconcile_sum(spark.createDataFrame([(1.0,), (None,)], "v DOUBLE"),
                                   spark.createDataFrame([(1.005,)], "v DOUBLE")).first()
    assert sums["result_status"] == "Passed"


def test_purge_keeps_unknown_rows(spark):
    rows = [("a", False, AS_OF - dt.timedelta(days=40)), ("b", None, AS_OF - dt.timedelta(days=40)),
            ("c", False, None), ("d", True, AS_OF - dt.timedelta(days=40)), ("a", False, AS_OF - dt.timedelta(days=40))]
    df = spark.createDataFrame(rows, "token STRING, used BOOLEAN, expires_at TIMESTAMP_NTZ")
    expired = retention.POLICIES["purge_unsubscribe_tokens"].expired(AS_OF)
    kept = retention.kept_rows(df, expired)
    removed = retention.removed_count(df, expired).first()[0]
    assert sorted(r["token"] for r in kept.collect()) == ["b", "c", "d"]
    assert removed == 2 and kept.count() + removed == df.count()


def test_purge_suite_logs_failures_and_continues(spark, tmp_path):
    from vigil.plans.upkeep_jobs import purge_suite

    broken = spark.createDataFrame([(1,)], "x INT")
    fine = spark.createDataFrame([(1, AS_OF - dt.timedelta(days=30))], "id BIGINT, hit_at TIMESTAMP_NTZ")
    tables = Tables(spark, frames={"password_reset_tokens": broken, "rate_limit_log": fine})
    out = {r["operation_type"]: r for r in purge_suite(
        spark, tables, ["purge_reset_tokens", "purge_rate_logs", "no_such_policy"], AS_OF, str(tmp_path)).collect()}
    assert out["purge_reset_tokens"]["result_status"] == "Error" and out["purge_reset_tokens"]["rows_affected"] == 0
    assert out["purge_rate_logs"]["rows_affected"] == 1 and "no_such_policy" not in out


def test_retention_cutoff_is_strict():
    assert retention.retention_cutoff(AS_OF, 12) == dt.date(2023, 12, 1)
    assert retention.retention_cutoff(dt.datetime(2024, 1, 15), 1) == dt.date(2023, 12, 1)


def test_upsert_is_idempotent(spark, tmp_path):
    current = spark.createDataFrame([(1, 10.0), (2, 20.0)], "k INT, v DOUBLE")
    updates = spark.createDataFrame([(2, 21.0), (3, 30.0)], "k INT, v DOUBLE")
    once = store.upsert(current, updates, ["k"])
    twice = store.upsert(once, updates, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [(1, 10.0), (2, 21.0), (3, 30.0)]
    path = str(tmp_path / "versioned")
    store.upsert_versioned(updates, path, ["k"])
    store.upsert_versioned(updates, path, ["k"])
    assert sorted(store.read_versioned(spark, path).collect()) == [(2, 21.0), (3, 30.0)]


def test_run_history_rerun_replaces_its_rows(spark, tmp_path):
    path = str(tmp_path / "hist")
    rows = spark.createDataFrame([(1, AS_OF)], "x INT, t TIMESTAMP_NTZ")
    store.append_run(rows, path, "t", "run1")
    store.append_run(rows, path, "t", "run1")
    store.append_run(rows, path, "t", "run2")
    assert store.read_history(spark, path).count() == 2
    store.set_retention_cutoff(spark, path, dt.date(2025, 1, 1))
    assert store.read_history(spark, path).count() == 0


def test_read_run_finds_keys_with_escaped_characters(spark, tmp_path):
    path = str(tmp_path / "hist")
    assert store.read_history(spark, path) is None
    spark.createDataFrame([], "x INT, t TIMESTAMP_NTZ").write.mode("overwrite").parquet(path)
    assert store.read_history(spark, path) is None
    key = "run 1: a=b/c%d"
    rows = spark.createDataFrame([(1, AS_OF), (2, AS_OF)], "x INT, t TIMESTAMP_NTZ")
    store.append_run(rows, path, "t", key)
    store.append_run(rows.limit(1), path, "t", "other")
    got = store.read_run(spark, path, key, AS_OF.date().replace(day=1))
    assert sorted(r["x"] for r in got.collect()) == [1, 2]
    assert {r["run_key"] for r in got.collect()} == {key}
    assert store.read_run(spark, path, "missing", AS_OF.date().replace(day=1)) is None


def _brute_quartiles(values):
    present = sorted((v for v in values if v is not None), key=lambda v: (math.isnan(v), v))
    if not present:
        return [None, None, None]
    n = len(present)
    return [present[math.floor(p * (n - 1))] for p in (0.25, 0.5, 0.75)]


def test_tables_found_through_file_system_uris(spark, sf):
    local = Tables(spark, sf)
    uri = Tables(spark, "file://" + sf)
    assert uri.exists("send_log") and not uri.exists("no_such_table")
    assert uri.names() == local.names() and "dq_results" in uri.names()
    assert uri.get("mail_senders").count() == local.get("mail_senders").count()


def test_change_audit_classifies_every_kind(spark):
    # Made-up rule snapshots: an insert, a delete, both flag flips, a SQL edit, a change
    # from NULL to a value, an untouched row with NULLs, and a flag going from NULL to true.
    schema = "id BIGINT, sql_statement STRING, action STRING, active_flag BOOLEAN"
    before = spark.createDataFrame([
        (1, "a", "fail", True), (2, "b", "warn", True), (3, "c", "warn", False),
        (4, "d", None, True), (5, "e", None, None), (6, "f", "warn", None), (7, "g", "fail", True),
    ], schema)
    after = spark.createDataFrame([
        (2, "b", "warn", False), (3, "c", "warn", True), (4, "d2", None, True),
        (5, "e", None, None), (6, "f", "warn", True), (7, "g", "warn", True), (8, "h", "fail", True),
    ], schema)
    got = {r["rule_id"]: r["change_type"] for r in audit.rule_change_log(before, after, "tester").collect()}
    assert got == {1: "DELETE", 2: "DEACTIVATE", 3: "ACTIVATE", 4: "UPDATE", 6: "UPDATE", 7: "UPDATE", 8: "INSERT"}
    again = audit.rule_change_log(after, after).count()
    assert again == 0
