"""Data that can't be read in part, and the versions of rules from run to run."""

import datetime as dt
from types import SimpleNamespace

import pytest

from vigil.operators import reports, store
from vigil.plans import upkeep_jobs, user_rules
from vigil.session import ensure_checkpoint_dir

AS_OF = dt.datetime(2024, 12, 31, 23, 59, 59)


def test_unreadable_table(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (2, None)], "n INT, t STRING").write.parquet(f"{tmp_path}/good.parquet")
    (tmp_path / "bad.parquet").mkdir()
    (tmp_path / "bad.parquet" / "part-0.parquet").write_bytes(b"PAR1 deliberately broken for the test PAR1")
    specs = [(k, t, c, "text", True, 2, None, None, True) for k, (t, c) in enumerate([("good", "t"), ("bad", "t"), ("good", "n"), ("bad", "n"), ("none", "n")])]
    kind = "id BIGINT, table_name STRING, column_name STRING, column_type STRING, collect_stats BOOLEAN, top_values_limit INT, max_null_rate DOUBLE, min_distinct_count BIGINT, active_flag BOOLEAN"
    spark.createDataFrame(specs, kind).write.parquet(f"{tmp_path}/column_specs.parquet")
    out = {r.spec_id: (r.row_count, r.result_status) for r in user_rules.column_stats_run(spark, str(tmp_path), AS_OF, f"{tmp_path}/store").collect()}
    assert out == {0: (2, "ok"), 1: (None, "error"), 2: (2, "ok"), 3: (None, "error"), 4: (None, "error")}
    reasons = {r.spec_id: r.error for r in store.read_history(spark, f"{tmp_path}/store/watched_columns").collect()}
    assert reasons[0] is None and reasons[1] and "exist" in reasons[4]


def test_shared_folder_is_required_on_a_cluster():
    cluster = SimpleNamespace(sparkContext=SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077"), conf={})
    with pytest.raises(ValueError):
        ensure_checkpoint_dir(cluster)


RULE = "id BIGINT, sql_statement STRING, action STRING, active_flag BOOLEAN, description STRING"


def test_rule_versions(spark, scratch):
    day = lambda k: dt.date(2024, 5, k)
    states = {
        1: [(1, "a", "fail", True, None), (2, "b", None, True, None), (3, "c", None, None, None)],
        2: [(1, "a2", "fail", True, None), (3, "c", None, None, "told"), (4, "d", "warn", False, None)],
        3: [(1, "a2", "fail", True, None), (3, "c", None, None, "told"), (4, "d", "warn", False, None)],
        4: [(1, "a", "fail", True, None), (2, "b", None, True, None), (4, "d", "warn", True, None)],
    }
    run = lambda k, rows=None: upkeep_jobs.record_rule_versions(spark.createDataFrame(rows or states[k], RULE), day(k), scratch)
    want = {
        (1, 1, day(1), day(2), "a"), (1, 2, day(2), day(4), "a2"), (1, 3, day(4), None, "a"), (2, 1, day(1), day(2), "b"), (2, 2, day(4), None, "b"),
        (3, 1, day(1), day(2), "c"), (3, 2, day(2), day(4), "c"), (4, 1, day(2), day(4), "d"), (4, 2, day(4), None, "d"),
    }
    for k in (1, 1, 2, 3, 4, 4, 3, 1):  # runs that are repeated change nothing
        found = {(r.rule_id, r.version, r.valid_from, r.valid_to, r.rule.sql_statement) for r in run(k).collect()}
    assert found == want
    log = sorted((r.changed_at.day, r.rule_id, r.change_type) for r in store.read_history(spark, f"{scratch}/rule_change_log").collect())
    assert log == [
        (1, 1, "INSERT"), (1, 2, "INSERT"), (1, 3, "INSERT"), (2, 1, "UPDATE"), (2, 2, "DELETE"), (2, 3, "UPDATE"), (2, 4, "INSERT"),
        (4, 1, "UPDATE"), (4, 2, "INSERT"), (4, 3, "DELETE"), (4, 4, "ACTIVATE"),
    ]
    with pytest.raises(ValueError):
        run(2, states[1])
    again = {(r.rule_id, r.version) for r in run(4, states[3]).collect()}  # the last run is repeated with other rules
    assert again == {(1, 1), (1, 2), (2, 1), (3, 1), (3, 2), (4, 1)}


def test_incidents(spark):
    at = lambda k: dt.datetime(2024, 5, 1) + dt.timedelta(hours=k)
    rows = [(1, f"{k:02}", at(k), s) for k, s in enumerate("Failed Error Skipped Passed Passed Failed Passed Error".split())] + [(2, "x", at(0), "Passed")]
    found = reports.rule_incidents(spark.createDataFrame(rows, "rule_id BIGINT, execution_id STRING, run_date TIMESTAMP_NTZ, result_status STRING")).collect()
    assert sorted(map(tuple, found)) == [("00", 1, at(0), at(1), at(3), 2, 1), ("05", 1, at(5), at(5), at(6), 1, 0), ("07", 1, at(7), at(7), None, 1, 1)]
