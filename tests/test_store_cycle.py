"""Jobs that share one store, run one after the other, and the users' own rules."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vigil.functions import day_end
from vigil.operators import store
from vigil.plans import daily_run, upkeep_jobs, user_rules
from vigil.plans import history_queries as hq
from vigil.sources import Tables
from vigil.sources.tables import SCHEMAS
from vigil.streaming import jobs

AS_OF = dt.datetime(2024, 12, 31, 23, 59, 59)


@pytest.fixture
def partial(odd, tmp_path):
    """A copy of the data set, by links, from which a test leaves tables out or replaces them."""

    def made(without=(), **tables):
        root = tmp_path / "data"
        root.mkdir()
        for name in os.listdir(odd):
            if name.removesuffix(".parquet") not in {*without, *tables}:
                (root / name).symlink_to(f"{odd}/{name}")
        for name, df in tables.items():
            df.write.parquet(f"{root}/{name}.parquet")
        return str(root)

    return made


def test_days_follow_each_other_in_one_store(spark, sf, scratch):
    hq.lifecycle_daily(spark, sf, AS_OF - dt.timedelta(days=1), scratch)
    first = {r.rule_id: r.sample_count for r in daily_run.run_daily(spark, Tables(spark, sf), AS_OF, scratch).verdicts.collect()}
    hq.drift_reset(spark, sf, AS_OF, store_path=scratch)
    rule = next(i for i, n in first.items() if n and n > 10)
    event = spark.createDataFrame([(rule, AS_OF - dt.timedelta(days=4), True)], "rule_id BIGINT, drift_detected_at TIMESTAMP_NTZ, reset_performed BOOLEAN")
    store.append_run(event, f"{scratch}/drift_log", "drift_detected_at", "made up for the test")
    again = {r.rule_id: r.sample_count for r in daily_run.run_daily(spark, Tables(spark, sf), AS_OF, scratch).verdicts.collect()}
    assert again.pop(rule) <= 5 and first.pop(rule) > 10
    assert again == first
    baselines = store.read_versioned(spark, f"{scratch}/anomaly_baselines")
    assert "reset" not in baselines.columns and baselines.where(F.col("rule_id") == rule).first().sample_count <= 6


def test_missing_table_is_an_error(spark, partial, scratch):
    run = daily_run.run_daily(spark, Tables(spark, partial(without=["verify_jobs"])), AS_OF, scratch)
    rows = run.verdicts.collect()
    broken = {r.rule_name: (r.result_value, r.channel) for r in rows if r.result_status == "Error"}
    assert len(rows) == 29 and broken == {n: (-1.0, "warn") for n in ("stuck_jobs", "processed_exceeds_total", "low_valid_rate")}


def test_gate_raises_after_verdicts_are_stored(spark, sf, scratch):
    run = daily_run.run_daily(spark, Tables(spark, sf), AS_OF, scratch)
    assert run.failed and store.read_history(spark, f"{scratch}/dq_results").count() == 29
    with pytest.raises(daily_run.RunFailed):
        daily_run.gate(run)


def test_purges_log_each_operation_once(spark, odd, scratch):
    upkeep_jobs.purge_unsubscribe_tokens(spark, odd, AS_OF, scratch)
    upkeep_jobs.purge_notifications(spark, odd, AS_OF, scratch)
    upkeep_jobs.purge_run(spark, odd, AS_OF, store_path=scratch)
    logged = store.read_history(spark, f"{scratch}/purge_log").collect()
    assert sorted(r.operation_type for r in logged) == ["purge_notifications", "purge_unsubscribe_tokens"]


def test_violations_are_stored_once_and_resolved(spark, sf, scratch):
    hq.quality_sla(spark, sf, "2024-12-30", scratch)
    hq.freshness_sla(spark, sf, AS_OF, scratch)
    hq.lifecycle_daily(spark, sf, AS_OF, scratch)
    stored = store.read_history(spark, f"{scratch}/sla_violations").collect()
    keys = [(r.product_id, r.violation_type) for r in stored]
    assert keys and len(keys) == len(set(keys))
    hq.resolve_violations(spark, sf, AS_OF, [(*keys[0], "2025-01-01 08:00:00", "made up for the test")], scratch)
    after = {(r.product_id, r.violation_type): r.resolution_note for r in store.read_history(spark, f"{scratch}/sla_violations").collect()}
    assert len(after) == len(keys) and [k for k, note in after.items() if note] == [keys[0]]


def test_resolutions_stay(spark, sf, scratch):
    hq.quality_sla(spark, sf, "2024-12-30", scratch)
    found = hq.resolve_violations(spark, sf, AS_OF, store_path=scratch).collect()
    keys = [(r.product_id, r.violation_type) for r in found][:2]
    assert len(keys) == 2
    for k, key in enumerate([*keys, keys[0]]):  # the first is resolved twice
        hq.resolve_violations(spark, sf, AS_OF, [(*key, f"2025-01-0{k + 1} 08:00:00", f"note {k}")], scratch)
    hq.lifecycle_daily(spark, sf, AS_OF, scratch)
    stored = {(r.product_id, r.violation_type): r.resolution_note for r in store.read_history(spark, f"{scratch}/sla_violations").collect() if r.resolved_at}
    assert stored == {keys[0]: "note 2", keys[1]: "note 1"}
    still = {(r.product_id, r.violation_type) for r in hq.open_violations(spark, sf, AS_OF, scratch).collect()}
    assert still == {(r.product_id, r.violation_type) for r in found} - set(keys)


def test_all_jobs_respect_a_reset(spark, sf, scratch):
    before = {r.rule_id: r.sample_count for r in daily_run.run_daily(spark, Tables(spark, sf), AS_OF, scratch).verdicts.collect()}
    rule = next(i for i, n in before.items() if n and n > 10)
    event = spark.createDataFrame([(rule, AS_OF - dt.timedelta(days=4), True)], "rule_id BIGINT, drift_detected_at TIMESTAMP_NTZ, reset_performed BOOLEAN")
    store.append_run(event, f"{scratch}/drift_log", "drift_detected_at", "made up for the test")
    run = daily_run.run_daily(spark, Tables(spark, sf), AS_OF, scratch).verdicts
    daily = {r.result_status: r.n for r in run.groupBy("result_status").agg(F.count("*").alias("n")).collect()}
    assert daily == {r.result_status: r.rules for r in daily_run.rule_dry_run(spark, sf, AS_OF, store_path=scratch).collect()}
    counts = lambda: {r.rule_id: r.sample_count for r in store.read_versioned(spark, f"{scratch}/anomaly_baselines").collect()}
    after = counts()
    assert after[rule] <= 6
    hq.lifecycle_daily(spark, sf, AS_OF, scratch)
    assert counts() == after
    hq.baseline_refresh(spark, sf, AS_OF, scratch)
    assert counts()[rule] <= 6


def test_rerun_without_rows_clears_its_own(spark, scratch):
    rows = spark.createDataFrame([(1, dt.datetime(2024, 5, 3)), (2, dt.datetime(2024, 6, 3))], "id BIGINT, at TIMESTAMP_NTZ")
    for key in ("a:1", "b"):
        store.append_run(rows, f"{scratch}/t", "at", key)
    store.append_run(rows.where("id = 2"), f"{scratch}/t", "at", "a:1")
    assert sorted((r.id, r.run_key) for r in store.read_history(spark, f"{scratch}/t").collect()) == [(1, "b"), (2, "a:1"), (2, "b")]
    store.append_run(rows.limit(0), f"{scratch}/t", "at", "a:1")
    assert {r.run_key for r in store.read_history(spark, f"{scratch}/t").collect()} == {"b"}


def test_streams_take_empty_tables(spark, partial, scratch):
    root = partial(**{n: spark.createDataFrame([], SCHEMAS[n]) for n in ("send_log", "ses_notifications")})
    for job in (jobs.send_log_landing, jobs.notification_landing, jobs.send_stats_stream, jobs.spam_burst_stream, jobs.notification_rate_stream):
        assert job(spark, root, scratch).count() == 0


def test_broken_json_gives_nulls(spark, partial, scratch):
    texts = ['{"notificationType": "Bounce", "mail": {"destination": ["a@example.com"]}}', "{'notificationType': 'Bounce'}",
             '{"notificationType": "Bounce"} rest', '{"notificationType": "Bo', "{}", None]
    rows = [(str(k), 1, "Bounce", "a@example.com", t, dt.datetime(2024, 5, 3, k)) for k, t in enumerate(texts)]
    root = partial(ses_notifications=spark.createDataFrame(rows, SCHEMAS["ses_notifications"]))
    out = {r.notification_id: (r.payload_type, r.destination) for r in jobs.notification_landing(spark, root, scratch).collect()}
    assert out == {"0": ("Bounce", ["a@example.com"])} | {str(k): (None, None) for k in range(1, 6)}


RULE = "id BIGINT, rule_name STRING, rule_domain STRING, table_name STRING, check_type STRING, sql_statement STRING, pre_view STRING, pre_sql_statement STRING, action STRING, test_flag BOOLEAN, active_flag BOOLEAN"


def test_user_rules(spark, partial, scratch):
    rule = lambda i, sql, pre=None, kind="custom", action="warn", test=False, active=True: (i, f"r{i}", "d", "t", kind, sql, pre and "send_queue", pre, action, test, active)
    rules = [
        rule(1, "SELECT 0 -- fine; really"), rule(2, "SELECT 3 AS n, 'x' ; -- done\n", action=None), rule(3, "SELECT 1", test=True, action="fail"),
        rule(4, "DELETE FROM send_log"), rule(5, "SELECT n FROM Send_Queue", "SELECT 7 AS n"), rule(6, "SELECT n FROM send_queue"),
        rule(7, "SELECT id FROM mail_senders WHERE id < 0"), rule(8, "SELECT NULL"), rule(9, "SELECT 'text'"), rule(10, "SELECT assert_true(false)"),
        rule(11, "SELECT 5", kind="anomaly"), rule(12, "SELECT 1", active=None), rule(13, "SELECT day(:as_of)"),
    ]
    root = partial(user_rules=spark.createDataFrame(rules, RULE))
    for day in range(9):  # the anomaly rule's own history builds up
        out = {r.rule_id: (r.result_value, r.result_status, r.channel) for r in user_rules.user_rule_run(spark, root, day_end(dt.date(2024, 12, 1 + day)), scratch).collect()}
        if day == 0:
            first = out
    broken = (-1.0, "Error", "warn")
    assert first == {
        1: (0.0, "Passed", None), 2: (3.0, "Failed", "fail"), 3: (1.0, "Failed", None), 4: broken, 5: (7.0, "Failed", "warn"), 6: broken,
        7: (0.0, "Passed", None), 8: broken, 9: broken, 10: broken, 11: (5.0, "Passed", None), 13: (1.0, "Failed", "warn"),
    }
    stored = store.read_history(spark, f"{scratch}/user_rule_results")
    assert stored.count() == 9 * 12 and stored.where("rule_id = 11").agg(F.max("sample_count")).first()[0] == 8
    assert "is not true" in stored.where("rule_id = 10").first().error_detail and Tables(spark, root).send_log.count() > 0


def test_expected_shares(spark, partial, scratch):
    band = lambda value, low, high: {"value": value, "min_pct": low, "max_pct": high}
    specs = [
        (1, "send_queue", "status", "id < 0", [band("done", 0.0, 1.0)], "fail", True),
        (2, "mail_senders", "id", "id IN (1, 2, 3)", [band(" 1 ", 33.33, 33.33), band("2", 50.0, None), band("none", None, 0.0), band(None, 99.0, 99.0)], None, True),
        (3, "mail_senders", "missing", None, [], "fail", True),
        (4, "mail_senders", "id", "id >", [], "fail", True),
        (5, "mail_senders", "id", "id = 1", [band("1", 0.0, 50.0)], "fail", True),
        (6, "mail_senders", "id", None, [], "fail", False),
    ]
    kind = "id BIGINT, table_name STRING, column_name STRING, where_clause STRING, expected ARRAY<STRUCT<value: STRING, min_pct: DOUBLE, max_pct: DOUBLE>>, action STRING, active_flag BOOLEAN"
    senders = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id BIGINT").select("id", *(F.lit(None).cast(f.dataType).alias(f.name) for f in Tables(spark, None).spark.createDataFrame([], SCHEMAS["mail_senders"]).schema[1:]))
    root = partial(distribution_specs=spark.createDataFrame(specs, kind), mail_senders=senders)
    out = {r.spec_id: tuple(r)[1:] for r in user_rules.distribution_spec_run(spark, root, AS_OF, scratch).collect()}
    assert out == {
        1: (0.0, "Skipped", [], None, True), 2: (1.0, "Failed", ["2"], "warn", True), 3: (-1.0, "Error", [], "warn", True),
        4: (-1.0, "Error", [], "warn", True), 5: (1.0, "Failed", ["1"], "fail", True),
    }


def test_watched_columns(spark, partial, scratch):
    rows = spark.createDataFrame([("a", 1, True), ("a", 2, None), ("bü", 4, True), (None, None, False)], "name STRING, n INT, ok BOOLEAN")
    specs = [
        (1, "made_up", "name", "text", True, 1, 0.2, 2, True), (2, "made_up", "name", "categorical", True, None, 0.25, 3, True),
        (3, "made_up", "n", "numeric", True, None, None, None, True), (4, "made_up", "n", "numeric", False, None, 0.3, 3, True),
        (5, "made_up", "ok", "categorical", None, 5, None, None, True), (6, "made_up", "missing", "text", True, 1, 0.0, 1, True),
        (7, "missing", "n", "text", True, 1, 0.0, 1, True), (8, "made_up", "n", "numeric", True, None, 0.0, None, None),
    ]
    kind = "id BIGINT, table_name STRING, column_name STRING, column_type STRING, collect_stats BOOLEAN, top_values_limit INT, max_null_rate DOUBLE, min_distinct_count BIGINT, active_flag BOOLEAN"
    root = partial(made_up=rows, column_specs=spark.createDataFrame(specs, kind))
    out = {r.spec_id: r for r in user_rules.column_stats_run(spark, root, AS_OF, scratch).collect()}
    assert {i: r.result_status for i, r in out.items()} == {1: "warn", 2: "warn", 3: "ok", 4: "ok", 5: "ok", 6: "error", 7: "error"}
    assert (out[1].null_breach, out[1].distinct_breach, out[1].max_length, [tuple(v) for v in out[1].top_values]) == (True, False, 3, [("a", 2)])
    assert (out[2].null_breach, out[2].distinct_breach, out[2].max_length, out[2].top_values) == (False, True, None, None)
    assert (out[3].min_value, out[3].p50, out[3].distinct_count, out[4].min_value, out[4].distinct_count) == (1.0, 2.0, 3, None, 3)
    assert [tuple(v) for v in out[5].top_values] == [("true", 2), ("false", 1)] and out[6].row_count is None and out[6].null_breach is None
