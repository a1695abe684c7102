"""Users' own source-to-target comparisons, on specs made up for the test and on all that are given."""

import datetime as dt

import pytest

from vigil.operators import store
from vigil.plans import daily_run, spec_reconciliation
from vigil.sources import Tables
from vigil.sources.tables import schema_of

AS_OF = dt.datetime(2024, 12, 31, 23, 59, 59)
KIND = "id BIGINT, validation_domain STRING, source_sql STRING, target_sql STRING, pre_view STRING, pre_sql STRING, comparison_type STRING, tolerance_pct DOUBLE, action STRING, test_flag BOOLEAN, active_flag BOOLEAN"
NONE, ERROR = "SELECT 1 WHERE false", (None,) * 5 + ("Error", "warn")


def run(spark, scratch, specs):
    rows = [(k, "d", source, target, view, pre, kind, pct, action, test, active) for k, (source, target, kind, pct, view, pre, action, test, active) in enumerate(specs)]
    spark.createDataFrame(rows, KIND).write.parquet(f"{scratch}/data/reconcile_specs.parquet")
    spark.createDataFrame([(5, "done"), (None, "done")], "id BIGINT, status STRING").selectExpr(*(
        f.name if f.name in ("id", "status") else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema_of("send_queue")
    )).write.parquet(f"{scratch}/data/send_queue.parquet")
    return spec_reconciliation.reconciliation_spec_run(spark, f"{scratch}/data", AS_OF, f"{scratch}/store")


def spec(source, target, kind, pct=None, view=None, pre=None, action="warn", test=False, active=True):
    return source, target, kind, pct, view, pre, action, test, active


def test_comparisons(spark, scratch):
    two = "SELECT * FROM VALUES (1, 'a'), (2, 'b')"
    cases = [
        (spec(two, "SELECT 1 UNION ALL SELECT 1; -- both", "count"), (2, 2, None, None, None, "Passed", None)),
        (spec(two, "SELECT 1", " Count "), (2, 1, None, None, None, "Failed", "warn")),
        (spec("SELECT id FROM send_queue", "SELECT 5.005", "sum", action=None), (2, 1, 5.0, 5.005, None, "Passed", None)),
        (spec("SELECT id FROM send_queue", "SELECT 5.02", "sum", action=None), (2, 1, 5.0, 5.02, None, "Failed", "fail")),
        (spec("SELECT status FROM send_queue", "SELECT 1", "sum"), ERROR),
        (spec("SELECT CAST(NULL AS STRING)", "SELECT NULL", "sum"), (1, 1, 0.0, 0.0, None, "Passed", None)),
        (spec("SELECT status FROM send_queue", NONE, "sum", test=True), (2, 0, None, None, None, "Failed", None)),
        (spec("SELECT double('nan')", "SELECT 1", "sum"), ERROR),
        (spec("SELECT 11", "SELECT 10", "tolerance", 10.0), (1, 1, 11.0, 10.0, None, "Passed", None)),
        (spec("SELECT 11", "SELECT 10", "tolerance"), (1, 1, 11.0, 10.0, None, "Failed", "warn")),
        (spec("SELECT 0", "SELECT 0", "tolerance"), (1, 1, 0.0, 0.0, None, "Passed", None)),
        (spec("SELECT 1", "SELECT 0", "tolerance", 1000.0), (1, 1, 1.0, 0.0, None, "Failed", "warn")),
        (spec("SELECT NULL", "SELECT 0", "tolerance"), ERROR),
        (spec("SELECT NULL", NONE, "tolerance"), (1, 0, None, None, None, "Failed", "warn")),
        (spec(NONE, NONE, "tolerance"), (0, 0, None, None, None, "Passed", None)),
        (spec(two, two.replace("2", "3"), "exact"), (2, 2, None, None, 2, "Failed", "warn")),
        (spec(two, f"{two} ORDER BY 1 DESC", "exact"), (2, 2, None, None, 0, "Passed", None)),
        (spec(two, "SELECT 1", "exact"), (2, 1, None, None, 3, "Failed", "warn")),
        (spec(two, NONE, "exact"), (2, 0, None, None, None, "Failed", "warn")),
        (spec("SELECT n FROM Send_Queue", "SELECT day(:as_of)", "sum", view="send_queue", pre="SELECT 31 AS n"), (1, 1, 31.0, 31.0, None, "Passed", None)),
        (spec("SELECT n FROM send_queue", "SELECT 1", "count"), ERROR),
        (spec("SELECT assert_true(false)", "SELECT 1", "exact"), ERROR),
        (spec("DROP VIEW send_queue", "SELECT 1", "count"), ERROR),
        (spec("SELECT 1", "SELECT 1", "other"), ERROR),
        (spec("SELECT 1", "SELECT 1", "count", active=None), None),
    ]
    found = run(spark, scratch, [c for c, _ in cases])
    want = {k: (*w, True) for k, (_, w) in enumerate(cases) if w}
    assert {r.spec_id: tuple(r)[1:] for r in found.collect()} == want
    stored = store.read_history(spark, f"{scratch}/store/reconciliation_spec_results").collect()
    assert len(stored) == len(want) and all(r.reason for r in stored if r.result_status != "Passed")
    with pytest.raises(daily_run.RunFailed):
        daily_run.gate(found)


def test_given_specs(spark, sf, scratch):
    found = {r.spec_id: r for r in spec_reconciliation.reconciliation_spec_run(spark, sf, AS_OF, scratch).collect()}
    assert set(found) == {r.id for r in Tables(spark, sf).reconcile_specs.where("active_flag").collect()}
    assert {i for i, r in found.items() if r.result_status == "Error"} == {16, 17, 18}
    emails = Tables(spark, sf).suppression_list.selectExpr("lower(trim(email)) AS e")
    assert found[11].surplus_rows == emails.count() - emails.distinct().count() > 0
    assert (found[9].result_status, found[14].result_status, found[15].result_status) == ("Passed", "Passed", "Failed")
