"""A monitor that learns from its own runs, and one that starts with the past of the raw tables."""

import datetime as dt
import statistics

from pyspark.sql import functions as F

from vigil.functions import day_end
from vigil.operators import store
from vigil.plans import daily_run, own_history
from vigil.plans.mail_pack import PACK
from vigil.sources import Tables

LAST = dt.date(2024, 12, 31)


def judged(values):
    """Plain version: {day: value} to {day: (count, mean, std, z, status)}."""
    out = {}
    for day in sorted(values):
        past = [values[d] for d in out if day - dt.timedelta(days=30) <= d and out[d][-1] == "Passed"]
        if len(past) < 7:
            out[day] = (len(past), None, None, None, "Passed")
            continue
        mean, std = statistics.fmean(past), statistics.stdev(past)
        z = (values[day] - mean) / std if std else 0.0
        out[day] = (len(past), mean, std, z, "Failed" if abs(z) > 3 else "Passed")
    return out


def close(found, want):
    return found[0] == want[0] and found[-1] == want[-1] and all(a == b or abs(a - b) < 1e-6 * max(1, abs(b)) for a, b in zip(found[1:-1], want[1:-1], strict=True))


def test_runs_are_judged_against_earlier_ones(spark, odd, scratch):
    first = LAST - dt.timedelta(days=9)
    rows = own_history.daily_run_series(spark, odd, first, LAST, scratch).collect()
    assert len(rows) == 290 and {len([r for r in rows if r.day == d]) for d in {r.day for r in rows}} == {29}
    anomalies = {r.id for r in Tables(spark, odd).dq_rules.where("check_type = 'anomaly' AND id <= 35").collect()}
    for rule in anomalies & {r.rule_id for r in rows}:
        mine = sorted((r for r in rows if r.rule_id == rule), key=lambda r: r.day)
        want = judged({r.day: r.result_value for r in mine})
        for r in mine:
            n, *statistics_, status = want[r.day]
            assert close((n, r.baseline_mean, r.baseline_std, r.z_score, r.result_status), (n, *statistics_, status))
        assert mine[6].z_score is None
        scored = store.read_history(spark, f"{scratch}/dq_results").where(F.col("rule_id") == rule).agg(F.max("sample_count")).first()[0]
        assert scored == max(w[0] for w in want.values()) >= 7
    again = daily_run.run_daily(spark, Tables(spark, odd), day_end(LAST - dt.timedelta(days=2)), scratch, imported=False)
    same = lambda r: (r.rule_id, r.result_value, r.result_status, r.baseline_mean and round(r.baseline_mean, 6), r.channel)
    assert sorted(map(same, again.verdicts.collect())) == sorted(same(r) for r in rows if r.day == LAST - dt.timedelta(days=2))
    assert store.read_history(spark, f"{scratch}/dq_results").count() == 290


def test_days_are_measured_together(spark, odd, monkeypatch):
    """Rules that don't depend on the day are measured once, and every day has the values of its own run."""
    tables, moments = Tables(spark, odd), [day_end(LAST - dt.timedelta(days=k)) for k in range(3)]
    want, calls, measure = [daily_run.measured_rules(tables, m) for m in moments], [], daily_run.measure
    monkeypatch.setattr(daily_run, "measure", lambda t, metrics: calls.append(metrics) or measure(t, metrics))
    assert daily_run.measured_days(tables, moments) == want
    times = lambda rule: sum(name.split()[0] == rule for name in calls[0])
    assert len(calls) == 1 and times("violation_critical") == 3
    assert {times(r) for r in ("send_log_orphan_sender", "queue_log_orphan_queue", "duplicate_suppression_email", "log_count_mismatch")} == {1}


def test_bootstrap(spark, odd, scratch):
    found = own_history.detector_bootstrap(spark, odd, store_path=scratch).collect()
    assert len(found) == 4 * 120
    tables = Tables(spark, odd)
    for rule in {r.rule_name for r in found}:
        mine = {r.day: r for r in found if r.rule_name == rule}
        want = judged({d: r.result_value for d, r in mine.items()})
        assert all(close(tuple(mine[d])[3:], w) for d, w in want.items())
        for day in (LAST, LAST - dt.timedelta(days=40)):
            metric = PACK[rule].metric(day_end(day))
            assert metric.frame(tables.get(metric.table)).first()[0] == mine[day].result_value
    own_history.detector_bootstrap(spark, odd, store_path=scratch)
    assert store.read_history(spark, f"{scratch}/dq_results").count() == 480
    assert store.read_versioned(spark, f"{scratch}/anomaly_baselines").count() == 4
    # The first daily run after it can judge at once, and its own verdict replaces the one worked out afterwards.
    run = daily_run.run_daily(spark, tables, day_end(LAST), scratch, imported=False).verdicts
    first = {r.rule_name: r for r in run.where("check_type = 'anomaly'").collect()}
    assert {n: (r.sample_count, r.result_status) for n, r in first.items()} == {r.rule_name: (r.sample_count, r.anomaly_status) for r in found if r.day == LAST}
    history = daily_run.scoring_history(tables, scratch, day_end(LAST) + dt.timedelta(days=1), imported=False)
    assert history.count() == history.select("rule_id", "run_date").distinct().count()


def test_own_verdicts_continue_the_data_set_s(spark, odd, scratch):
    daily_run.run_daily(spark, Tables(spark, odd), day_end(LAST - dt.timedelta(days=3)), scratch)
    later = daily_run.run_daily(spark, Tables(spark, odd), day_end(LAST), scratch)
    plain = daily_run.run_daily(spark, Tables(spark, odd), day_end(LAST), f"{scratch}/other")
    pick = lambda run: sorted((r.rule_id, r.sample_count or 0, r.result_status) for r in run.verdicts.collect())
    assert pick(later) == pick(plain)  # the data set has these days already
    old = Tables(spark, odd).with_frames(dq_results=Tables(spark, odd).dq_results.where("run_date < '2024-12-20'"))
    joined = daily_run.scoring_history(old, scratch, day_end(LAST))
    assert joined.where("run_date > '2024-12-21'").count() == 29 and joined.where("run_date < '2024-12-20'").count() > 100
