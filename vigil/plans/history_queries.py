"""Jobs over the stored verdict history: scoring, detector upkeep, products, reports.

Each job takes the session, the folder holding the tables and its parameters,
and returns a DataFrame. Jobs whose purpose includes a side effect (upserting a
baseline, appending drift events, storing scores) perform it in the engine's
store (see :func:`vigil.session.store_root`) and return what they stored.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import DEFAULT_AS_OF, as_date, as_datetime, day_end, ts_lit
from vigil.operators import anomaly, backtest, lifecycle, products, reports, routing, store
from vigil.plans.daily_run import recorded_resets
from vigil.plans.mail_pack import PLATFORM_ALIASES
from vigil.session import store_for, store_root
from vigil.sources import Tables

DEFAULT_DAY = "2024-12-31"
DEFAULT_SCORE_DAY = "2024-12-30"


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# ------------------------------------------------------------------ rules and routing


def rule_selection(spark: SparkSession, root: str, domain=None, subdomain=None, slot=None) -> DataFrame:
    """Active rule definitions in scope of a run by domain, subdomain and time slot."""
    rules = reports.select_definitions(_t(spark, root).dq_rules, domain, subdomain, slot)
    return rules.select(F.col("id").alias("rule_id"), "rule_name", "rule_domain", "check_type", "action")


def _day_results(t: Tables, day) -> DataFrame:
    from vigil.functions import on_day

    return t.dq_results.where(on_day("run_date", as_date(day)))


def route_violations(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Each stored verdict of the day with its notification channel."""
    t = _t(spark, root)
    routed = routing.route(_day_results(t, day), t.dq_rules)
    return routed.select("execution_id", "rule_id", "result_status", "channel")


def alert_digest(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """The day's alerts as one digest row per domain and channel."""
    t = _t(spark, root)
    return routing.alert_digest(routing.route(_day_results(t, day), t.dq_rules))


def run_summary(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """A day's verdicts rolled up to a state per domain and an overall FAIL or PASS."""
    return routing.run_summary(_day_results(_t(spark, root), day))


# ------------------------------------------------------------------ anomaly scoring


def anomaly_zscore(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Today's anomaly-rule values judged against each rule's recent passed history."""
    t = _t(spark, root)
    current = anomaly.current_rows(t.dq_results, t.dq_rules, as_of)
    return anomaly.zscore(current, t.dq_results, t.dq_rules, as_of).select(
        "execution_id", "rule_id", "result_value", "sample_count", "baseline_mean", "baseline_std",
        "z_score", "anomaly_status",
    )


BASELINE_COLUMNS = ["rule_id", "sample_count", "mean_value", "std_value", "min_value", "max_value", "p25", "p75"]


def _baseline(t: Tables, as_of, resets: DataFrame | None = None) -> DataFrame:
    current = anomaly.current_rows(t.dq_results, t.dq_rules, as_of)
    return anomaly.baseline(current, t.dq_results, as_of, resets)


def anomaly_baseline(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per anomaly rule, baseline statistics of its recent passed history plus today's value."""
    return _baseline(_t(spark, root), as_of).drop("as_of")


def baseline_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store_path: str | None = None) -> DataFrame:
    """Insert-or-replace the stored baselines with those computed at ``as_of``.

    The stored state is the baseline computed a day earlier; the merged table is
    written as a new version of the baseline table, which readers switch to
    atomically.
    """
    t, base = _t(spark, root), store_for(spark, root, store_path)
    moment = as_datetime(as_of)
    before, resets = moment - dt.timedelta(days=1), recorded_resets(spark, base, moment)
    stored = _baseline(t, before, resets).select(*BASELINE_COLUMNS, ts_lit(before).alias("last_updated"))
    updates = _baseline(t, moment, resets).select(*BASELINE_COLUMNS, ts_lit(moment).alias("last_updated"))
    merged = store.upsert(stored, updates, ["rule_id"])
    path = f"{base}/anomaly_baselines"
    version = store.replace_versioned(merged, path)
    return spark.read.parquet(f"{path}/v={version}").select(*BASELINE_COLUMNS, "last_updated")


# ------------------------------------------------------------------ drift and detectors


DRIFT_COLUMNS = ["rule_id", "recent_mean", "recent_count", "old_mean", "old_std", "old_sample_count", "drift_score"]


def _drifts(t: Tables, moments, threshold=lifecycle.DEFAULT_DRIFT_THRESHOLD, resets: DataFrame | None = None) -> DataFrame:
    clocks = anomaly.clocks_frame(t.spark, moments)
    return lifecycle.drift_detect(t.dq_results, t.dq_rules, clocks, threshold, resets,
                                  scan_from=lifecycle.drift_scan_start(moments))


def _record_drifts(spark, drifts: DataFrame, moment: dt.datetime, reset: bool, base: str) -> None:
    """One event per drifting rule; looking for drift and resetting keep events of their own."""
    events = drifts.select(
        "rule_id", F.lit("mean_shift").alias("drift_type"), ts_lit(moment).alias("drift_detected_at"),
        "old_mean", "old_std", "old_sample_count", "drift_score", F.lit(reset).alias("reset_performed"),
    )
    store.append_run(events, f"{base}/drift_log", "drift_detected_at",
                     ("drift_reset__" if reset else "drift__") + moment.isoformat())


def _reset_baselines(stored: DataFrame, drifts: DataFrame, auto_reset: bool, moment: dt.datetime, base: str) -> DataFrame:
    """All baselines with the ``reset`` flag; only those that were reset are written, so that other rules keep their newest."""
    out = lifecycle.drift_reset(stored, drifts, auto_reset).cache()
    changed = out.where("reset").select(*BASELINE_COLUMNS, ts_lit(moment).alias("last_updated"))
    store.upsert_versioned(changed, f"{base}/anomaly_baselines", ["rule_id"])
    return out


def drift_detect(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, threshold: float = 2.0,
                 store_path: str | None = None) -> DataFrame:
    """Anomaly rules whose last week of passed values moved away from their stored baseline."""
    t, base = _t(spark, root), store_for(spark, root, store_path)
    moment = as_datetime(as_of)
    drifts = _drifts(t, [moment], threshold, recorded_resets(spark, base, moment)).select(*DRIFT_COLUMNS)
    _record_drifts(spark, drifts, moment, reset=False, base=base)
    return drifts


def drift_reset(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, auto_reset: bool = True,
                store_path: str | None = None) -> DataFrame:
    """Reset the stored baselines of drifting rules so learning restarts; store both."""
    t = _t(spark, root)
    moment = as_datetime(as_of)
    base = store_for(spark, root, store_path)
    resets = recorded_resets(spark, base, moment)
    stored = _baseline(t, moment - dt.timedelta(days=1), resets).select(*BASELINE_COLUMNS)
    drifts = _drifts(t, [moment], resets=resets)
    out = _reset_baselines(stored, drifts, auto_reset, moment, base)
    _record_drifts(spark, drifts, moment, reset=auto_reset, base=base)
    return out


def label_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Every anomaly detection with its latest human review label."""
    t = _t(spark, root)
    return lifecycle.label_anomalies(t.dq_results, t.anomaly_feedback)


def threshold_backtest(spark: SparkSession, root: str, thresholds=backtest.THRESHOLDS) -> DataFrame:
    """How many alarms, right and false, each anomaly rule would have raised under other thresholds."""
    t = _t(spark, root)
    return backtest.threshold_backtest(t.dq_results, t.anomaly_feedback, thresholds)


def _perf(t: Tables, days, with_drift: bool = True) -> DataFrame:
    return lifecycle.detector_performance(t.dq_results, t.dq_rules, t.anomaly_feedback, list(days), with_drift)


def detector_performance(spark: SparkSession, root: str, day=DEFAULT_SCORE_DAY, store_path: str | None = None) -> DataFrame:
    """Per anomaly rule on ``day``: runs, detections, labels, precision and drift; upserted."""
    t = _t(spark, root)
    perf = _perf(t, [as_date(day)])
    path = f"{store_for(spark, root, store_path)}/detector_performance"
    stored = store.upsert_versioned(perf, path, ["performance_date", "rule_id"])
    return stored.where(F.col("performance_date") == F.lit(as_date(day)))


def false_positive_alerts(spark: SparkSession, root: str, day=DEFAULT_SCORE_DAY, threshold: float = 0.3) -> DataFrame:
    """Rules whose reviewed detections of ``day`` are mostly false alarms."""
    perf = _perf(_t(spark, root), [as_date(day)], with_drift=False)
    return lifecycle.false_positive_alerts(perf, threshold).drop("performance_date")


def detector_scorecard(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per anomaly rule over ``days``: detections, labels, drift days and mean daily precision."""
    last = as_date(as_of)
    span = [last - dt.timedelta(days=i) for i in range(days, -1, -1)]
    return lifecycle.detector_scorecard(_perf(_t(spark, root), span))


def weekly_drift(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per anomaly rule over the week: drift events and the largest drift score."""
    moments = [day_end(d) for d in lifecycle.week_days(as_of)]
    return lifecycle.weekly_drift(_drifts(_t(spark, root), moments))


def weekly_noisy_rules(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Anomaly rules whose pooled reviewed detections of the week are over 30% false alarms."""
    perf = _perf(_t(spark, root), lifecycle.week_days(as_of), with_drift=False)
    return lifecycle.weekly_noisy_rules(perf)


# ------------------------------------------------------------------ data products


def _scores(t: Tables, days) -> DataFrame:
    return products.quality_score(t.dq_results, products.products_frame(t.spark), list(days))


SCORE_COLUMNS = [
    "score_date", "product_id", "product_code", "total", "passed", "failed", "warned", "errors",
    "quality_score", "weighted_score", "threshold", "is_below_threshold",
]


def quality_score(spark: SparkSession, root: str, day=DEFAULT_SCORE_DAY, store_path: str | None = None) -> DataFrame:
    """Daily quality score of each data product; upserted by (day, product)."""
    scores = _scores(_t(spark, root), [as_date(day)]).select(*SCORE_COLUMNS)
    path = f"{store_for(spark, root, store_path)}/quality_scores"
    stored = store.upsert_versioned(scores, path, ["score_date", "product_id"])
    return stored.where(F.col("score_date") == F.lit(as_date(day))).select(*SCORE_COLUMNS)


def _trend_span(t: Tables, first: dt.date, last: dt.date) -> tuple[DataFrame, DataFrame]:
    scores = _scores(t, products.days_between(first - dt.timedelta(days=1), last))
    trends = products.quality_trend(scores)
    keep = (F.col("score_date") >= F.lit(first)) & (F.col("score_date") <= F.lit(last))
    return scores.where(keep), trends.where(keep)


def quality_trend(spark: SparkSession, root: str, date_from="2024-12-01", date_to=DEFAULT_SCORE_DAY) -> DataFrame:
    """Day-over-day change of each product's score: improving, degrading or stable."""
    _scores_, trends = _trend_span(_t(spark, root), as_date(date_from), as_date(date_to))
    return trends


def _quality_violations(t: Tables, days) -> DataFrame:
    return products.quality_sla(_scores(t, days))


def quality_sla(spark: SparkSession, root: str, day=DEFAULT_SCORE_DAY, store_path: str | None = None) -> DataFrame:
    """Products whose score on ``day`` is below threshold, graded by gap; appended to SLA history."""
    found = _quality_violations(_t(spark, root), [as_date(day)])
    _append_quality(found, as_date(day), store_for(spark, root, store_path))
    return found.select("product_id", "product_code", "violation_type", "expected_score", "actual_score",
                        "score_gap", "severity")


def score_history(spark: SparkSession, root: str, date_from="2024-09-03", date_to=DEFAULT_DAY) -> DataFrame:
    """All product-days whose quality score fell below the product threshold."""
    scores = _scores(_t(spark, root), products.days_between(as_date(date_from), as_date(date_to)))
    return scores.where(F.col("is_below_threshold")).select(
        "score_date", "product_id", "product_code", "quality_score", "threshold"
    )


def _sla_tables(t: Tables) -> dict[str, DataFrame | None]:
    frames = {}
    for _pid, _code, table, sla, _thr in products.PRODUCTS:
        if sla is None:
            continue
        name = PLATFORM_ALIASES.get(table, table)
        frames[table] = t.get(name) if t.exists(name) else None
    return frames


def _freshness(t: Tables, as_of) -> DataFrame:
    return products.freshness_sla(_sla_tables(t), products.PRODUCTS, as_of)


def sla_outages(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every past or open period in which a product's table got no new row for longer than its SLA allows."""
    return products.sla_outages(_sla_tables(_t(spark, root)), products.PRODUCTS, as_of)


def _empty_freshness(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "product_id INT, product_code STRING, status STRING, severity STRING, delay_hours DOUBLE"
    )


def _empty_quality(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "score_date DATE, product_id INT, product_code STRING, violation_type STRING, severity STRING, "
            "expected_score DOUBLE, actual_score DOUBLE, score_gap DOUBLE"
    )


#: What names one violation. A resolution is kept under it, apart from the violations, which every SLA job writes anew.
VIOLATION_KEY = ["product_id", "violation_type", "violation_at"]


def with_resolutions(found: DataFrame, base: str) -> DataFrame:
    """Violations with the latest resolution stored for each: ``resolved_at`` and ``resolution_note``."""
    given = store.read_versioned(found.sparkSession, f"{base}/sla_resolutions")
    if given is None:
        return found.withColumns({"resolved_at": F.lit(None).cast("timestamp_ntz"), "resolution_note": F.lit(None).cast("string")})
    latest = given.groupBy(*VIOLATION_KEY).agg(F.max(F.struct("resolved_at", "resolution_note")).alias("latest"))
    return found.join(latest, VIOLATION_KEY, "left").select(found["*"], "latest.resolved_at", "latest.resolution_note")


def _append_violations(found: DataFrame, run_key: str, base: str) -> None:
    """Store violations under a key of their kind and time, so that every job that finds them writes the same rows."""
    store.append_run(with_resolutions(found, base), f"{base}/sla_violations", "violation_at", run_key)


def _append_quality(found: DataFrame, day: dt.date, base: str) -> None:
    rows = products.violations(found, _empty_freshness(found.sparkSession), day_end(day))
    _append_violations(rows, "quality__" + day.isoformat(), base)


def _append_freshness(fresh: DataFrame, as_of, base: str) -> None:
    rows = products.violations(_empty_quality(fresh.sparkSession), fresh, as_of)
    _append_violations(rows, "freshness__" + as_datetime(as_of).isoformat(), base)


def freshness_sla(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store_path: str | None = None) -> DataFrame:
    """Age of each SLA product table's newest row against its allowed hours; violations stored."""
    fresh = _freshness(_t(spark, root), as_of)
    _append_freshness(fresh, as_of, store_for(spark, root, store_path))
    return fresh.select("product_id", "product_code", "last_update", "delay_hours", "status", "severity")


RESOLUTION_SCHEMA = "product_id INT, violation_type STRING, resolved_at TIMESTAMP_NTZ, resolution_note STRING"


def _current_violations(t: Tables, as_of) -> DataFrame:
    day = as_datetime(as_of).date() - dt.timedelta(days=1)
    return products.violations(_quality_violations(t, [day]), _freshness(t, as_of), as_of)


def _resolutions(spark, resolutions) -> DataFrame:
    rows = [(p, v, as_datetime(r) if r is not None else None, n) for p, v, r, n in (resolutions or [])]
    return spark.createDataFrame(rows, RESOLUTION_SCHEMA)


def resolve_violations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, resolutions=None,
                       store_path: str | None = None) -> DataFrame:
    """Current SLA violations with the latest matching resolution of those given.

    Resolutions are stored by violation and stay, also when others follow or the SLA jobs run again.
    """
    t, given = _t(spark, root), _resolutions(spark, resolutions)
    day, base = as_datetime(as_of).date() - dt.timedelta(days=1), store_for(spark, root, store_path)
    quality, fresh = _quality_violations(t, [day]), _freshness(t, as_of)
    resolved = products.resolve_violations(products.violations(quality, fresh, as_of), given)
    if resolutions:
        new = resolved.where("resolved_at IS NOT NULL").select(*VIOLATION_KEY, "resolved_at", "resolution_note")
        store.upsert_versioned(new, f"{base}/sla_resolutions", [*VIOLATION_KEY, "resolved_at"])
    _append_quality(quality, day, base)
    _append_freshness(fresh, as_of, base)
    return resolved.select("product_id", "violation_type", "severity", "resolved_at", "resolution_note")


def open_violations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store_path: str | None = None) -> DataFrame:
    """SLA violations without a stored resolution, worst severity first, then newest."""
    resolved = with_resolutions(_current_violations(_t(spark, root), as_of), store_for(spark, root, store_path))
    return products.open_violations(resolved).select("rank", "product_id", "violation_type", "severity")


def _weekly_quality(t: Tables, as_of) -> DataFrame:
    week = lifecycle.week_days(as_of)
    scores, trends = _trend_span(t, week[0], week[-1])
    return products.weekly_quality(scores, trends)


def _week_scores(t: Tables, as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Scores of the week, their trends, and SLA violations, from one scoring plan."""
    week = lifecycle.week_days(as_of)
    scores, trends = _trend_span(t, week[0], week[-1])
    return scores, trends, products.quality_sla(scores)


def weekly_quality(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per product over the week: mean and lowest score, latest trend, days below threshold."""
    return _weekly_quality(_t(spark, root), as_of)


def _weekly_sla(t: Tables, as_of, resolutions=None) -> DataFrame:
    week = lifecycle.week_days(as_of)
    found = products.violations(_quality_violations(t, week), _freshness(t, as_of), as_of)
    resolved = products.resolve_violations(found, _resolutions(t.spark, resolutions))
    return products.weekly_sla(resolved)


def weekly_sla(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per product and violation type over the week: count, worst severity, resolved."""
    return _weekly_sla(_t(spark, root), as_of)


def weekly_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly digest of product quality, SLA violations, drift and noisy detectors."""
    t = _t(spark, root)
    scores, trends, low = _week_scores(t, as_of)
    wq = products.weekly_quality(scores, trends)
    found = products.violations(low, _freshness(t, as_of), as_of)
    ws = products.weekly_sla(products.resolve_violations(found, _resolutions(t.spark, None)))
    moments = [day_end(d) for d in lifecycle.week_days(as_of)]
    wd = lifecycle.weekly_drift(_drifts(t, moments))
    wn = lifecycle.weekly_noisy_rules(_perf(t, lifecycle.week_days(as_of), with_drift=False))
    quality = wq.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("days_below") > 0).alias("low_products"),
        F.count_if(F.col("latest_trend") == "degrading").alias("degrading_products"),
        F.sort_array(F.collect_list(F.when(
            F.col("days_below") > 0, F.struct("avg_score", "product_code")
        ))).alias("_low"),
    )
    worst = F.transform(F.slice(F.col("_low"), 1, 5), lambda s: s["product_code"])
    sla = ws.agg(F.coalesce(F.sum("violations"), F.lit(0)).cast("bigint").alias("violations"))
    drift = wd.agg(F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("drifts"))
    noisy = wn.agg(F.count(F.lit(1)).alias("noisy_rules"))
    return quality.crossJoin(sla).crossJoin(drift).crossJoin(noisy).select(
        "products", "low_products", "degrading_products", "violations", "drifts", "noisy_rules",
        worst.alias("worst_products"),
    )


def lifecycle_daily(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store_path: str | None = None) -> DataFrame:
    """Daily detector upkeep and product health, with the upkeep's side effects stored.

    Drift events are appended and drifting baselines reset; detector performance
    and quality scores of the target day (yesterday) are upserted; freshness
    violations are appended. Returns one health verdict row.
    """
    t = _t(spark, root)
    moment = as_datetime(as_of)
    day = moment.date() - dt.timedelta(days=1)
    base = store_for(spark, root, store_path)
    resets = recorded_resets(spark, base, moment)
    drifts = _drifts(t, [moment], resets=resets).cache()
    stored = _baseline(t, moment - dt.timedelta(days=1), resets).select(*BASELINE_COLUMNS)
    _reset_baselines(stored, drifts, True, moment, base).unpersist()
    _record_drifts(spark, drifts, moment, reset=True, base=base)
    store.upsert_versioned(_perf(t, [day]), f"{base}/detector_performance", ["performance_date", "rule_id"])
    scores = _scores(t, [day]).cache()
    store.upsert_versioned(scores.select(*SCORE_COLUMNS), f"{base}/quality_scores", ["score_date", "product_id"])
    fresh = _freshness(t, moment).cache()
    _append_quality(products.quality_sla(scores), day, base)
    _append_freshness(fresh, moment, base)
    counts = (
        drifts.agg(F.count(F.lit(1)).alias("drifts"))
        .crossJoin(scores.agg(F.count_if(F.col("is_below_threshold")).alias("low_products")))
        .crossJoin(fresh.agg(F.count_if(F.col("status") == "violated").alias("stale_products")))
    )
    return counts.select(
        F.lit(moment.date()).alias("health_date"),
        F.col("drifts").cast("bigint").alias("drifts"),
        F.col("low_products").cast("bigint").alias("low_products"),
        F.col("stale_products").cast("bigint").alias("stale_products"),
        products.daily_health(F.col("drifts"), F.col("low_products"), F.col("stale_products")).alias("health"),
    )


# ------------------------------------------------------------------ history reports


def result_export(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 30,
                  store_path: str | None = None) -> DataFrame:
    """Recent verdict history for download, written as JSON with its counts."""
    t = _t(spark, root)
    moment = as_datetime(as_of)
    rows = reports.since(t.dq_results, moment - dt.timedelta(days=days))
    counts = reports.export_counts(rows)
    out = f"{store_for(spark, root, store_path)}/exports/results__{moment.strftime('%Y%m%dT%H%M%S')}"
    rows.write.mode("overwrite").json(f"{out}/results")
    counts.coalesce(1).write.mode("overwrite").json(f"{out}/counts")
    return spark.read.schema("total BIGINT, passed BIGINT, failed BIGINT").json(f"{out}/counts")


def result_details(spark: SparkSession, root: str, day=DEFAULT_DAY, domain=None, status=None, n: int = 200) -> DataFrame:
    """One day's verdicts, worst status first, or the newest ``n`` for a domain and status."""
    return reports.result_details(_t(spark, root).dq_results, as_date(day), domain, status, n)


def daily_pass_fail(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Passed, failed and error verdicts per calendar day, empty days as zeros."""
    return reports.daily_pass_fail(_t(spark, root).dq_results, as_of, days)


def most_failing_rules(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Rules that failed in the span, with runs, failures and failure percentage."""
    return reports.most_failing_rules(_t(spark, root).dq_results, as_of, days)


def status_overview(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Headline status of the last 24 hours."""
    return reports.status_overview(_t(spark, root).dq_results, as_of)


def domain_health(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per rule domain in the last 24 hours: passed, failed, warned, errors, pass percentage."""
    return reports.domain_health(_t(spark, root).dq_results, as_of).select(
        "rule_domain", "rows", "passed", "failed", "warned", "errors", "pass_pct"
    )


def anomaly_history(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Newest scored anomaly results, banded by the size of their z-score."""
    return reports.anomaly_history(_t(spark, root).dq_results, n)


def rule_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The stored verdicts as incidents per rule, for on-call reviews."""
    return reports.rule_incidents(_t(spark, root).dq_results)
