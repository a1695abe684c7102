"""The daily rule run and its dry-run twin.

1. Select the shipped rules in scope (active, ids 1-35, readable on this data set).
2. Measure every rule with fused scans (:func:`vigil.operators.suite.measure`).
3. Score anomaly rules against the stored history (:mod:`vigil.operators.anomaly`): the verdicts that
   came with the data set, continued by the monitor's own from its earlier runs.
4. Route violations, store verdicts and baselines, then gate the run.

Definitions and one number per rule are the only things that reach the driver.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import DEFAULT_AS_OF, as_datetime, ts_lit
from vigil.operators import anomaly, store
from vigil.operators.routing import channel
from vigil.operators.suite import measure, moments_that_differ
from vigil.plans.mail_pack import PACK, PLATFORM_TABLES
from vigil.session import store_for
from vigil.sources import Tables

SHIPPED_IDS = (1, 35)
SQL_TEXT_LIMIT = 3000

VERDICT_SCHEMA = (
    "rule_id BIGINT, rule_name STRING, rule_domain STRING, rule_subdomain STRING, dataset_name STRING, "
    "table_name STRING, check_type STRING, sql_statement STRING, action STRING, test_flag BOOLEAN, "
    "result_value DOUBLE, error_detail STRING"
)


RESULT_SCHEMA = "execution_id STRING, rule_id BIGINT, run_date TIMESTAMP_NTZ, result_value DOUBLE, result_status STRING"


class RunFailed(RuntimeError):
    """Raised after all verdicts are stored when a blocking rule failed."""


@dataclass
class DailyRun:
    verdicts: DataFrame
    failed: bool
    run_id: str


def run_id_for(as_of) -> str:
    return "scheduled__" + as_datetime(as_of).isoformat()


def execution_id(run_id: str, rule_id: int) -> str:
    return hashlib.sha256(f"{run_id}|rule|{rule_id}".encode()).hexdigest()[:24]


def rules_in_scope(tables: Tables, names: list[str] | None = None) -> list:
    """Active shipped rules on the mail platform's tables, and on others where they exist.

    A rule stays in scope when a table of the platform is missing: it then can't be evaluated,
    which is a verdict too.
    """
    lo, hi = SHIPPED_IDS
    defs = (
        tables.dq_rules.where(F.col("id").between(lo, hi) & F.coalesce(F.col("active_flag"), F.lit(False)))
        .orderBy("id")
        .collect()
    )
    keep = []
    for d in defs:
        rule = PACK.get(d["rule_name"])
        if rule is None or (names is not None and d["rule_name"] not in names):
            continue
        if all(t in PLATFORM_TABLES or tables.exists(t) for t in rule.reads):
            keep.append(d)
    return keep


def recorded_resets(spark: SparkSession, base: str, as_of) -> DataFrame | None:
    """Baseline resets recorded before ``as_of`` (``rule_id``, ``reset_at``); None if there is no record."""
    events = store.read_history(spark, f"{base}/drift_log")
    if events is None:
        return None
    return events.where(F.col("reset_performed") & (F.col("drift_detected_at") < ts_lit(as_of))).select(
        "rule_id", F.col("drift_detected_at").alias("reset_at")
    )


HISTORY_COLUMNS = ("execution_id", "rule_id", "run_date", "result_value", "result_status")
#: Run key of verdicts worked out afterwards for past days. A day's own run counts before them.
BOOTSTRAP_KEY = "bootstrap"


def scoring_history(tables: Tables, base: str, as_of, imported: bool = True) -> DataFrame:
    """The verdicts that a run at ``as_of`` is scored against, each once, without the run's own.

    A rule's history is what the data set brought along (``dq_results``), up to its last verdict there, and from then on
    what this monitor stored under ``base``. ``imported=False`` leaves the data set's part out. Only the months of the
    scoring window are read.
    """
    moment = as_datetime(as_of)
    run_id, start = run_id_for(moment), ts_lit(moment - dt.timedelta(days=anomaly.WINDOW_DAYS))
    recent = (F.col("run_date") >= start) & (F.col("run_date") <= ts_lit(moment))
    given = None
    if imported and tables.exists("dq_results"):
        given = tables.dq_results.where(F.col("run_id").isNull() | (F.col("run_id") != run_id)).where(recent).select(*HISTORY_COLUMNS)
    stored = store.read_history(tables.spark, f"{base}/dq_results")
    if stored is None:
        return tables.spark.createDataFrame([], RESULT_SCHEMA) if given is None else given
    stored = stored.where((F.col("month") >= F.trunc(start, "month")) & (F.col("run_key") != run_id)).where(recent)
    one = F.max_by(F.struct(*HISTORY_COLUMNS[1:]), F.struct(F.col("run_key") != BOOTSTRAP_KEY, "run_key"))
    own = stored.groupBy("execution_id").agg(one.alias("verdict")).select("execution_id", "verdict.*")
    if given is None:
        return own
    upto = given.groupBy(F.col("rule_id").alias("of_rule")).agg(F.max("run_date").alias("upto"))
    later = own.join(upto, F.col("rule_id") == F.col("of_rule"), "left").where("upto IS NULL OR run_date > upto")
    return given.unionByName(later.select(*HISTORY_COLUMNS))


def measured_rules(tables: Tables, as_of=DEFAULT_AS_OF, names: list[str] | None = None) -> list[tuple]:
    """The rules in scope with their values at ``as_of``, as rows of ``VERDICT_SCHEMA``; not judged yet."""
    return measured_days(tables, [as_of], names)[0]


def measured_days(tables: Tables, moments: list, names: list[str] | None = None) -> list[list[tuple]]:
    """The rows of :func:`measured_rules` for each of several moments.

    The counts of all moments share one scan of their table, and a rule that doesn't depend on the moment is measured once.
    """
    defs, moments = rules_in_scope(tables, names), [as_datetime(m) for m in moments]
    metrics, key = {}, {}
    for rule in dict.fromkeys(d["rule_name"] for d in defs):
        at = [PACK[rule].metric(m) for m in moments]
        for k, use in enumerate(moments_that_differ(tables, at) if len(at) > 1 else [0]):
            key[rule, k] = f"{rule} {use}"
            metrics[f"{rule} {use}"] = at[use]
    measured = {m.rule: m for m in measure(tables, metrics)}
    days = []
    for k in range(len(moments)):
        found = [(d, measured[key[d["rule_name"], k]]) for d in defs]
        days.append([(
            d["id"], d["rule_name"], d["rule_domain"], d["rule_subdomain"], d["dataset_name"],
            d["table_name"], d["check_type"], d["sql_statement"], d["action"], d["test_flag"],
            m.value if m.ok else -1.0, m.error,
        ) for d, m in found])
    return days


def evaluate(tables: Tables, as_of=DEFAULT_AS_OF, names: list[str] | None = None, resets: DataFrame | None = None,
             history: DataFrame | None = None, measured: list[tuple] | None = None) -> DataFrame:
    """Verdicts of the rules in scope; nothing is written.

    Anomaly rules are scored on ``history`` (the data set's own verdicts by default) since their latest reset.
    ``measured`` takes values that :func:`measured_rules` has worked out before.
    """
    spark = tables.spark
    moment = as_datetime(as_of)
    rows = measured_rules(tables, moment, names) if measured is None else measured
    base = spark.createDataFrame(rows, VERDICT_SCHEMA)
    run_id = run_id_for(moment)
    exec_ids = spark.createDataFrame([(r[0], execution_id(run_id, r[0])) for r in rows], "rule_id BIGINT, execution_id STRING")
    base = base.join(exec_ids, "rule_id").withColumn("run_date", ts_lit(moment))
    errored = F.col("error_detail").isNotNull()
    current = base.where((F.col("check_type") == "anomaly") & ~errored).select(
        "execution_id", "rule_id", "run_date", "result_value"
    )
    if history is None:
        history = tables.dq_results.where(F.col("run_id").isNull() | (F.col("run_id") != run_id))
    scored = anomaly.zscore(current.withColumn("as_of", ts_lit(moment)), history, tables.dq_rules, moment, resets).select(
        "execution_id", "anomaly_status", "baseline_mean", "baseline_std", "z_score", "sample_count"
    )
    out = base.join(scored, "execution_id", "left")
    status = (
        F.when(errored, "Error")
        .when(F.col("check_type") == "anomaly", F.col("anomaly_status"))
        .when(F.col("result_value") > 0, "Failed")
        .otherwise("Passed")
    )
    out = out.withColumn("result_status", status)
    out = out.withColumn("channel", channel(F.col("result_status"), F.col("action"), F.col("test_flag")))
    return out.drop("anomaly_status")


def _with_gate(verdicts: DataFrame) -> DataFrame:
    failed = verdicts.agg(F.coalesce(F.bool_or(F.col("channel") == "fail"), F.lit(False)).alias("run_failed"))
    return verdicts.crossJoin(failed)


def run_daily(spark: SparkSession, tables: Tables, as_of=DEFAULT_AS_OF, store_path: str | None = None,
              suite: str = "vigil_daily", imported: bool = True, measured: list[tuple] | None = None) -> DailyRun:
    """Evaluate, store verdicts (partitioned by month) and upsert anomaly baselines.

    ``imported`` and ``measured`` are those of :func:`scoring_history` and :func:`evaluate`.
    A rerun for the same ``as_of`` replaces its stored rows. Call :func:`gate`
    afterwards to fail the run when a blocking rule failed.
    """
    root = store_for(spark, tables.root, store_path)
    moment = as_datetime(as_of)
    run_id = run_id_for(moment)
    resets = recorded_resets(spark, root, moment)
    history = scoring_history(tables, root, moment, imported)
    verdicts = _with_gate(evaluate(tables, moment, None, resets, history, measured)).cache()
    history_rows = verdicts.select(
        "execution_id",
        F.lit(suite).alias("suite"),
        F.concat(F.lit("check_"), F.col("rule_domain")).alias("task"),
        F.lit(run_id).alias("run_id"),
        F.lit(0).alias("retry"),
        "run_date", "rule_id", "rule_domain", "rule_subdomain", "dataset_name", "table_name", "check_type",
        F.substring("sql_statement", 1, SQL_TEXT_LIMIT).alias("sql_statement"),
        "action", "result_value", "result_status", "error_detail", "baseline_mean", "baseline_std",
        "z_score", "sample_count",
    )
    current = verdicts.where((F.col("check_type") == "anomaly") & (F.col("result_status") != "Error")).select(
        "execution_id", "rule_id", "run_date", "result_value"
    )
    baselines = (
        anomaly.baseline(current.withColumn("as_of", ts_lit(moment)), history, moment, resets)
        .drop("as_of", "window_days")
        .withColumn("last_updated", ts_lit(moment))
    )
    store.append_run(history_rows, f"{root}/dq_results", "run_date", run_id)
    store.upsert_versioned(baselines, f"{root}/anomaly_baselines", ["rule_id"])
    failed = bool(verdicts.where(F.col("run_failed")).limit(1).count())
    return DailyRun(verdicts, failed, run_id)


def gate(run: DailyRun | DataFrame) -> None:
    """Raise :class:`RunFailed` if a blocking rule failed: for a daily run, or any stored verdicts with ``run_failed``."""
    if isinstance(run, DataFrame):
        if not run.where("run_failed").isEmpty():
            raise RunFailed("a blocking check failed")
    elif run.failed:
        raise RunFailed(f"run {run.run_id}: a blocking rule failed")


DAILY_COLUMNS = [
    "rule_id", "rule_name", "rule_domain", "result_value", "result_status", "channel",
    "baseline_mean", "baseline_std", "z_score", "run_failed",
]


def daily_rule_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Daily run of the shipped checks over the data set at ``root``, stored and gated."""
    run = run_daily(spark, Tables(spark, root), as_of)
    return run.verdicts.select(*DAILY_COLUMNS)


def rule_dry_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, rule_name: str | None = None,
                 store_path: str | None = None) -> DataFrame:
    """Evaluate one or all shipped rules as the daily run would; totals per status, nothing stored.

    Like the daily run, it scores against the stored history and ignores what lies before a reset.
    """
    names, tables, base = [rule_name] if rule_name else None, Tables(spark, root), store_for(spark, root, store_path)
    verdicts = evaluate(tables, as_of, names, recorded_resets(spark, base, as_of), scoring_history(tables, base, as_of))
    return verdicts.groupBy("result_status").agg(F.count(F.lit(1)).alias("rules"))


def rule_verdicts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which shipped rules does this data set break? Verdicts only; nothing is stored."""
    return _with_gate(evaluate(Tables(spark, root), as_of)).select(*DAILY_COLUMNS)
