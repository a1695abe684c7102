"""Retention purges, history partition upkeep and rule change audit jobs.

The data set's tables are the source of truth; a purge publishes the kept rows
as a new version of the managed copy of the table in the store and appends one
log row per operation to the purge history. Reading from the source makes a
rerun publish the same version content and the same log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import DEFAULT_AS_OF, as_date, as_datetime, date_lit, ts_lit
from vigil.operators import audit, retention, store
from vigil.session import store_for
from vigil.sources import Tables

PURGE_LOG_SCHEMA = "operation_type STRING, target_table STRING, rows_affected BIGINT, result_status STRING, result_detail STRING"


def purge_suite(spark: SparkSession, tables: Tables, operations: list[str], as_of, base: str) -> DataFrame:
    """Apply the named policies; unknown names are skipped, a failure is logged and the rest go on."""
    moment = as_datetime(as_of)
    names = retention.ALL_OPERATIONS if operations == ["all"] else operations
    log = []
    for name in names:
        policy = retention.POLICIES.get(name)
        if policy is None:
            continue
        try:
            df = tables.get(policy.table)
            expired = policy.expired(moment)
            removed = removed_count(df, expired)
            store.replace_versioned(retention.kept_rows(df, expired), f"{base}/tables/{policy.table}")
            log.append((name, policy.table, removed, "Success", None))
        except Exception as exc:
            log.append((name, policy.table, 0, "Error", str(exc)))
        row = spark.createDataFrame(log[-1:], PURGE_LOG_SCHEMA).withColumn("executed_at", ts_lit(moment))
        store.append_run(row, f"{base}/purge_log", "executed_at", f"{name}__{moment.isoformat()}")
    return spark.createDataFrame(log, PURGE_LOG_SCHEMA)


def removed_count(df: DataFrame, expired) -> int:
    return int(retention.removed_count(df, expired).first()["rows_affected"])


def purge_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, operations: list[str] | None = None,
              store_path: str | None = None) -> DataFrame:
    """Nightly purge of expired unsubscribe tokens and old notifications, one log row each."""
    ops = operations or ["purge_unsubscribe_tokens", "purge_notifications"]
    out = purge_suite(spark, Tables(spark, root), ops, as_of, store_for(spark, root, store_path))
    return out.select("operation_type", "target_table", "rows_affected", "result_status")


def _purged(spark: SparkSession, root: str, name: str, as_of, store_path) -> DataFrame:
    base = store_for(spark, root, store_path)
    purge_suite(spark, Tables(spark, root), [name], as_of, base)
    return store.read_versioned(spark, f"{base}/tables/{retention.POLICIES[name].table}")


def purge_unsubscribe_tokens(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store_path: str | None = None) -> DataFrame:
    """Unsubscribe tokens kept after removing unused ones that expired over 30 days ago."""
    return _purged(spark, root, "purge_unsubscribe_tokens", as_of, store_path)


def purge_notifications(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store_path: str | None = None) -> DataFrame:
    """Provider notifications kept after removing those older than 90 days."""
    return _purged(spark, root, "purge_notifications", as_of, store_path)


def history_partition_upkeep(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, months: int = 12,
                             store_path: str | None = None) -> DataFrame:
    """Report the result history's months and drop those past retention.

    The kept months are published as a new month-partitioned version of the
    managed history; one purge-log row is appended per dropped month.
    """
    base = store_for(spark, root, store_path)
    history = Tables(spark, root).dq_results
    report = retention.month_report(history, "run_date", as_of, months).cache()
    cutoff = retention.retention_cutoff(as_of, months)
    kept = history.where(F.col("run_date").isNull() | (F.trunc("run_date", "month") >= F.lit(cutoff)))
    store.replace_versioned(kept.withColumn("month", F.trunc("run_date", "month")), f"{base}/tables/dq_results",
                            partition_by=["month"])
    moment = as_datetime(as_of)
    dropped = report.where(F.col("dropped")).select(
        F.lit("drop_history_month").alias("operation_type"),
        F.concat(F.lit("dq_results/month="), F.col("month").cast("string")).alias("target_table"),
        F.col("rows").cast("bigint").alias("rows_affected"), F.lit("Success").alias("result_status"),
        F.lit(None).cast("string").alias("result_detail"), ts_lit(moment).alias("executed_at"),
    )
    store.append_run(dropped, f"{base}/purge_log", "executed_at", "upkeep__" + moment.isoformat())
    return report


def partition_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, months: int = 12,
                     store_path: str | None = None) -> DataFrame:
    """Storage report of the month-partitioned result history.

    Reports the managed copy in the store; when none exists yet, the data set's
    history is first published there partitioned by month.
    """
    base = store_for(spark, root, store_path)
    path = f"{base}/tables/dq_results"
    current = store.read_versioned(spark, path)
    if current is None:
        history = Tables(spark, root).dq_results
        store.replace_versioned(history.withColumn("month", F.trunc("run_date", "month")), path, partition_by=["month"])
        current = store.read_versioned(spark, path)
    return retention.partition_report(current, "run_date", as_of, months)


def rule_change_audit_between(before: DataFrame, after: DataFrame, actor: str, as_of, base: str) -> DataFrame:
    """Changes between two rule snapshots, appended to the rule change log."""
    moment = as_datetime(as_of)
    changes = audit.rule_change_log(before, after, actor).cache()
    store.append_run(changes.withColumn("changed_at", ts_lit(moment)), f"{base}/rule_change_log", "changed_at",
                     "audit__" + moment.isoformat())
    return changes


VERSION_SCHEMA = "rule_id BIGINT, version INT, valid_from DATE, valid_to DATE"


def record_rule_versions(rules: DataFrame, day, base: str, actor: str = "system") -> DataFrame:
    """Compare the rules with those that the run before saw, and keep every version; returns all versions.

    A version (``rule_id``, ``version``, ``valid_from``, ``valid_to`` and the whole ``rule``) lasts until the first run that sees
    other values or no such rule. Changes go to the rule change log. Repeating the last run replaces what it
    recorded; a run for an earlier day may only repeat what was seen then.
    """
    spark, path, today = rules.sparkSession, f"{base}/rule_versions", as_date(day)
    at, seen = date_lit(today), rules.select(F.struct("*").alias("rule"))
    stored = store.read_versioned(spark, path)
    if stored is None:
        stored = seen.select(*(F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in VERSION_SCHEMA.split(", ")), "rule").limit(0)
    last = stored.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if last and last > today:
        then = stored.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        if audit.rule_change_log(then.select("rule.*"), rules, actor).isEmpty():
            return stored
        raise ValueError(f"rules were recorded up to {last}; another state of {today} can't be put before it")
    # As the run before today's left it, so that a repeated run starts from the same state.
    before = stored.where(F.col("valid_from") < at).withColumn("valid_to", F.when(F.col("valid_to") < at, F.col("valid_to")))
    known = before.where("valid_to IS NULL")
    changes = audit.rule_change_log(known.select("rule.*"), rules, actor).cache()
    if last == today or not changes.isEmpty():
        numbers = before.groupBy("rule_id").agg(F.max("version").alias("before"))
        now = seen.select(F.col("rule.id").alias("rule_id"), "rule").join(changes.select("rule_id"), "rule_id", "left_semi")
        new = now.join(numbers, "rule_id", "left").select("rule_id", (F.coalesce("before", F.lit(0)) + 1).cast("int").alias("version"), at.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), "rule")
        ended = before.join(changes.select("rule_id", F.lit(True).alias("changed")), "rule_id", "left")
        kept = ended.withColumn("valid_to", F.when(F.col("changed") & F.col("valid_to").isNull(), at).otherwise(F.col("valid_to"))).drop("changed")
        store.append_run(changes.withColumn("changed_at", ts_lit(today)), f"{base}/rule_change_log", "changed_at", f"versions__{today.isoformat()}")
        store.replace_versioned(kept.unionByName(new), path)
    changes.unpersist()
    return store.read_versioned(spark, path)
