"""Setting bad rows aside: every stored row that breaks a shipped row check, with all the checks it breaks.

Checks of a single row are conditions on its columns. Checks against another table are worked out on keys first: the
keys that break the check are found among the distinct ones, and rows are then marked by them, so that whole rows
meet only keys that are bad.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import DEFAULT_AS_OF, as_datetime, norm
from vigil.operators import store
from vigil.operators.suite import DEFAULT_PARALLELISM
from vigil.plans.mail_pack import metric_for, recipient_domain, sent_since, unsubscribed_since
from vigil.session import store_for
from vigil.sources import Tables

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = "table_name STRING, row_key STRING, row_count BIGINT, broken_checks ARRAY<STRING>"

#: Tasks that the rows of one key are dealt to. Rows without a key are dealt to all.
SHARES = 32

#: Checks that look at nothing but the row itself.
ROW_CHECKS = {
    "send_log": ["null_critical_fields"],
    "send_queue": ["stuck_running", "count_inconsistency", "overdue_pending", "ab_ratio_invalid"],
    "verify_jobs": ["stuck_jobs", "processed_exceeds_total", "low_valid_rate"],
    "mail_senders": ["smtp_incomplete_config", "ses_incomplete_config", "warmup_without_daily_limit"],
}


@dataclass(frozen=True)
class KeyCheck:
    """Rows of ``table`` break the check if their ``key`` is among the keys that ``bad`` finds.

    ``key`` is NULL for rows that the check doesn't cover. ``bad`` takes the table's distinct keys, in a column ``key``.
    """

    table: str
    key: Column
    bad: Callable[[DataFrame], DataFrame]


def _key_checks(t: Tables, as_of: dt.datetime) -> dict[str, KeyCheck]:
    day, week = as_of - dt.timedelta(days=1), as_of - dt.timedelta(days=7)

    def among(table: str, key: Column, where: Column | None = None) -> Callable[[DataFrame], DataFrame]:
        return lambda keys: keys.join(_held(t, table, key, where), F.col("key.value") == F.col("held"), "left_semi")

    def missing(table: str, key: Column, where: Column | None = None) -> Callable[[DataFrame], DataFrame]:
        return lambda keys: keys.join(_held(t, table, key, where), F.col("key.value") == F.col("held"), "left_anti")

    def miscounted(keys: DataFrame) -> DataFrame:
        sent = t.send_queue_log.where(norm("status") == "sent").groupBy(F.col("queue_id").alias("held")).agg(F.count("*").alias("n"))
        return keys.join(sent, F.col("key.value") == F.col("held"), "left").where(F.abs(F.col("key.counted") - F.coalesce("n", F.lit(0))) > 5).select("key")

    value = lambda column: F.struct(column.alias("value"))
    jobs = F.when(norm("status").isin("running", "done"), F.struct(F.col("id").alias("value"), F.col("sent_count").alias("counted")))
    return {
        "send_log_orphan_sender": KeyCheck("send_log", value(F.col("sender_id")), missing("mail_senders", F.col("id"))),
        "violation_critical": KeyCheck("send_log", F.when(sent_since(day), value(norm("recipient"))), among("suppression_list", norm("email"))),
        "domain_blacklist_check": KeyCheck("send_log", F.when(sent_since(day), value(recipient_domain())), among("blocked_domains", norm("domain"))),
        "log_count_mismatch": KeyCheck("send_queue", jobs, miscounted),
        "queue_log_orphan_queue": KeyCheck("send_queue_log", value(F.col("queue_id")), missing("send_queue", F.col("id"))),
        "ses_orphan_sender": KeyCheck("ses_notifications", F.when(F.col("sender_id").isNotNull(), value(F.col("sender_id"))), missing("mail_senders", F.col("id"))),
        "unsubscribe_integrity": KeyCheck("unsubscribe_tokens", F.when(unsubscribed_since(week), value(norm("email"))), missing("suppression_list", norm("email"), norm("reason") == "unsubscribe")),
    }


def _held(t: Tables, table: str, key: Column, where: Column | None) -> DataFrame:
    rows = t.get(table) if where is None else t.get(table).where(where)
    return rows.select(key.alias("held")).where("held IS NOT NULL").distinct()


def bad_rows(rows: DataFrame, row_checks: dict[str, Column], key_checks: dict[str, KeyCheck]) -> DataFrame:
    """The rows that break a check, with all their columns in ``row``, and ``broken_checks``, the names in order."""
    named = lambda name, holds: F.when(holds, F.lit(name))
    marked = rows.select(
        F.struct("*").alias("row"), F.array(*(named(n, bad) for n, bad in row_checks.items())).cast("array<string>").alias("broken"),
        *(check.key.alias(name) for name, check in key_checks.items()),
    )
    for name, check in key_checks.items():
        # Bad keys are few next to the rows, so each goes to several tasks, and no task gets all rows of a frequent key.
        spread = F.when(F.col(name).isNull(), F.xxhash64("row")).otherwise(F.pmod(F.xxhash64("row"), F.lit(SHARES)))
        keys = rows.select(check.key.alias("key")).where("key IS NOT NULL").distinct()
        found = check.bad(keys).select(F.col("key").alias("bad_key"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("bad_share"))
        marked = marked.withColumn("share", spread)
        marked = marked.join(found, (F.col(name) == F.col("bad_key")) & (F.col("share") == F.col("bad_share").cast("long")), "left")
        marked = marked.withColumn("broken", F.array_append("broken", named(name, F.col("bad_key").isNotNull()))).drop("bad_key", "bad_share", "share")
    return marked.select("row", F.array_sort(F.array_compact("broken")).alias("broken_checks")).where(F.size("broken_checks") > 0)


def _set_aside(t: Tables, table: str, as_of: dt.datetime, path: str) -> DataFrame | None:
    """Store the table's bad rows and return them as stored. Checks that can't be evaluated are left out and logged."""
    keyed = {n: c for n, c in _key_checks(t, as_of).items() if c.table == table}
    names = [*ROW_CHECKS.get(table, []), *keyed]

    def found(chosen: list[str]) -> DataFrame:
        alone = {n: metric_for(n, as_of).bad for n in chosen if n not in keyed}
        return bad_rows(t.get(table), alone, {n: keyed[n] for n in chosen if n in keyed})

    def works(name: str) -> bool:
        try:
            found([name]).write.format("noop").mode("overwrite").save()
        except Exception:
            log.exception("check %s can't be evaluated", name)
            return False
        return True

    try:
        version = store.replace_versioned(found(names), path)
    except Exception:
        log.exception("the checks of %s can't be evaluated together", table)
        names = [n for n in names if works(n)]
        if not names:
            return None
        version = store.replace_versioned(found(names), path)
    return t.spark.read.parquet(f"{path}/v={version}")


def bad_row_quarantine(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store_path: str | None = None) -> DataFrame:
    """Bad rows per table and value of its first column, with the checks they break.

    The rows themselves are stored under ``quarantine`` in the store, one table for each checked one: ``row`` with all columns, and
    ``broken_checks``. The checked tables stay as they are. A new call stores a new version.
    """
    t, moment, base = Tables(spark, root), as_datetime(as_of), f"{store_for(spark, root, store_path)}/quarantine"
    tables = list(dict.fromkeys([*ROW_CHECKS, *(c.table for c in _key_checks(t, moment).values())]))
    with ThreadPoolExecutor(DEFAULT_PARALLELISM) as pool:
        stored = dict(zip(tables, pool.map(lambda table: _set_aside(t, table, moment, f"{base}/{table}"), tables), strict=True))
    parts = []
    for table, rows in stored.items():
        if rows is None:
            continue
        key = rows.schema["row"].dataType.names[0]
        names = F.array_sort(F.array_distinct(F.flatten(F.collect_set("broken_checks"))))
        kept = rows.groupBy(F.col("row")[key].cast("string").alias("row_key")).agg(F.count("*").alias("row_count"), names.alias("broken_checks"))
        parts.append(kept.select(F.lit(table).alias("table_name"), "row_key", "row_count", "broken_checks"))
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], SUMMARY_SCHEMA))
