"""The shipped rule pack for the e-mail sending platform.

Each rule is a name, the tables it reads and a metric built from the generic
builders in :mod:`vigil.operators.checks`. Text codes (status, mode, reason,
notification type) compare trimmed and case-insensitively; addresses compare
trimmed and lower-cased. Every stored row counts, replayed copies included.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions import as_datetime, count_where, norm, on_day, ts_lit
from vigil.operators import checks as C

# The sixteen platform tables the schema check requires, as named by the platform.
REQUIRED_TABLES = [
    "senders", "send_rules", "send_log", "audit_log", "users", "mail_templates",
    "suppression_list", "suppression_domains", "unsubscribe_tokens", "send_queue",
    "send_queue_log", "email_verify_jobs", "password_reset_tokens", "app_settings",
    "ses_notifications", "rate_limit_log",
]

# The mail platform's tables that a data set always has; a check reports it when one is missing.
PLATFORM_TABLES = (
    "send_log", "mail_senders", "blocked_domains", "suppression_list", "unsubscribe_tokens",
    "send_queue", "send_queue_log", "verify_jobs", "ses_notifications",
)

# Where a platform table is stored under another name in a data set.
PLATFORM_ALIASES = {
    "senders": "mail_senders",
    "suppression_domains": "blocked_domains",
    "email_verify_jobs": "verify_jobs",
}


@dataclass(frozen=True)
class PackRule:
    name: str
    reads: tuple[str, ...]
    metric: Callable[[dt.datetime], C.AggMetric | C.FrameMetric]


def _since(col: str, moment: dt.datetime) -> Column:
    return F.col(col) >= ts_lit(moment)


def _before(col: str, moment: dt.datetime) -> Column:
    return F.col(col) < ts_lit(moment)


def _is(col: str, code: str) -> Column:
    return norm(col) == code


def _true(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(False))


# ------------------------------------------------------------ join and group rules


def _spam_groups(send_log: DataFrame, start: dt.datetime) -> DataFrame:
    return C.group_check(
        send_log,
        [norm("recipient")],
        _is("status", "sent") & _since("sent_at", start),
        {"n": F.count(F.lit(1))},
        F.col("n") > 10,
    )


def _failure_groups(send_log: DataFrame, start: dt.datetime) -> DataFrame:
    return C.group_check(
        send_log,
        [F.col("sender_id")],
        _since("sent_at", start),
        {"n": F.count(F.lit(1)), "f": count_where(_is("status", "failed"))},
        (F.col("n") >= 10) & (F.col("f") / F.col("n") > 0.5),
    )


def sent_since(start: dt.datetime) -> Column:
    return _is("status", "sent") & _since("sent_at", start)


def recipient_domain() -> Column:
    """The domain a send went to; NULL for a recipient that is no address."""
    return F.when(F.col("recipient").contains("@"), norm(F.substring_index(F.col("recipient"), "@", -1)))


def unsubscribed_since(start: dt.datetime) -> Column:
    return _true("used") & _since("created_at", start)


def _suppressed_sends(send_log: DataFrame, suppression: DataFrame, start: dt.datetime) -> DataFrame:
    sends = send_log.where(sent_since(start))
    return C.matching_pairs(sends, norm("recipient"), suppression, norm("email"))


def _blocked_domain_sends(send_log: DataFrame, blocked: DataFrame, start: dt.datetime) -> DataFrame:
    return C.matching_pairs(send_log.where(sent_since(start)), recipient_domain(), blocked, norm("domain"))


def _unconfirmed_unsubscribes(tokens: DataFrame, suppression: DataFrame, start: dt.datetime) -> DataFrame:
    used = tokens.where(unsubscribed_since(start))
    confirmed = suppression.where(_is("reason", "unsubscribe"))
    return C.without_partner(used, norm("email"), confirmed, norm("email"))


def _duplicate_addresses(suppression: DataFrame) -> DataFrame:
    return C.group_check(suppression, [norm("email")], None, {"n": F.count(F.lit(1))}, F.col("n") > 1)


def _log_mismatch(queue: DataFrame, log: DataFrame) -> DataFrame:
    jobs = queue.where(norm("status").isin("running", "done"))
    return C.counter_match(jobs, "id", "sent_count", log, "queue_id", _is("status", "sent"), 5)


def _missing_tables(catalog: DataFrame) -> DataFrame:
    need = catalog.sparkSession.createDataFrame([(n,) for n in REQUIRED_TABLES], "name STRING")
    have = catalog.select(F.col("table_name").alias("name"))
    return need.join(have, "name", "left_anti").agg(F.count(F.lit(1)).alias("result_value"))


# ---------------------------------------------------------------------- the pack


def _rules() -> list[PackRule]:
    R = PackRule
    H = dt.timedelta(hours=1)
    D = dt.timedelta(days=1)
    return [
        # schema
        R("missing_tables", ("information_schema",), lambda a: C.FrameMetric(("information_schema",), _missing_tables)),
        # security
        R("no_active_admin", ("users",), lambda a: C.must_exist("users", _is("role", "admin") & _true("is_active"))),
        R("brute_force_detection", ("audit_log",), lambda a: C.count_cap(
            "audit_log", _is("action", "login_failed") & _since("created_at", a - H), 50)),
        R("orphan_reset_tokens", ("password_reset_tokens",), lambda a: C.count_cap(
            "password_reset_tokens", (F.col("used") == F.lit(False)) & _before("expires_at", a), 1000)),
        R("inactive_users_with_access", ("users",), lambda a: C.row_check(
            "users", _true("is_active") & _before("last_login", a - 90 * D))),
        # send_log
        R("failed_ratio_threshold", ("send_log",), lambda a: C.ratio_cap(
            "send_log", _since("sent_at", a - 24 * H), _is("status", "failed"), 30.0, 10)),
        R("failed_ratio_anomaly", ("send_log",), lambda a: C.daily_metric(
            "send_log", on_day("sent_at", a), _is("status", "failed"))),
        R("null_critical_fields", ("send_log",), lambda a: C.row_check(
            "send_log", F.col("recipient").isNull() | F.col("status").isNull() | F.col("sender_id").isNull())),
        R("spam_risk_same_recipient", ("send_log",), lambda a: C.FrameMetric(
            ("send_log",), _spam_groups, {"start": a - H})),
        R("daily_volume", ("send_log",), lambda a: C.daily_metric("send_log", on_day("sent_at", a))),
        R("freshness", ("send_log",), lambda a: C.stale("send_log", "sent_at", a, 24 * H)),
        # suppression
        R("violation_critical", ("send_log", "suppression_list"), lambda a: C.FrameMetric(
            ("send_log", "suppression_list"), _suppressed_sends, {"start": a - 24 * H})),
        R("daily_growth_anomaly", ("suppression_list",), lambda a: C.daily_metric(
            "suppression_list", on_day("created_at", a))),
        R("unsubscribe_integrity", ("unsubscribe_tokens", "suppression_list"), lambda a: C.FrameMetric(
            ("unsubscribe_tokens", "suppression_list"), _unconfirmed_unsubscribes, {"start": a - 7 * D})),
        R("domain_blacklist_check", ("send_log", "blocked_domains"), lambda a: C.FrameMetric(
            ("send_log", "blocked_domains"), _blocked_domain_sends, {"start": a - 24 * H})),
        # queue
        R("stuck_running", ("send_queue",), lambda a: C.row_check(
            "send_queue",
            _is("status", "running") & _before("started_at", a - 6 * H)
            & ((F.col("total_count") == 0) | (F.col("current_offset") < F.col("total_count"))))),
        R("count_inconsistency", ("send_queue",), lambda a: C.row_check(
            "send_queue",
            _is("status", "done") & (F.col("total_count") > 0)
            & (F.col("total_count") != F.col("sent_count") + F.col("failed_count") + F.col("skipped_count")))),
        R("overdue_pending", ("send_queue",), lambda a: C.row_check(
            "send_queue", _is("status", "pending") & _before("next_run_at", a - dt.timedelta(minutes=30)))),
        R("ab_ratio_invalid", ("send_queue",), lambda a: C.row_check(
            "send_queue", _true("ab_test") & ~F.col("ab_ratio").between(0, 100))),
        R("log_count_mismatch", ("send_queue", "send_queue_log"), lambda a: C.FrameMetric(
            ("send_queue", "send_queue_log"), _log_mismatch)),
        # verify
        R("stuck_jobs", ("verify_jobs",), lambda a: C.row_check(
            "verify_jobs", _is("status", "running") & _before("started_at", a - 12 * H))),
        R("processed_exceeds_total", ("verify_jobs",), lambda a: C.row_check(
            "verify_jobs", (F.col("total_count") > 0) & (F.col("processed_count") > F.col("total_count")))),
        R("low_valid_rate", ("verify_jobs",), lambda a: C.row_check(
            "verify_jobs",
            _is("status", "done") & _since("finished_at", a - 7 * D) & (F.col("total_count") >= 100)
            & (F.try_divide(F.col("valid_count").cast("double"), F.col("total_count")) < 0.20))),
        # senders
        R("no_active_sender", ("mail_senders",), lambda a: C.must_exist("mail_senders", _true("is_active"))),
        R("smtp_incomplete_config", ("mail_senders",), lambda a: C.row_check(
            "mail_senders",
            _true("is_active") & _is("sender_mode", "smtp")
            & (F.col("smtp_server").isNull() | F.col("smtp_port").isNull()
               | F.col("username").isNull() | F.col("password").isNull()))),
        R("ses_incomplete_config", ("mail_senders",), lambda a: C.row_check(
            "mail_senders",
            _true("is_active") & _is("sender_mode", "ses")
            & (F.col("aws_access_key").isNull() | F.col("aws_secret_key").isNull() | F.col("aws_region").isNull()))),
        R("warmup_without_daily_limit", ("mail_senders",), lambda a: C.row_check(
            "mail_senders", _true("is_active") & _true("warmup_enabled") & (F.col("daily_limit") == 0))),
        R("high_failure_rate", ("send_log",), lambda a: C.FrameMetric(
            ("send_log",), _failure_groups, {"start": a - 24 * H})),
        # integrity
        R("send_log_orphan_sender", ("send_log", "mail_senders"), lambda a: C.FrameMetric(
            ("send_log", "mail_senders"),
            lambda s, m: C.orphans(s, "sender_id", m, "id", null_is_orphan=True))),
        R("queue_log_orphan_queue", ("send_queue_log", "send_queue"), lambda a: C.FrameMetric(
            ("send_queue_log", "send_queue"),
            lambda l, q: C.orphans(l, "queue_id", q, "id", null_is_orphan=True))),
        R("duplicate_suppression_email", ("suppression_list",), lambda a: C.FrameMetric(
            ("suppression_list",), _duplicate_addresses)),
        R("ses_orphan_sender", ("ses_notifications", "mail_senders"), lambda a: C.FrameMetric(
            ("ses_notifications", "mail_senders"),
            lambda n, m: C.orphans(n, "sender_id", m, "id", null_is_orphan=False))),
        # freshness and volume
        R("audit_log_stale", ("audit_log",), lambda a: C.stale("audit_log", "created_at", a, 48 * H)),
        R("suppression_list_empty", ("suppression_list",), lambda a: C.must_exist("suppression_list")),
        R("ses_notification_volume", ("ses_notifications",), lambda a: C.daily_metric(
            "ses_notifications", on_day("received_at", a), norm("notif_type").isin("bounce", "complaint"))),
    ]


PACK: dict[str, PackRule] = {r.name: r for r in _rules()}


def metric_for(name: str, as_of) -> C.AggMetric | C.FrameMetric:
    return PACK[name].metric(as_of_datetime(as_of))


def as_of_datetime(as_of) -> dt.datetime:
    return as_datetime(as_of)
