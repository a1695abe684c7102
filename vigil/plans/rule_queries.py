"""One query per shipped check: the check's value over a data set as a one-row DataFrame.

Each function takes the session, the folder holding the tables and the clock, and
returns ``result_value`` (a double; the rule fails when it is above 0). They share
the builders of the rule pack, so a check measured here and inside the daily run is
the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.functions import DEFAULT_AS_OF
from vigil.plans.mail_pack import PACK, as_of_datetime
from vigil.sources import Tables


def check_value(tables: Tables, name: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The value of the pack rule ``name`` as a lazy one-row DataFrame."""
    metric = PACK[name].metric(as_of_datetime(as_of))
    if hasattr(metric, "table"):
        return metric.frame(tables.get(metric.table))
    return metric.frame(*[tables.get(t) for t in metric.tables])


def ab_ratio_invalid(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """A/B test jobs whose split ratio lies outside 0..100."""
    return check_value(Tables(spark, root), "ab_ratio_invalid", as_of)


def count_inconsistency(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Finished jobs with a total whose sent, failed and skipped counters do not add up to it."""
    return check_value(Tables(spark, root), "count_inconsistency", as_of)


def daily_growth_anomaly(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Suppressions created on the day of ``as_of``; the series its anomaly detector scores."""
    return check_value(Tables(spark, root), "daily_growth_anomaly", as_of)


def daily_volume(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sends on the day of ``as_of``; the series its anomaly detector scores."""
    return check_value(Tables(spark, root), "daily_volume", as_of)


def domain_blacklist_check(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sent rows of the last 24 hours to a blocked recipient domain, counted as (send, listing) pairs."""
    return check_value(Tables(spark, root), "domain_blacklist_check", as_of)


def duplicate_suppression_email(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Addresses listed more than once in the suppression list (trimmed, case-insensitive)."""
    return check_value(Tables(spark, root), "duplicate_suppression_email", as_of)


def failed_ratio_anomaly(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Failed sends on the day of ``as_of``; the series its anomaly detector scores."""
    return check_value(Tables(spark, root), "failed_ratio_anomaly", as_of)


def failed_ratio_threshold(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Failed percentage of the last 24 hours when above 30% with at least 10 sends, else 0."""
    return check_value(Tables(spark, root), "failed_ratio_threshold", as_of)


def freshness(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """1 when the newest send is older than 24 hours or there is none, else 0."""
    return check_value(Tables(spark, root), "freshness", as_of)


def high_failure_rate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Senders with at least 10 sends in the last 24 hours of which more than half failed."""
    return check_value(Tables(spark, root), "high_failure_rate", as_of)


def log_count_mismatch(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Running or finished jobs whose sent counter differs by more than 5 from their sent log rows."""
    return check_value(Tables(spark, root), "log_count_mismatch", as_of)


def low_valid_rate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Jobs finished in the last 7 days with at least 100 addresses and under 20% valid."""
    return check_value(Tables(spark, root), "low_valid_rate", as_of)


def no_active_sender(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """1 when no sender is active, else 0."""
    return check_value(Tables(spark, root), "no_active_sender", as_of)


def null_critical_fields(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sends missing the recipient, the status or the sender."""
    return check_value(Tables(spark, root), "null_critical_fields", as_of)


def overdue_pending(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pending jobs whose next run is more than 30 minutes overdue."""
    return check_value(Tables(spark, root), "overdue_pending", as_of)


def processed_exceeds_total(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Verification jobs that processed more addresses than they hold."""
    return check_value(Tables(spark, root), "processed_exceeds_total", as_of)


def queue_log_orphan_queue(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Queue-log rows whose job does not exist; a NULL job counts."""
    return check_value(Tables(spark, root), "queue_log_orphan_queue", as_of)


def send_log_orphan_sender(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sends whose sender does not exist; a NULL sender counts."""
    return check_value(Tables(spark, root), "send_log_orphan_sender", as_of)


def ses_incomplete_config(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active SES senders missing an access key, a secret or a region."""
    return check_value(Tables(spark, root), "ses_incomplete_config", as_of)


def ses_notification_volume(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bounces and complaints received on the day of ``as_of``; the series its anomaly detector scores."""
    return check_value(Tables(spark, root), "ses_notification_volume", as_of)


def ses_orphan_sender(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Provider notifications naming a sender that does not exist; NULL senders are ignored."""
    return check_value(Tables(spark, root), "ses_orphan_sender", as_of)


def smtp_incomplete_config(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active SMTP senders missing a server, a port, a user or a password."""
    return check_value(Tables(spark, root), "smtp_incomplete_config", as_of)


def spam_risk_same_recipient(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recipients sent more than 10 messages in the last hour."""
    return check_value(Tables(spark, root), "spam_risk_same_recipient", as_of)


def stuck_jobs(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Verification jobs running for more than 12 hours."""
    return check_value(Tables(spark, root), "stuck_jobs", as_of)


def stuck_running(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Queue jobs running for over 6 hours that have not worked through their list."""
    return check_value(Tables(spark, root), "stuck_running", as_of)


def suppression_list_empty(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """1 when the suppression list is empty, else 0."""
    return check_value(Tables(spark, root), "suppression_list_empty", as_of)


def unsubscribe_integrity(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tokens used in the last 7 days whose address was never suppressed for unsubscribing."""
    return check_value(Tables(spark, root), "unsubscribe_integrity", as_of)


def violation_critical(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sent rows of the last 24 hours to suppressed addresses, counted as (send, listing) pairs."""
    return check_value(Tables(spark, root), "violation_critical", as_of)


def warmup_without_daily_limit(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active warm-up senders whose daily limit is 0."""
    return check_value(Tables(spark, root), "warmup_without_daily_limit", as_of)
