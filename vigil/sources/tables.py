"""Declared schemas and a loader for the monitored platform and the control store.

Every table is read with its declared schema, never inferred, so a renamed or
retyped column fails at analysis time instead of silently changing a verdict.
Tables live as ``<root>/<name>.parquet``; callers may also supply DataFrames
directly, which is how tests and derived inputs plug in.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vigil.sources.files import list_names, path_exists

# Declared column types of every table the engine reads.
SCHEMAS: dict[str, str] = {
    # Monitored e-mail platform.
    "send_log": (
        "id BIGINT, sender_id BIGINT, recipient STRING, status STRING, provider STRING, "
        "error_msg STRING, sent_at TIMESTAMP_NTZ, inserted_at TIMESTAMP_NTZ"
    ),
    "mail_senders": (
        "id BIGINT, sender_name STRING, is_active BOOLEAN, sender_mode STRING, smtp_server STRING, "
        "smtp_port INT, username STRING, password STRING, aws_access_key STRING, "
        "aws_secret_key STRING, aws_region STRING, warmup_enabled BOOLEAN, daily_limit INT"
    ),
    "blocked_domains": "domain STRING, added_at TIMESTAMP_NTZ",
    "suppression_list": "email STRING, reason STRING, created_at TIMESTAMP_NTZ",
    "unsubscribe_tokens": (
        "token STRING, email STRING, used BOOLEAN, created_at TIMESTAMP_NTZ, expires_at TIMESTAMP_NTZ"
    ),
    "send_queue": (
        "id BIGINT, campaign_name STRING, status STRING, created_at TIMESTAMP_NTZ, "
        "started_at TIMESTAMP_NTZ, next_run_at TIMESTAMP_NTZ, total_count BIGINT, "
        "current_offset BIGINT, sent_count BIGINT, failed_count BIGINT, skipped_count BIGINT, "
        "ab_test BOOLEAN, ab_ratio INT"
    ),
    "send_queue_log": "queue_id BIGINT, status STRING, logged_at TIMESTAMP_NTZ",
    "verify_jobs": (
        "id BIGINT, status STRING, started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ, "
        "total_count BIGINT, processed_count BIGINT, valid_count BIGINT"
    ),
    "ses_notifications": (
        "notification_id STRING, sender_id BIGINT, notif_type STRING, recipient STRING, "
        "payload STRING, received_at TIMESTAMP_NTZ"
    ),
    # Platform tables the shipped security and retention checks expect.
    "users": "id BIGINT, role STRING, is_active BOOLEAN, last_login TIMESTAMP_NTZ",
    "audit_log": "id BIGINT, action STRING, created_at TIMESTAMP_NTZ",
    "password_reset_tokens": (
        "token STRING, used BOOLEAN, created_at TIMESTAMP_NTZ, expires_at TIMESTAMP_NTZ"
    ),
    "rate_limit_log": "id BIGINT, hit_at TIMESTAMP_NTZ",
    # Control store.
    "dq_rules": (
        "id BIGINT, rule_name STRING, rule_domain STRING, rule_subdomain STRING, "
        "dataset_name STRING, table_name STRING, check_type STRING, sql_statement STRING, "
        "pre_sql_statement STRING, action STRING, description STRING, anomaly_threshold DOUBLE, "
        "test_flag BOOLEAN, execute_time STRING, active_flag BOOLEAN"
    ),
    "dq_results": (
        "execution_id STRING, suite STRING, task STRING, run_id STRING, retry INT, "
        "run_date TIMESTAMP_NTZ, rule_id BIGINT, rule_domain STRING, rule_subdomain STRING, "
        "dataset_name STRING, table_name STRING, check_type STRING, sql_statement STRING, "
        "action STRING, result_value DOUBLE, result_status STRING, error_detail STRING, "
        "baseline_mean DOUBLE, baseline_std DOUBLE, z_score DOUBLE, sample_count BIGINT"
    ),
    "anomaly_feedback": (
        "execution_id STRING, rule_id BIGINT, detected_at TIMESTAMP_NTZ, was_true_anomaly BOOLEAN, "
        "result_value DOUBLE, z_score DOUBLE, baseline_mean DOUBLE, baseline_std DOUBLE, "
        "reviewed_by STRING, reviewed_at TIMESTAMP_NTZ"
    ),
}


def schema_of(name: str) -> StructType:
    """The declared schema of a known table as a StructType."""
    return StructType.fromDDL(SCHEMAS[name])


class Tables:
    """Named access to the tables of one data set.

    ``Tables(spark, root)`` reads ``<root>/<name>.parquet`` with the declared schema.
    ``frames`` supplies or overrides tables with ready DataFrames.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name!r} has no storage location")
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def exists(self, name: str) -> bool:
        if name in self._frames:
            return True
        if self.root is None:
            return False
        return path_exists(self.spark, self.path(name))

    def names(self) -> list[str]:
        """Names of all tables present in this data set."""
        found = set(self._frames)
        if self.root is not None:
            for entry in list_names(self.spark, self.root):
                if entry.endswith(".parquet"):
                    found.add(entry[: -len(".parquet")])
        return sorted(found)

    def get(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy of this data set with some tables replaced."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)

    def register_views(self, names: list[str] | None = None) -> list[str]:
        """Register tables as temporary views under their names, for SQL rules."""
        registered = []
        for name in names or self.names():
            self.get(name).createOrReplaceTempView(name)
            registered.append(name)
        return registered
