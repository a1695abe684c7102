"""Landing and streaming jobs over the platform's send log and provider callbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import norm
from vigil.operators import store
from vigil.session import store_for
from vigil.sources.tables import SCHEMAS
from vigil.streaming.merge import KeyedMerge, read_or_empty, run_stream, source_glob

SEND_LOG_COLUMNS = ["id", "sender_id", "recipient", "status", "provider", "error_msg", "sent_at", "inserted_at"]

# JSON shape of a provider callback, as far as the engine reads it.
PAYLOAD_SCHEMA = "notificationType: STRING, mail: STRUCT<destination: ARRAY<STRING>>"


LANDED_SENDS = SCHEMAS["send_log"] + ", month DATE"
LANDED_NOTIFICATIONS = (
    "notification_id STRING, sender_id BIGINT, notif_type STRING, recipient STRING, received_at TIMESTAMP_NTZ, "
    "payload_type STRING, destination ARRAY<STRING>, received_day DATE"
)
HOURLY_SENDS = "sender_id BIGINT, hour TIMESTAMP_NTZ, sends BIGINT, sent BIGINT, failed BIGINT, skipped BIGINT, other BIGINT, day DATE"
BURSTS = "recipient_key STRING, hour TIMESTAMP_NTZ, sends BIGINT, day DATE"
DAILY_RATES = (
    "sender_id BIGINT, notifications BIGINT, deliveries BIGINT, bounces BIGINT, complaints BIGINT, "
    "bounce_rate DOUBLE, complaint_rate DOUBLE, day DATE"
)


# ------------------------------------------------------------------ landing


def _clean_sends(batch: DataFrame):
    ok = batch.where(F.col("sent_at").isNotNull())
    rejected = batch.where(F.col("sent_at").isNull()).withColumn("reject_reason", F.lit("sent_at is NULL"))
    return ok, rejected


def land_send_log(spark: SparkSession, source: str, base: str, max_files: int | None = None) -> DataFrame:
    """Land send-log files into a deduplicated, month-partitioned table; resumable."""
    merge = KeyedMerge(
        spark, f"{base}/landed/send_log", ["id"], "month", F.trunc("sent_at", "month"),
        clean=_clean_sends, quarantine_path=f"{base}/quarantine/send_log",
    )
    run_stream(spark, source, SCHEMAS["send_log"], merge, f"{base}/checkpoints/send_log_landing", max_files)
    return read_or_empty(spark, merge.landed_path, LANDED_SENDS).select(*SEND_LOG_COLUMNS, "month")


def send_log_landing(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Land the data set's send log: rejects quarantined, one row per id, by month."""
    base = store_for(spark, root, store_path)
    return land_send_log(spark, source_glob(spark, root, "send_log"), base)


def _parse_notifications(batch: DataFrame):
    # In brackets, text after the object breaks the JSON too; the strict parser decides what is valid.
    listed = F.concat(F.lit("["), F.col("payload"), F.lit("]"))
    objects = F.from_json(listed, f"ARRAY<STRUCT<{PAYLOAD_SCHEMA}>>", {"allowSingleQuotes": "false"})
    payload = F.when(F.try_parse_json(listed).isNotNull() & (F.size(objects) == 1), F.get(objects, F.lit(0)))
    parsed = batch.withColumn("_p", payload).select(
        "notification_id", "sender_id", "notif_type", "recipient", "received_at",
        F.to_date("received_at").alias("received_day"),
        F.col("_p.notificationType").alias("payload_type"),
        F.col("_p.mail.destination").alias("destination"),
    )
    return parsed, None


NOTIFICATION_COLUMNS = [
    "notification_id", "sender_id", "notif_type", "recipient", "received_at", "received_day",
    "payload_type", "destination",
]


def land_notifications(spark: SparkSession, source: str, base: str, max_files: int | None = None) -> DataFrame:
    merge = KeyedMerge(
        spark, f"{base}/landed/ses_notifications", ["notification_id"], "received_day", F.col("received_day"),
        clean=_parse_notifications,
    )
    run_stream(spark, source, SCHEMAS["ses_notifications"], merge, f"{base}/checkpoints/notification_landing", max_files)
    return read_or_empty(spark, merge.landed_path, LANDED_NOTIFICATIONS).select(*NOTIFICATION_COLUMNS)


def notification_landing(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Land provider notifications: payload parsed, replays merged away, by received day."""
    base = store_for(spark, root, store_path)
    return land_notifications(spark, source_glob(spark, root, "ses_notifications"), base)


# ------------------------------------------------------------------ streaming aggregates


def hourly_send_stats(rows: DataFrame) -> DataFrame:
    """Per sender and hour of sent_at: sends and counts by normalised status."""
    status = norm("status")
    return rows.groupBy("day", "sender_id", F.date_trunc("hour", "sent_at").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("sends"),
        F.count_if(status == "sent").alias("sent"),
        F.count_if(status == "failed").alias("failed"),
        F.count_if(status == "skipped").alias("skipped"),
        F.count_if(F.coalesce(~status.isin("sent", "failed", "skipped"), F.lit(True))).alias("other"),
    )


def _sends_with_time(batch: DataFrame):
    return batch.where(F.col("sent_at").isNotNull()), None


def stream_send_stats(spark: SparkSession, source: str, base: str, max_files: int | None = None) -> DataFrame:
    merge = KeyedMerge(
        spark, f"{base}/streams/send_stats/rows", ["id"], "day", F.to_date("sent_at"),
        clean=_sends_with_time, aggregate=hourly_send_stats, aggregate_path=f"{base}/streams/send_stats/hourly",
    )
    run_stream(spark, source, SCHEMAS["send_log"], merge, f"{base}/checkpoints/send_stats", max_files)
    return read_or_empty(spark, f"{base}/streams/send_stats/hourly", HOURLY_SENDS).select(
        "sender_id", "hour", "sends", "sent", "failed", "skipped", "other"
    )


def send_stats_stream(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Per-sender hourly send counts by status, robust to late and replayed rows."""
    return stream_send_stats(spark, source_glob(spark, root, "send_log"), store_for(spark, root, store_path))


BURST_LIMIT = 10
ALERT_SCHEMA = "recipient_key STRING, hour TIMESTAMP_NTZ, sends_at_alert BIGINT, _epoch BIGINT"


def _burst_rows(batch: DataFrame):
    ok = batch.where((norm("status") == "sent") & F.col("recipient").isNotNull() & F.col("sent_at").isNotNull())
    return ok.select("id", norm("recipient").alias("recipient_key"), "sent_at"), None


def burst_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", "recipient_key", F.date_trunc("hour", "sent_at").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("sends")
    )


def stream_spam_bursts(spark: SparkSession, source: str, base: str, max_files: int | None = None) -> DataFrame:
    """Recipients sent more than 10 messages in one clock hour.

    Counts per (recipient, hour) are recomputed for touched days; an alert is
    appended to the alert log the first time its window crosses the limit, and
    the log's anti-join on (recipient, hour) keeps a restart from repeating it.
    """
    counts_path = f"{base}/streams/spam_bursts/counts"
    alerts_path = f"{base}/streams/spam_bursts/alerts"

    def aggregate(rows: DataFrame) -> DataFrame:
        return burst_counts(rows)

    merge = KeyedMerge(
        spark, f"{base}/streams/spam_bursts/rows", ["id"], "day", F.to_date("sent_at"),
        clean=_burst_rows, aggregate=aggregate, aggregate_path=counts_path,
    )
    original = merge.process

    def process(batch: DataFrame, epoch_id: int) -> list:
        touched = original(batch, epoch_id)
        if not touched:
            return touched
        crossing = merge.within(spark.read.parquet(counts_path), touched).where(F.col("sends") > BURST_LIMIT)
        earlier = store.read_parquet(spark, alerts_path, ALERT_SCHEMA)
        if earlier is not None:
            first = F.lit(min(touched)).cast("timestamp_ntz")
            earlier = earlier.where((F.col("_epoch") != epoch_id) & (F.col("hour") >= first))
            crossing = crossing.join(earlier.select("recipient_key", "hour"), ["recipient_key", "hour"], "left_anti")
        (crossing.select("recipient_key", "hour", F.col("sends").alias("sends_at_alert"))
         .withColumn("_epoch", F.lit(epoch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_epoch").parquet(alerts_path))
        return touched

    merge.process = process
    run_stream(spark, source, SCHEMAS["send_log"], merge, f"{base}/checkpoints/spam_bursts", max_files)
    return read_or_empty(spark, counts_path, BURSTS).where(F.col("sends") > BURST_LIMIT).select("recipient_key", "hour", "sends")


def spam_burst_stream(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Streaming detection of recipients sent more than 10 messages within one clock hour."""
    return stream_spam_bursts(spark, source_glob(spark, root, "send_log"), store_for(spark, root, store_path))


def daily_notification_rates(rows: DataFrame) -> DataFrame:
    kind = F.lower(F.col("notif_type"))
    agg = rows.groupBy("day", "sender_id").agg(
        F.count(F.lit(1)).alias("notifications"),
        F.count_if(kind == "delivery").alias("deliveries"),
        F.count_if(kind == "bounce").alias("bounces"),
        F.count_if(kind == "complaint").alias("complaints"),
    )
    return agg.withColumn("bounce_rate", F.round(F.col("bounces") * 100.0 / F.col("notifications"), 2)).withColumn(
        "complaint_rate", F.round(F.col("complaints") * 100.0 / F.col("notifications"), 2)
    )


def stream_notification_rates(spark: SparkSession, source: str, base: str, max_files: int | None = None) -> DataFrame:
    merge = KeyedMerge(
        spark, f"{base}/streams/notification_rates/rows", ["notification_id"], "day", F.to_date("received_at"),
        aggregate=daily_notification_rates, aggregate_path=f"{base}/streams/notification_rates/daily",
    )
    run_stream(spark, source, SCHEMAS["ses_notifications"], merge, f"{base}/checkpoints/notification_rates", max_files)
    return read_or_empty(spark, f"{base}/streams/notification_rates/daily", DAILY_RATES).select(
        "sender_id", "day", "notifications", "deliveries", "bounces", "complaints", "bounce_rate", "complaint_rate"
    )


def notification_rate_stream(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Daily delivery, bounce and complaint counts and rates per sender, from provider callbacks."""
    return stream_notification_rates(spark, source_glob(spark, root, "ses_notifications"), store_for(spark, root, store_path))
