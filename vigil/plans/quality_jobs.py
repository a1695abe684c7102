"""Jobs for reconciliation, profiling and distribution checks over a data set.

The shipped specifications are data: reconciliation specs pair two Spark SQL
queries over the data set's tables; profile and distribution specs name a
table, a column and thresholds. Runs store their verdicts in the engine's store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import DEFAULT_AS_OF, as_datetime, norm, ts_lit
from vigil.operators import distribution as D
from vigil.operators import profile as P
from vigil.operators import reconcile as V
from vigil.operators import store
from vigil.operators.routing import channel
from vigil.session import store_for
from vigil.sources import Tables

H24 = dt.timedelta(hours=24)


def _t(spark, root) -> Tables:
    return Tables(spark, root)


def _since(col: str, moment: dt.datetime):
    return F.col(col) >= ts_lit(moment)


# ------------------------------------------------------------------ reconciliation


def _recent_sends(t: Tables, as_of) -> DataFrame:
    return t.send_log.where(_since("sent_at", as_datetime(as_of) - H24))


def reconcile_count(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows of the last 24 hours of sends against their distinct ids (replays show up)."""
    sends = _recent_sends(_t(spark, root), as_of)
    return V.reconcile_count(sends, sends.select("id").distinct())


def _active_jobs(t: Tables) -> DataFrame:
    return t.send_queue.where(norm("status").isin("running", "done"))


def reconcile_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sent counters of running and finished jobs against their sent log rows."""
    t = _t(spark, root)
    jobs = _active_jobs(t)
    logged = t.send_queue_log.where(norm("status") == "sent").join(
        jobs.select(F.col("id").alias("queue_id")).distinct(), "queue_id", "left_semi"
    )
    return V.reconcile_sum(jobs.select("sent_count"), logged.select(F.lit(1).alias("one")))


def _provider_pair(t: Tables, as_of) -> tuple[DataFrame, DataFrame]:
    from vigil.functions import on_day

    day = as_datetime(as_of)
    sent = t.send_log.where(
        (norm("provider") == "ses") & (norm("status") == "sent") & on_day("sent_at", day)
    ).agg(F.count(F.lit(1)).alias("n"))
    delivered = t.ses_notifications.where(
        (F.lower(F.col("notif_type")) == "delivery") & on_day("received_at", day)
    ).agg(F.count(F.lit(1)).alias("n"))
    return sent, delivered


def reconcile_tolerance(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, pct: float = 0.0) -> DataFrame:
    """Today's SES sends against today's SES delivery callbacks, within ``pct`` percent."""
    sent, delivered = _provider_pair(_t(spark, root), as_of)
    return V.reconcile_tolerance(sent, delivered, pct)


def reconcile_exact(spark: SparkSession, root: str) -> DataFrame:
    """Suppressed addresses against their distinct values: the surplus is the duplicates."""
    emails = _t(spark, root).suppression_list.select(norm("email").alias("email"))
    return V.reconcile_exact(emails, emails.distinct())


# Shipped reconciliation specs: (id, domain, comparison, tolerance %, action, source SQL, target SQL).
RECONCILIATION_SPECS = [
    (1, "send_log", "count", None, "warn",
     "SELECT * FROM send_log WHERE sent_at >= :as_of - INTERVAL 24 HOURS",
     "SELECT DISTINCT id FROM send_log WHERE sent_at >= :as_of - INTERVAL 24 HOURS"),
    (2, "queue", "sum", None, "warn",
     "SELECT sent_count FROM send_queue WHERE lower(trim(status)) IN ('running', 'done')",
     "SELECT 1 AS one FROM send_queue_log l WHERE lower(trim(l.status)) = 'sent' AND l.queue_id IN "
     "(SELECT id FROM send_queue WHERE lower(trim(status)) IN ('running', 'done'))"),
    (3, "ses", "tolerance", 5.0, "warn",
     "SELECT count(*) FROM send_log WHERE lower(trim(provider)) = 'ses' AND lower(trim(status)) = 'sent' "
     "AND to_date(sent_at) = to_date(:as_of)",
     "SELECT count(*) FROM ses_notifications WHERE lower(notif_type) = 'delivery' "
     "AND to_date(received_at) = to_date(:as_of)"),
    (4, "suppression", "exact", None, "fail",
     "SELECT lower(trim(email)) FROM suppression_list",
     "SELECT DISTINCT lower(trim(email)) FROM suppression_list"),
]

RECON_COLUMNS = "spec_id INT, validation_domain STRING, comparison_type STRING, source_result STRING, " \
    "target_result STRING, result_status STRING, diff_detail STRING, action STRING"


def run_reconciliations(t: Tables, specs, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run each spec's two queries, compare them and route the verdict; an error is an Error row."""
    spark = t.spark
    t.register_views([n for n in t.names() if n in {"send_log", "send_queue", "send_queue_log",
                                                     "ses_notifications", "suppression_list", "mail_senders",
                                                     "unsubscribe_tokens", "verify_jobs", "blocked_domains"}])
    moment = as_datetime(as_of)
    parts = []
    for spec_id, domain, kind, tolerance, action, source_sql, target_sql in specs:
        meta = [F.lit(spec_id).cast("int").alias("spec_id"), F.lit(domain).alias("validation_domain"),
                F.lit(kind).alias("comparison_type")]
        try:
            args = {"as_of": moment}
            src = spark.sql(source_sql, args=args) if ":as_of" in source_sql else spark.sql(source_sql)
            tgt = spark.sql(target_sql, args=args) if ":as_of" in target_sql else spark.sql(target_sql)
            part = V.compare(src, tgt, kind, tolerance).select(*meta, "*")
        except Exception as exc:
            part = spark.createDataFrame(
                [(spec_id, domain, kind, None, None, "Error", str(exc).splitlines()[0][:2000], action)],
                RECON_COLUMNS,
            ).drop("action")
        parts.append(part.withColumn("action", F.lit(action)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("channel", channel(F.col("result_status"), F.col("action"), F.lit(False)))


def reconciliation_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store_path: str | None = None) -> DataFrame:
    """Run the shipped reconciliation specs and record their verdicts (previews cut to 2,000 chars)."""
    moment = as_datetime(as_of)
    verdicts = run_reconciliations(_t(spark, root), RECONCILIATION_SPECS, moment).cache()
    rows = verdicts.select(
        "*", ts_lit(moment).alias("run_date"),
        F.substring("source_result", 1, 2000).alias("source_preview"),
        F.substring("target_result", 1, 2000).alias("target_preview"),
    )
    store.append_run(rows, f"{store_for(spark, root, store_path)}/reconciliation_results", "run_date",
                     "reconcile__" + moment.isoformat())
    return verdicts


# ------------------------------------------------------------------ profiling


def _profiled(t: Tables, table: str, kinds) -> tuple[DataFrame, list[str]]:
    df = t.get(table)
    return df, P.columns_of_kind(df, *kinds)


def profile_completeness(spark: SparkSession, root: str, table: str = "send_log") -> DataFrame:
    """Per column: rows, NULLs, exact distinct count and both rates."""
    return P.completeness(_t(spark, root).get(table))


def profile_numeric(spark: SparkSession, root: str, table: str = "send_log") -> DataFrame:
    """Per numeric column: min, max, mean and population standard deviation."""
    df, cols = _profiled(_t(spark, root), table, ["numeric"])
    return P.column_profile(df, cols, distinct=False).select(
        "column_name", "min_value", "max_value", "mean_value", "std_value"
    )


def profile_quartiles(spark: SparkSession, root: str, table: str = "send_log") -> DataFrame:
    """Per numeric column: exact quartiles by percent rank."""
    df, cols = _profiled(_t(spark, root), table, ["numeric"])
    return P.exact_quartiles(df, cols)


def approx_profile_quartiles(spark: SparkSession, root: str, table: str = "send_queue") -> DataFrame:
    """Per numeric column: approximate quartiles for tables too large for exact ranks."""
    df, cols = _profiled(_t(spark, root), table, ["numeric"])
    return P.approx_quartiles(df, cols)


def profile_text(spark: SparkSession, root: str, table: str = "send_log") -> DataFrame:
    """Per text column: shortest, longest and mean length in bytes."""
    df, cols = _profiled(_t(spark, root), table, ["text"])
    return P.column_profile(df, cols, distinct=False).select("column_name", "min_length", "max_length", "avg_length")


def profile_datetime(spark: SparkSession, root: str, table: str = "send_log") -> DataFrame:
    """Per timestamp column: earliest, latest and calendar days between them."""
    df, cols = _profiled(_t(spark, root), table, ["datetime"])
    return P.column_profile(df, cols, distinct=False).select("column_name", "min_date", "max_date", "date_range_days")


def profile_top_values(spark: SparkSession, root: str, table: str = "send_log", k: int = 5) -> DataFrame:
    """Per text or boolean column: the most frequent non-NULL values with their counts."""
    df, cols = _profiled(_t(spark, root), table, ["text", "categorical"])
    return P.top_values(df, cols, k)


def profile_run(spark: SparkSession, root: str, table: str = "send_log", as_of=DEFAULT_AS_OF,
                store_path: str | None = None) -> DataFrame:
    """Profile every column of a table and append the profile to the history, by month.

    A column that can't be profiled is reported without statistics, with an error in the stored history; the
    other columns are unaffected.
    """
    profile = P.isolated_profile(_t(spark, root).get(table))
    moment = as_datetime(as_of)
    stored = profile.withColumn("table_name", F.lit(table)).withColumn("collected_at", ts_lit(moment))
    path = f"{store_for(spark, root, store_path)}/column_profiles"
    key = f"profile__{table}__{moment.isoformat()}"
    store.append_run(stored, path, "collected_at", key)
    stored_run = store.read_run(spark, path, key, moment.date().replace(day=1))
    if stored_run is None:
        stored_run = spark.read.parquet(path).where(F.col("run_key") == key)
    return stored_run.where(F.col("table_name") == table).select(*P.RUN_COLUMNS)


# Shipped NULL-rate limits: (table, column, maximum NULL rate).
PROFILE_SPECS = [
    ("send_log", "recipient", 0.001), ("send_log", "status", 0.0), ("send_log", "sender_id", 0.0),
    ("send_log", "provider", 0.05), ("suppression_list", "email", 0.0), ("suppression_list", "reason", 0.0),
    ("mail_senders", "sender_mode", 0.0), ("mail_senders", "daily_limit", 0.0),
    ("send_queue", "status", 0.0), ("send_queue", "sent_count", 0.0),
]


def profile_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Warn on profiled columns whose NULL rate exceeds the allowed maximum; never fails a run."""
    t = _t(spark, root)
    parts = []
    for table in dict.fromkeys(s[0] for s in PROFILE_SPECS):
        cols = [(c, m) for tb, c, m in PROFILE_SPECS if tb == table]
        rates = P.null_rates(t.get(table), [c for c, _ in cols])
        limits = spark.createDataFrame(cols, "column_name STRING, max_null_rate DOUBLE")
        parts.append(rates.join(F.broadcast(limits), "column_name").withColumn("table_name", F.lit(table)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("null_rate") > F.col("max_null_rate")).select(
        "table_name", "column_name", "null_rate", "max_null_rate", F.lit("warn").alias("level")
    )


# ------------------------------------------------------------------ distributions


STATUS_BANDS = [("sent", 60, 98), ("failed", 1, 30), ("skipped", 1, 40)]
PROVIDER_BANDS = [("smtp", 0, 100), ("ses", 0, 100), ("api", 0, 100)]
NOTIFICATION_BANDS = [("Delivery", 70, 100), ("Bounce", 0, 10), ("Complaint", 0, 2)]
VALID_RATE_BAND = (20.0, 100.0)


def value_distribution(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Count and share of each send status of the last 24 hours, as stored."""
    rows = _recent_sends(_t(spark, root), as_of)
    return D.value_distribution(rows, F.col("status"))


def distribution_check(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Send status shares of the last 24 hours against their bands."""
    rows = _recent_sends(_t(spark, root), as_of)
    return D.distribution_check(rows, "status", D.bands_frame(spark, STATUS_BANDS))


def _verify_window(t: Tables, as_of) -> DataFrame:
    return t.verify_jobs.where(
        (norm("status") == "done")
        & _since("finished_at", as_datetime(as_of) - dt.timedelta(days=7))
        & (F.col("total_count") >= 100)
    )


def ratio_band_check(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pooled valid-address rate of recent finished verification jobs against its band."""
    return D.ratio_band(_verify_window(_t(spark, root), as_of), "valid_count", "total_count", *VALID_RATE_BAND)


def distribution_verdicts(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The four shipped distribution checks as verdicts, each with its per-value shares."""
    spark = t.spark
    moment = as_datetime(as_of)
    sends = t.send_log.where(_since("sent_at", moment - H24))
    checks = [
        ("status_distribution", "fail", D.distribution_check(sends, "status", D.bands_frame(spark, STATUS_BANDS))),
        ("provider_distribution", "warn", D.distribution_check(
            sends.where(F.col("provider").isNotNull()), "provider", D.bands_frame(spark, PROVIDER_BANDS))),
        ("notification_type_distribution", "fail", D.distribution_check(
            t.ses_notifications.where(_since("received_at", moment - H24)), "notif_type",
            D.bands_frame(spark, NOTIFICATION_BANDS))),
    ]
    parts = []
    for name, action, bands in checks:
        summary = bands.agg(
            F.max("broken_bands").alias("_broken"),
            F.collect_list(F.struct("value", "pct", "min_pct", "max_pct", "broken")).alias("shares"),
        )
        parts.append(summary.select(F.lit(name).alias("check_name"), F.lit(action).alias("action"),
                                    F.col("_broken").cast("double").alias("result_value"), "shares"))
    ratio = D.ratio_band(_verify_window(t, moment), "valid_count", "total_count", *VALID_RATE_BAND)
    parts.append(ratio.select(
        F.lit("validity_distribution").alias("check_name"), F.lit("warn").alias("action"),
        F.when(F.col("rows") > 0, F.col("broken").cast("int").cast("double")).alias("result_value"),
        F.array(F.struct(F.lit("valid_rate").alias("value"), F.round("valid_rate", 2).alias("pct"),
                         F.lit(VALID_RATE_BAND[0]).alias("min_pct"), F.lit(VALID_RATE_BAND[1]).alias("max_pct"),
                         F.col("broken").alias("broken"))).alias("shares"),
    ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = F.when(F.col("result_value").isNull(), "Skipped").when(F.col("result_value") > 0, "Failed").otherwise("Passed")
    return out.withColumn("result_status", status)


def distribution_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store_path: str | None = None) -> DataFrame:
    """Run the four shipped distribution checks and store each verdict with its shares."""
    moment = as_datetime(as_of)
    verdicts = distribution_verdicts(_t(spark, root), moment).withColumn("run_date", ts_lit(moment))
    path = f"{store_for(spark, root, store_path)}/distribution_results"
    key = "distribution__" + moment.isoformat()
    store.append_run(verdicts, path, "run_date", key)
    stored = store.read_run(spark, path, key, moment.date().replace(day=1))
    if stored is None:
        stored = spark.read.parquet(path).where(F.col("run_key") == key)
    return stored.select("check_name", "result_value", "result_status", "action")
