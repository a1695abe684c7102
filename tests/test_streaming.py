"""Streaming jobs survive restarts, late files and replayed copies with exact final results."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from vigil.functions import norm
from vigil.operators import store
from vigil.sources import Tables
from vigil.sources.tables import SCHEMAS
from vigil.streaming import jobs


def _split(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` folders of consecutive ``order_col`` ranges (arrival order).

    One write assigns every row to exactly one part; the range bounds are sampled,
    so evaluating the partitioning once per part could lose or repeat rows.
    """
    ranged = df.repartitionByRange(parts, order_col).withColumn("_part", F.spark_partition_id())
    ranged.write.partitionBy("_part").parquet(f"{folder}/_all")
    for i in range(parts):
        src, dst = f"{folder}/_all/_part={i}", f"{folder}/part{i + 1:02d}"
        if os.path.isdir(src):
            shutil.copytree(src, dst)
        else:
            os.makedirs(dst)


def _rows(df):
    return sorted(df.collect(), key=repr)


def _copy_parts(src, dst, names):
    for n in names:
        shutil.copytree(f"{src}/{n}", f"{dst}/{n}")


@pytest.fixture
def staged_send_log(spark, odd, tmp_path):
    src = tmp_path / "parts"
    _split(Tables(spark, odd).send_log, "inserted_at", 4, str(src))
    return src


def _batch_stats(spark, odd):
    rows = Tables(spark, odd).send_log.where(F.col("sent_at").isNotNull()).dropDuplicates(["id"])
    rows = rows.withColumn("day", F.to_date("sent_at"))
    return jobs.hourly_send_stats(rows).drop("day")


def test_send_stats_restart_and_replay(spark, odd, staged_send_log, tmp_path):
    landing = tmp_path / "incoming"
    landing.mkdir()
    base = str(tmp_path / "store")
    source = str(landing) + "/*/*.parquet"
    _copy_parts(staged_send_log, landing, ["part01", "part02"])
    jobs.stream_send_stats(spark, source, base, max_files=1)
    _copy_parts(staged_send_log, landing, ["part03", "part04"])
    # A replayed delivery of an earlier file arrives under a new name.
    shutil.copytree(staged_send_log / "part02", landing / "part05_replay")
    got = jobs.stream_send_stats(spark, source, base, max_files=2)
    want = _batch_stats(spark, odd)
    assert _rows(got) == _rows(want.select(*got.columns))
    again = jobs.stream_send_stats(spark, source, base)
    assert _rows(again) == _rows(got)


def _write_sends(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMAS["send_log"]).coalesce(1).write.parquet(folder)


def test_spam_bursts_alert_once(spark, tmp_path):
    # Made-up sends: 12 to one recipient inside one clock hour (split over two files,
    # one row replayed in a third), exactly 10 to another, plus NULL and oddly cased rows.
    hour = dt.datetime(2024, 12, 31, 10, 0)
    burst = [(i, 7, " A@X.test" if i % 2 else "a@x.test", "SENT" if i % 3 else "sent", "smtp", None,
              hour + dt.timedelta(minutes=i), hour + dt.timedelta(minutes=i)) for i in range(1, 13)]
    calm = [(100 + i, 8, "b@x.test", "sent", "smtp", None, hour + dt.timedelta(minutes=i),
             hour + dt.timedelta(minutes=i)) for i in range(10)]
    odd_rows = [(200, 7, None, "sent", "smtp", None, hour, hour), (201, 7, "a@x.test", "failed", "smtp", "x", hour, hour),
                (202, 7, "a@x.test", "sent", "smtp", None, hour + dt.timedelta(hours=1), hour)]
    landing = tmp_path / "incoming"
    base = str(tmp_path / "store")
    source = str(landing) + "/*/*.parquet"
    _write_sends(spark, burst[:6] + calm[:5], str(landing / "f1"))
    jobs.stream_spam_bursts(spark, source, base)
    assert jobs.stream_spam_bursts(spark, source, base).count() == 0
    _write_sends(spark, burst[6:] + calm[5:] + odd_rows, str(landing / "f2"))
    _write_sends(spark, burst[3:4], str(landing / "f3_replay"))
    got = jobs.stream_spam_bursts(spark, source, base, max_files=1)
    assert [tuple(r) for r in got.collect()] == [("a@x.test", hour, 12)]
    jobs.stream_spam_bursts(spark, source, base)
    alerts = store.read_parquet(spark, f"{base}/streams/spam_bursts/alerts", jobs.ALERT_SCHEMA)
    assert [(r.recipient_key, r.hour, r.sends_at_alert) for r in alerts.collect()] == [("a@x.test", hour, 12)]


def test_spam_bursts_match_batch_on_odd_rows(spark, odd, staged_send_log, tmp_path):
    landing = tmp_path / "incoming"
    landing.mkdir()
    base = str(tmp_path / "store")
    source = str(landing) + "/*/*.parquet"
    _copy_parts(staged_send_log, landing, ["part01", "part02", "part03"])
    jobs.stream_spam_bursts(spark, source, base, max_files=1)
    _copy_parts(staged_send_log, landing, ["part04"])
    got = jobs.stream_spam_bursts(spark, source, base, max_files=1)
    rows = Tables(spark, odd).send_log.where(
        (norm("status") == "sent") & F.col("recipient").isNotNull() & F.col("sent_at").isNotNull()
    ).dropDuplicates(["id"])
    want = rows.groupBy(norm("recipient").alias("recipient_key"),
                        F.date_trunc("hour", "sent_at").cast("timestamp_ntz").alias("hour")).count().where(F.col("count") > 10)
    assert _rows(got) == _rows(want)
    alerts = store.read_parquet(spark, f"{base}/streams/spam_bursts/alerts", jobs.ALERT_SCHEMA)
    assert alerts.count() == alerts.select("recipient_key", "hour").distinct().count() == want.count()


def test_landing_quarantines_and_deduplicates(spark, odd, staged_send_log, tmp_path):
    landing = tmp_path / "incoming"
    landing.mkdir()
    base = str(tmp_path / "store")
    source = str(landing) + "/*/*.parquet"
    _copy_parts(staged_send_log, landing, ["part01", "part02", "part03", "part04"])
    landed = jobs.land_send_log(spark, source, base, max_files=1)
    raw = Tables(spark, odd).send_log
    assert landed.count() == landed.select("id").distinct().count()
    assert landed.count() == raw.where(F.col("sent_at").isNotNull()).select("id").distinct().count()
    rejected = spark.read.parquet(f"{base}/quarantine/send_log")
    assert rejected.count() == raw.where(F.col("sent_at").isNull()).count()
    assert set(rejected.select("reject_reason").distinct().toPandas().reject_reason) <= {"sent_at is NULL"}
