"""Rows set aside by the shipped checks, compared with what the checks themselves count."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from vigil.operators import store
from vigil.plans import quarantine, rule_queries
from vigil.sources import Tables

PAIRED = {"violation_critical", "domain_blacklist_check"}  # these count pairs, not rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_agree_with_the_checks(spark, data_root, scratch, folder):
    root = str(data_root / folder)
    found = quarantine.bad_row_quarantine(spark, root, store_path=scratch).collect()
    assert len({(r.table_name, r.row_key) for r in found}) == len(found)
    stored = Counter()
    for table in {r.table_name for r in found}:
        rows = store.read_versioned(spark, f"{scratch}/quarantine/{table}")
        assert rows.schema["row"].dataType.names == Tables(spark, root).get(table).columns
        stored.update({r[0]: r[1] for r in rows.select(F.explode("broken_checks").alias("name")).groupBy("name").count().collect()})
    checks = [*(n for names in quarantine.ROW_CHECKS.values() for n in names), "send_log_orphan_sender", "log_count_mismatch",
              "queue_log_orphan_queue", "ses_orphan_sender", "unsubscribe_integrity", *PAIRED]
    for name in checks:
        value = getattr(rule_queries, name)(spark, root).first().result_value
        assert stored[name] == value or (name in PAIRED and (0 < stored[name] <= value)), name


def test_a_broken_check_stops_no_other(spark, sf, tmp_path):
    for table in ("send_log", "mail_senders", "suppression_list"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{sf}/{table}.parquet")
    (tmp_path / "blocked_domains.parquet").mkdir()
    (tmp_path / "blocked_domains.parquet" / "part-0.parquet").write_bytes(b"PAR1 deliberately broken for the test PAR1")
    whole = quarantine.bad_row_quarantine(spark, sf, store_path=f"{tmp_path}/whole").where("table_name = 'send_log'").collect()
    left = quarantine.bad_row_quarantine(spark, str(tmp_path), store_path=f"{tmp_path}/left").collect()
    without = {r.row_key: [n for n in r.broken_checks if n != "domain_blacklist_check"] for r in whole}
    assert {r.row_key: r.broken_checks for r in left if r.table_name == "send_log"} == {k: names for k, names in without.items() if names}
    assert {r.table_name for r in left} <= {"send_log", "mail_senders"}


def test_rows_of_a_frequent_key_are_shared_among_tasks(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(6000).select("id", F.when(F.col("id") % 3 > 0, F.lit(7)).alias("of"))
        check = quarantine.KeyCheck("made_up", F.when(F.col("of").isNotNull(), F.struct(F.col("of").alias("value"))), lambda keys: keys)
        found = quarantine.bad_rows(rows, {}, {"known": check}).groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in found) == 4000 and max(r["count"] for r in found) < 2500
