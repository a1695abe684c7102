"""Checks that users define in tables: their own SQL rules and expected shares of values.

The stored texts run in a session of their own, where only the data set's tables and a rule's
prepared result have names. All texts are analysed first, one after the other; what they compute
then runs as concurrent jobs, and only one row per definition reaches the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import DEFAULT_AS_OF, as_datetime, ts_lit
from vigil.operators import anomaly, profile, store
from vigil.operators.routing import channel
from vigil.operators.suite import DEFAULT_PARALLELISM, Measurement, first_value, query_frame
from vigil.plans.daily_run import SQL_TEXT_LIMIT, execution_id, run_id_for
from vigil.plans.mail_pack import PLATFORM_TABLES
from vigil.session import store_for
from vigil.sources import Tables

SUITE = "user_rules"
HISTORY_SCHEMA = "execution_id STRING, rule_id BIGINT, run_id STRING, run_date TIMESTAMP_NTZ, result_value DOUBLE, result_status STRING"


NAMED_TABLES = (*PLATFORM_TABLES, "dq_results")


def named_tables(spark: SparkSession, root: str, names=NAMED_TABLES) -> tuple[SparkSession, Tables]:
    """A session in which the data set's tables have their names, for stored texts to read."""
    session = spark.newSession()
    tables = Tables(session, root)
    tables.register_views([n for n in names if tables.exists(n)])
    return session, tables


def prepared_queries(session: SparkSession, tables: Tables, view: str | None, preparation: str | None, texts: list[str], as_of, names=NAMED_TABLES) -> list[DataFrame] | str:
    """The queries of some texts, analysed with their prepared result in sight, or what is wrong with one.

    Only these texts see the result of ``preparation`` as ``view``, even if it has the name of a table.
    """
    view = view if preparation else None
    try:
        if view:
            query_frame(session, preparation, as_of).createOrReplaceTempView(view)
        return [query_frame(session, text, as_of) for text in texts]
    except Exception as exc:
        return str(exc) or type(exc).__name__
    finally:
        if view:
            session.catalog.dropTempView(view)
            hidden = [n for n in names if n == view.lower() and tables.exists(n)]
            tables.register_views(hidden) if hidden else None


def with_gate(verdicts: DataFrame) -> DataFrame:
    return verdicts.crossJoin(verdicts.agg(F.coalesce(F.bool_or(F.col("channel") == "fail"), F.lit(False)).alias("run_failed")))


def user_rule_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store_path: str | None = None) -> DataFrame:
    """Evaluate, route and store every active rule of the ``user_rules`` table.

    A rule's value is the first cell of its query's first row, 0 without rows. A text that fails or is no
    query gives an Error with -1 and its message in the history, and never stops the others.
    Anomaly rules are scored against this job's earlier results. ``run_failed`` says whether a
    rule that may fail the run did; jobs that must stop then pass the result to :func:`vigil.plans.daily_run.gate`.
    """
    session, tables = named_tables(spark, root)
    moment, base = as_datetime(as_of), store_for(spark, root, store_path)
    run_id, path = run_id_for(moment), f"{base}/user_rule_results"
    rules = tables.user_rules.where("active_flag").orderBy("id").collect()
    frames = [prepared_queries(session, tables, r["pre_view"], r["pre_sql_statement"], [r["sql_statement"]], moment) for r in rules]
    with ThreadPoolExecutor(DEFAULT_PARALLELISM) as pool:
        found = list(pool.map(lambda f: Measurement("sql", None, f) if isinstance(f, str) else first_value(f[0]), frames))
    rows = [
        (execution_id(f"{SUITE}|{run_id}", r["id"]), r["id"], r["rule_name"], r["rule_domain"], r["table_name"], r["check_type"],
         r["sql_statement"][:SQL_TEXT_LIMIT], r["action"], r["test_flag"], m.value if m.ok else -1.0, m.error)
        for r, m in zip(rules, found, strict=True)
    ]
    verdicts = spark.createDataFrame(
        rows, "execution_id STRING, rule_id BIGINT, rule_name STRING, rule_domain STRING, table_name STRING, check_type STRING, "
              "sql_statement STRING, action STRING, test_flag BOOLEAN, result_value DOUBLE, error_detail STRING"
    ).withColumn("run_date", ts_lit(moment))
    earlier = store.read_history(spark, path)
    earlier = spark.createDataFrame([], HISTORY_SCHEMA) if earlier is None else earlier.where(F.col("run_id") != run_id)
    current = verdicts.where("check_type = 'anomaly' AND error_detail IS NULL").select("execution_id", "rule_id", "run_date", "result_value", ts_lit(moment).alias("as_of"))
    thresholds = verdicts.select(F.col("rule_id").alias("id"), F.lit(anomaly.DEFAULT_THRESHOLD).alias("anomaly_threshold"))
    scored = anomaly.zscore(current, earlier, thresholds, moment).select("execution_id", "anomaly_status", "baseline_mean", "baseline_std", "z_score", "sample_count")
    status = F.when(F.col("error_detail").isNotNull(), "Error").when(F.col("check_type") == "anomaly", F.col("anomaly_status")).when(F.col("result_value") > 0, "Failed").otherwise("Passed")
    judged = verdicts.join(scored, "execution_id", "left").withColumn("result_status", status)
    judged = with_gate(judged.withColumn("channel", channel(F.col("result_status"), F.col("action"), F.col("test_flag")))).cache()
    history = judged.drop("anomaly_status", "run_failed", "test_flag").withColumns({"suite": F.lit(SUITE), "run_id": F.lit(run_id), "retry": F.lit(0)})
    store.append_run(history, path, "run_date", run_id)
    return judged.select("rule_id", "rule_name", "result_value", "result_status", "channel", "run_failed")


def _shares(session: SparkSession, spec, as_of) -> DataFrame | str:
    """One row: the filtered rows of a column and the percentage of each expected value."""
    where = f" WHERE (\n{spec['where_clause']}\n)" if spec["where_clause"] is not None else ""
    try:
        rows = query_frame(session, f"SELECT lower(trim(CAST(`{spec['column_name']}` AS STRING))) AS value FROM {spec['table_name']}{where}", as_of)
        share = lambda value: F.round(100.0 * F.count_if(F.col("value") == F.lower(F.trim(F.lit(value)))) / F.count("*"), 2)
        return rows.agg(F.count("*").alias("rows"), F.array(*(F.when(F.count("*") > 0, share(e["value"])) for e in spec["expected"]), F.lit(0.0)).alias("shares"))
    except Exception as exc:
        return str(exc) or type(exc).__name__


def distribution_spec_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store_path: str | None = None) -> DataFrame:
    """Check and store every active entry of the ``distribution_specs`` table, each with one scan of its table.

    An expected value is broken if its share of the filtered rows lies outside its band. No rows
    give Skipped; a missing table or column, or a filter that doesn't parse, an Error with -1.
    """
    session, tables = named_tables(spark, root)
    moment, base = as_datetime(as_of), store_for(spark, root, store_path)
    specs = tables.distribution_specs.where("active_flag").orderBy("id").collect()
    frames = [_shares(session, s, moment) for s in specs]

    def measured(frame: DataFrame | str):
        try:
            return frame if isinstance(frame, str) else frame.first()
        except Exception as exc:
            return str(exc) or type(exc).__name__

    with ThreadPoolExecutor(DEFAULT_PARALLELISM) as pool:
        found = list(pool.map(measured, frames))
    rows = []
    for spec, got in zip(specs, found, strict=True):
        shares, broken, error = [], [], got if isinstance(got, str) else None
        if error is None and got["rows"]:
            listed = [(e, s) for e, s in zip(spec["expected"], got["shares"], strict=False) if e["value"] is not None]
            shares = [(e["value"], s) for e, s in listed]
            broken = sorted(e["value"] for e, s in listed if not (0 if e["min_pct"] is None else e["min_pct"]) <= s <= (100 if e["max_pct"] is None else e["max_pct"]))
        status = "Error" if error else "Skipped" if not got["rows"] else "Failed" if broken else "Passed"
        routed = "warn" if error else (spec["action"] or "warn") if broken else None
        rows.append((spec["id"], -1.0 if error else float(len(broken)), status, broken, routed, error, shares))
    verdicts = with_gate(spark.createDataFrame(
        rows, "spec_id BIGINT, result_value DOUBLE, result_status STRING, broken_values ARRAY<STRING>, channel STRING, "
              "error_detail STRING, shares ARRAY<STRUCT<value: STRING, pct: DOUBLE>>"
    ))
    store.append_run(verdicts.withColumn("run_date", ts_lit(moment)), f"{base}/distribution_spec_results", "run_date", run_id_for(moment))
    return verdicts.select("spec_id", "result_value", "result_status", "broken_values", "channel", "run_failed")


COLUMN_STATS = (
    "spec_id BIGINT, row_count BIGINT, null_count BIGINT, distinct_count BIGINT, null_rate DOUBLE, min_value DOUBLE, max_value DOUBLE, "
    "mean_value DOUBLE, std_value DOUBLE, p25 DOUBLE, p50 DOUBLE, p75 DOUBLE, min_length BIGINT, max_length BIGINT, avg_length DOUBLE, "
    "min_date TIMESTAMP_NTZ, max_date TIMESTAMP_NTZ, date_range_days INT, top_values ARRAY<STRUCT<value: STRING, count: BIGINT>>, "
    "null_breach BOOLEAN, distinct_breach BOOLEAN, result_status STRING"
)
#: Statistics of a watched column and the types of column that have them.
STATISTICS = {
    "numeric": ("min_value", "max_value", "mean_value", "std_value", "p25", "p50", "p75"),
    "text": ("min_length", "max_length", "avg_length"),
    "datetime": ("min_date", "max_date", "date_range_days"),
}


def column_stats_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store_path: str | None = None) -> DataFrame:
    """Profile every active column of the ``column_specs`` table, and warn where its limits are broken.

    Each table is profiled once for all its watched columns. A table or column that doesn't exist or can't be read
    is an error with empty statistics, and its reason is stored; neither an error nor a warning fails the run.
    """
    tables, moment = Tables(spark, root), as_datetime(as_of)
    specs = tables.column_specs.where("active_flag")
    watched: dict[str, set[str]] = {}
    for s in specs.select("table_name", "column_name").distinct().collect():
        watched.setdefault(s["table_name"], set()).add(s["column_name"])
    most = specs.agg(F.coalesce(F.max("top_values_limit"), F.lit(1))).first()[0]

    def profiled(name: str) -> list[tuple]:
        """The table's name and the profile of each of its watched columns that exist."""
        try:
            rows = tables.get(name)
            known = [c for c in rows.columns if c in watched[name]]
            return [(name, *r) for r in profile.isolated_profile(rows, known, most).collect()] if known else []
        except Exception as exc:
            return [(name, c, *[None] * (len(profile.RUN_COLUMNS) - 1), (str(exc) or type(exc).__name__)[:500]) for c in watched[name]]

    with ThreadPoolExecutor(DEFAULT_PARALLELISM) as pool:
        profiles = [r for rows in pool.map(profiled, [n for n in watched if tables.exists(n)]) for r in rows]
    found = spark.createDataFrame(profiles, f"table_name STRING, {profile.RUN_SCHEMA}").drop("kind", "distinct_rate")
    joined = specs.join(found, ["table_name", "column_name"], "left")
    wanted = {x: F.when((F.col("column_type") == kind) & F.coalesce("collect_stats", F.lit(True)), F.col(x)) for kind, names in STATISTICS.items() for x in names}
    wanted["top_values"] = F.when(F.col("column_type").isin("text", "categorical") & (F.col("top_values_limit") > 0), F.slice("top_values", 1, F.greatest("top_values_limit", F.lit(1))))
    share = F.when(F.col("row_count") > 0, F.col("null_count") / F.col("row_count")).otherwise(0.0)
    exists = F.col("row_count").isNotNull()
    broken = {"null_breach": share > F.col("max_null_rate"), "distinct_breach": F.col("distinct_count") < F.col("min_distinct_count")}
    judged = joined.withColumns(wanted | {x: F.when(exists, F.coalesce(c, F.lit(False))) for x, c in broken.items()})
    status = F.when(~exists, "error").when(F.col("null_breach") | F.col("distinct_breach"), "warn").otherwise("ok")
    names = spark.createDataFrame([], COLUMN_STATS).columns
    reason = F.when(~exists, F.coalesce("error", F.lit("the table or column doesn't exist")))
    out = judged.withColumns({"spec_id": F.col("id"), "result_status": status, "error": reason}).select("table_name", "column_name", *names, "error").cache()
    store.append_run(out.withColumn("collected_at", ts_lit(moment)), f"{store_for(spark, root, store_path)}/watched_columns", "collected_at", run_id_for(moment))
    return out.select(*names)
