"""Source-to-target comparisons that users define in a table.

Each entry names two queries, perhaps over a result prepared for them alone, and how to compare what they
return. All texts are analysed first; the comparisons then run as concurrent jobs, each on its own, so one that fails
while running gives an error of its own. One row per comparison reaches the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from vigil.functions import DEFAULT_AS_OF, as_datetime, ts_lit
from vigil.operators import reconcile, store
from vigil.operators.routing import channel
from vigil.operators.suite import DEFAULT_PARALLELISM, first_value
from vigil.plans.daily_run import run_id_for
from vigil.plans.user_rules import NAMED_TABLES, named_tables, prepared_queries, with_gate
from vigil.session import store_for

TABLES = (*NAMED_TABLES, "dq_rules")
COMPARED = "source_rows BIGINT, target_rows BIGINT, source_value DOUBLE, target_value DOUBLE, surplus_rows BIGINT, result_status STRING, reason STRING"


class NotComparable(ValueError):
    """Two results that can't be compared in the way asked for."""


def _summed(rows: DataFrame) -> tuple[int, float]:
    """Rows, and the sum of the first column without NULLs."""
    name, kind = rows.columns[0], rows.schema[0].dataType
    cell = F.col(f"`{name}`")
    number = isinstance(kind, NumericType)
    wrong = cell.isNotNull() if not number else F.isnan(cell) if isinstance(kind, (DoubleType, FloatType)) else F.lit(False)
    found = rows.agg(F.count("*").alias("n"), F.count_if(wrong).alias("wrong"), (F.sum(cell) if number else F.lit(0)).cast("double").alias("total")).first()
    if found["wrong"]:
        raise NotComparable(f"{found['wrong']} values of {name} are no numbers")
    return found["n"], found["total"] or 0.0


def _exact(source: DataFrame, target: DataFrame) -> tuple:
    if len(source.columns) != len(target.columns):  # then no row equals another
        sizes = reconcile.reconcile_count(source, target).first()
        n, m = sizes["source_result"], sizes["target_result"]
        return n, m, n + m, "the numbers of columns differ"
    found = reconcile.reconcile_exact(source, target).first()
    surplus = found["source_surplus"] + found["target_surplus"]
    return found["source_rows"], found["target_rows"], surplus, f"smallest difference {found['smallest_diff']}"


def compared(source: DataFrame, target: DataFrame, kind: str, tolerance_pct: float | None) -> tuple:
    """Compare two results; a row of ``COMPARED``. Two empty sides pass, and exactly one fails, in every kind."""
    values, surplus, difference = (None, None), None, None
    if kind == "exact":
        n, m, surplus, difference = _exact(source, target)
        fails = bool(surplus)
    elif kind in ("count", "sum", "tolerance"):
        sizes = reconcile.reconcile_count(source, target).first()
        n, m = sizes["source_result"], sizes["target_result"]
        fails = n != m
    else:
        raise NotComparable(f"unknown comparison {kind!r}")
    if not n or not m:
        return n, m, None, None, None, "Failed" if n or m else "Passed", "one side is empty" if n or m else None
    if kind == "sum":
        values = _summed(source)[1], _summed(target)[1]
        fails = abs(values[0] - values[1]) > reconcile.SUM_TOLERANCE
    elif kind == "tolerance":
        cells = first_value(source), first_value(target)
        for cell in cells:
            if not cell.ok:
                raise NotComparable(cell.error)
        s, t = values = cells[0].value, cells[1].value
        fails = s != 0 if t == 0 else abs(s - t) / abs(t) * 100 > (tolerance_pct or 0.0)
    reason = difference or (f"{n} rows against {m}" if kind == "count" else f"{values[0]} against {values[1]}")
    return n, m, *values, surplus, "Failed" if fails else "Passed", reason if fails else None


def reconciliation_spec_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store_path: str | None = None) -> DataFrame:
    """Run, route and store every active comparison of the ``reconcile_specs`` table.

    A text that fails or is no query, and results that can't be compared, give an Error with its reason in the
    history and never stop the others. Pass the result to :func:`vigil.plans.daily_run.gate` to fail a job on ``run_failed``.
    """
    session, tables = named_tables(spark, root, TABLES)
    moment, base = as_datetime(as_of), store_for(spark, root, store_path)
    specs = tables.reconcile_specs.where("active_flag").orderBy("id").collect()
    frames = [prepared_queries(session, tables, s["pre_view"], s["pre_sql"], [s["source_sql"], s["target_sql"]], moment, TABLES) for s in specs]

    def verdict(spec, sides) -> tuple:
        try:
            if isinstance(sides, str):
                raise NotComparable(sides)
            return compared(*sides, spec["comparison_type"].strip().lower(), spec["tolerance_pct"])
        except Exception as exc:
            return None, None, None, None, None, "Error", str(exc) or type(exc).__name__

    with ThreadPoolExecutor(DEFAULT_PARALLELISM) as pool:
        found = list(pool.map(verdict, specs, frames))
    rows = [(s["id"], s["validation_domain"], s["comparison_type"], s["action"], s["test_flag"], *f) for s, f in zip(specs, found, strict=True)]
    verdicts = spark.createDataFrame(rows, f"spec_id BIGINT, validation_domain STRING, comparison_type STRING, action STRING, test_flag BOOLEAN, {COMPARED}")
    judged = with_gate(verdicts.withColumn("channel", channel(F.col("result_status"), F.col("action"), F.col("test_flag"))))
    run_id = run_id_for(moment)
    history = judged.drop("run_failed").withColumns({"run_id": F.lit(run_id), "run_date": ts_lit(moment)})
    store.append_run(history, f"{base}/reconciliation_spec_results", "run_date", run_id)
    return judged.select("spec_id", "source_rows", "target_rows", "source_value", "target_value", "surplus_rows", "result_status", "channel", "run_failed")
