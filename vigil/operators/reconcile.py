"""Source-to-target reconciliation of two query results.

Both sides stay distributed: count, sum and tolerance reduce each side to one
row; exact mode tags rows +1 (source) and -1 (target), unions them and groups
by every column once, which is the multiset difference in a single shuffle.
In every mode two empty sides pass and exactly one empty side fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

SUM_TOLERANCE = 0.01


def _emptiness(source: DataFrame, target: DataFrame) -> DataFrame:
    return source.agg(F.count(F.lit(1)).alias("_sn")).crossJoin(target.agg(F.count(F.lit(1)).alias("_tn")))


def _status(both_empty: Column, one_empty: Column, failed: Column) -> Column:
    return F.when(both_empty, "Passed").when(one_empty, "Failed").when(failed, "Failed").otherwise("Passed")


def reconcile_count(source: DataFrame, target: DataFrame) -> DataFrame:
    """Passes when both sides hold the same number of rows."""
    sizes = _emptiness(source, target)
    s, t = F.col("_sn"), F.col("_tn")
    status = _status((s == 0) & (t == 0), (s == 0) != (t == 0), s != t)
    detail = F.format_string("source rows %d, target rows %d", s, t)
    return sizes.select(
        s.cast("bigint").alias("source_result"), t.cast("bigint").alias("target_result"),
        status.alias("result_status"), detail.alias("diff_detail"),
    )


def _first_column(df: DataFrame) -> Column:
    return F.col(df.columns[0])


def reconcile_sum(source: DataFrame, target: DataFrame) -> DataFrame:
    """Sums of the first columns (NULLs skipped); fails when they differ by more than 0.01."""
    s = source.agg(F.count(F.lit(1)).alias("_sn"), F.coalesce(F.sum(_first_column(source)), F.lit(0)).alias("_s"))
    t = target.agg(F.count(F.lit(1)).alias("_tn"), F.coalesce(F.sum(_first_column(target)), F.lit(0)).alias("_t"))
    both = s.crossJoin(t)
    diff = F.abs(F.col("_s").cast("double") - F.col("_t").cast("double"))
    status = _status(
        (F.col("_sn") == 0) & (F.col("_tn") == 0), (F.col("_sn") == 0) != (F.col("_tn") == 0), diff > SUM_TOLERANCE
    )
    return both.select(
        F.col("_s").cast("double").alias("source_result"), F.col("_t").cast("double").alias("target_result"),
        status.alias("result_status"),
    )


def reconcile_tolerance(source: DataFrame, target: DataFrame, pct: float = 0.0) -> DataFrame:
    """First cells within ``pct`` percent of the target; a zero target needs a zero source."""
    s = source.agg(F.count(F.lit(1)).alias("_sn"), F.first(_first_column(source)).alias("_s"))
    t = target.agg(F.count(F.lit(1)).alias("_tn"), F.first(_first_column(target)).alias("_t"))
    sv, tv = F.col("_s").cast("double"), F.col("_t").cast("double")
    diff_pct = F.try_divide(F.abs(sv - tv), F.abs(tv)) * 100.0
    failed = F.when(tv == 0, sv != 0).otherwise(diff_pct > pct)
    status = _status(
        (F.col("_sn") == 0) & (F.col("_tn") == 0), (F.col("_sn") == 0) != (F.col("_tn") == 0),
        F.coalesce(failed, F.lit(True)),
    )
    return s.crossJoin(t).select(
        sv.alias("source_result"), tv.alias("target_result"), diff_pct.alias("diff_pct"), status.alias("result_status")
    )


def positional_text(df: DataFrame) -> DataFrame:
    """Columns renamed by position (c0, c1, ...) and cast to text; -0.0 is written 0.0."""
    cols = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = c + F.lit(0.0)
        cols.append(c.cast("string").alias(f"c{i}"))
    return df.select(*cols)


def reconcile_exact(source: DataFrame, target: DataFrame) -> DataFrame:
    """Multiset equality of rows compared by position as text; NULL equals NULL.

    Reports each side's surplus (rows present more often there, with multiplicity)
    and the smallest surplus row as text.
    """
    s = positional_text(source)
    t = positional_text(target)
    if len(s.columns) != len(t.columns):
        raise ValueError("source and target have different numbers of columns")
    names = s.columns
    tagged = s.withColumn("_d", F.lit(1)).unionByName(t.withColumn("_d", F.lit(-1)))
    groups = tagged.groupBy(*names).agg(
        F.sum("_d").alias("_d"),
        F.count_if(F.col("_d") > 0).alias("_s"),
        F.count_if(F.col("_d") < 0).alias("_t"),
    )
    if len(names) == 1:
        text = F.coalesce(F.col(names[0]), F.lit("NULL"))
    else:
        text = F.concat(F.lit("("), F.concat_ws(", ", *[F.coalesce(F.col(n), F.lit("NULL")) for n in names]), F.lit(")"))
    summary = groups.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias("target_rows"),
        F.coalesce(F.sum(F.when(F.col("_d") > 0, F.col("_d"))), F.lit(0)).cast("bigint").alias("source_surplus"),
        F.coalesce(F.sum(F.when(F.col("_d") < 0, -F.col("_d"))), F.lit(0)).cast("bigint").alias("target_surplus"),
        F.min(F.when(F.col("_d") != 0, text)).alias("smallest_diff"),
    )
    sn, tn = F.col("source_rows"), F.col("target_rows")
    equal = (F.col("source_surplus") == 0) & (F.col("target_surplus") == 0)
    status = _status((sn == 0) & (tn == 0), (sn == 0) != (tn == 0), ~equal)
    return summary.withColumn("result_status", status)


def compare(source: DataFrame, target: DataFrame, comparison_type: str, tolerance_pct: float | None = None) -> DataFrame:
    """One reconciliation in the uniform shape (source_result, target_result, result_status, diff_detail)."""
    kind = (comparison_type or "").strip().lower()
    if kind == "count":
        out = reconcile_count(source, target)
        return out.select(
            F.col("source_result").cast("string"), F.col("target_result").cast("string"), "result_status", "diff_detail"
        )
    if kind == "sum":
        out = reconcile_sum(source, target)
        detail = F.format_string("source sum %s, target sum %s", F.col("source_result"), F.col("target_result"))
    elif kind == "tolerance":
        out = reconcile_tolerance(source, target, float(tolerance_pct or 0.0))
        detail = F.format_string("difference %s%%", F.col("diff_pct"))
    elif kind == "exact":
        out = reconcile_exact(source, target).select(
            F.col("source_rows").alias("source_result"), F.col("target_rows").alias("target_result"),
            "result_status",
            F.format_string("source surplus %d, target surplus %d, smallest difference %s",
                            F.col("source_surplus"), F.col("target_surplus"),
                            F.coalesce(F.col("smallest_diff"), F.lit("none"))).alias("_detail"),
        )
        detail = F.col("_detail")
    else:
        raise ValueError(f"unknown comparison type {comparison_type!r}")
    return out.select(
        F.col("source_result").cast("string"), F.col("target_result").cast("string"), "result_status",
        detail.alias("diff_detail"),
    )
