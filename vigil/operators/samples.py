"""Example rows behind a failed check.

The sample is a bounded top-N by an ordering column (a global TakeOrderedAndProject,
so only N rows per task cross the shuffle); every column is rendered as text in a
map, NULLs kept as NULL. The total count comes from the same filtered scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_as_map(df: DataFrame) -> Column:
    pairs = []
    for name in df.columns:
        pairs += [F.lit(name), F.col(f"`{name}`").cast("string")]
    return F.create_map(*pairs)


def _by_order(a: Column, b: Column) -> Column:
    return F.when(a["_o"] < b["_o"], -1).when(a["_o"] > b["_o"], 1).otherwise(0)


def failed_rows_sample(violating: DataFrame, order_by: str, n: int = 10) -> DataFrame:
    """One row (sample_data, sample_count, total_violation_count) when any row violates; none otherwise."""
    total = violating.agg(F.count(F.lit(1)).alias("total_violation_count"))
    first = violating.orderBy(F.col(order_by).asc_nulls_last()).limit(n)
    sample = first.select(F.col(order_by).alias("_o"), row_as_map(violating).alias("_m")).agg(
        F.array_sort(F.collect_list(F.struct("_o", "_m")), _by_order).alias("_s")
    )
    data = F.transform(F.col("_s"), lambda s: s["_m"])
    return sample.crossJoin(total).where(F.col("total_violation_count") > 0).select(
        data.alias("sample_data"),
        F.size(data).cast("bigint").alias("sample_count"),
        F.col("total_violation_count").cast("bigint"),
    )
