"""Positions of rows within their groups, without passing a whole group through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.storage import settled


def ranked(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``rank``: the position from 0 in the group, by ``order`` with nulls first.

    All rows are dealt to tasks in order, so a large group is spread over many. Each task numbers its rows, and
    a row for each group and task says where the group's numbers go on.
    """
    dealt = rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    placed = settled(dealt.withColumns({"task": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "ranks")
    parts = placed.groupBy(*group, "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy(*group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shift = parts.select(*(F.col(g).alias(f"of_{g}") for g in group), F.col("task").alias("of_task"), (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    same = F.col("task") == F.col("of_task")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"of_{g}"))
    return placed.join(shift, same).select(*rows.columns, (F.col("place") + F.col("shift")).alias("rank"))
