"""Generic check builders.

A check measures one number, its ``result_value``; a rule fails when it is above 0.
There are two shapes:

* :class:`AggMetric` -- the value is a function of aggregates over one table. The
  suite fuses every such metric over the same table into a single ``agg`` so the
  table is scanned once however many rules read it.
* :class:`FrameMetric` -- the value needs a grouping or a join; the builder returns
  a one-row DataFrame. Joins that count matching pairs aggregate each side by key
  first, so a hot key costs one partial aggregate instead of a fan-out of pairs.

NULL predicates never count as violations (``count_if`` over a coalesced
predicate), matching SQL's treatment of unknown conditions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import count_where, ts_lit

ValueFn = Callable[[Callable[[str], Column]], Column]


@dataclass
class AggMetric:
    """A value computed from aggregates over ``table``.

    ``aggs`` maps local names to aggregate expressions; ``value`` receives a lookup
    from those names to the aggregated columns and returns the result expression.
    ``scope`` optionally restricts the rows any of the aggregates can see; when all
    metrics over a table have a scope, the fused scan filters on their union.
    """

    table: str
    aggs: dict[str, Column]
    value: ValueFn
    scope: Column | None = None
    #: For a check of single rows: which rows break it.
    bad: Column | None = None

    def frame(self, source: DataFrame) -> DataFrame:
        """Evaluate alone, as a one-row DataFrame."""
        rows = source.filter(self.scope) if self.scope is not None else source
        named = [c.alias(k) for k, c in self.aggs.items()]
        return rows.agg(*named).select(self.value(F.col).cast("double").alias("result_value"))


@dataclass
class FrameMetric:
    """A value computed by a one-row DataFrame built from the named tables."""

    tables: Sequence[str]
    build: Callable[..., DataFrame]
    params: dict = field(default_factory=dict)

    def frame(self, *sources: DataFrame) -> DataFrame:
        out = self.build(*sources, **self.params)
        return out.select(F.col("result_value").cast("double").alias("result_value"))


# ---------------------------------------------------------------- aggregate shapes


def row_check(table: str, bad: Column, scope: Column | None = None) -> AggMetric:
    """Number of rows where ``bad`` holds."""
    return AggMetric(table, {"n": count_where(bad)}, lambda c: c("n"), scope, bad)


def must_exist(table: str, where: Column | None = None) -> AggMetric:
    """1 when no row satisfies ``where`` (or the table is empty), else 0."""
    agg = count_where(where) if where is not None else F.count(F.lit(1))
    return AggMetric(table, {"n": agg}, lambda c: F.when(c("n") == 0, 1).otherwise(0))


def count_cap(table: str, where: Column, cap: int, scope: Column | None = None) -> AggMetric:
    """How many matching rows exceed ``cap`` (0 when within it)."""
    return AggMetric(
        table, {"n": count_where(where)}, lambda c: F.greatest(c("n") - F.lit(cap), F.lit(0)), scope
    )


def ratio_cap(
    table: str, window: Column, hit: Column, cap_pct: float, min_rows: int
) -> AggMetric:
    """The hit percentage (2 places, half up) of the window when above ``cap_pct``
    and the window holds at least ``min_rows`` rows; otherwise 0."""

    def value(c):
        share = F.round(F.try_divide(c("hits") * F.lit(100.0), c("rows").cast("double")), 2)
        return F.when((c("rows") >= min_rows) & (share > cap_pct), share).otherwise(F.lit(0.0))

    return AggMetric(
        table,
        {"rows": count_where(window), "hits": count_where(window & hit)},
        value,
        window,
    )


def stale(table: str, ts: str, as_of, max_age: dt.timedelta) -> AggMetric:
    """1 when the newest ``ts`` is NULL (no rows) or older than ``max_age`` at ``as_of``."""
    from vigil.functions import as_datetime

    limit = ts_lit(as_datetime(as_of) - max_age)

    def value(c):
        newest = c("newest")
        return F.when(newest.isNull() | (newest < limit), 1).otherwise(0)

    return AggMetric(table, {"newest": F.max(ts)}, value)


def daily_metric(table: str, on_day: Column, where: Column | None = None) -> AggMetric:
    """Rows of one calendar day (optionally filtered); the series an anomaly detector scores."""
    cond = on_day if where is None else on_day & where
    return AggMetric(table, {"n": count_where(cond)}, lambda c: c("n"), on_day)


# ---------------------------------------------------------------- grouping and joins


def _one(df: DataFrame, value: Column) -> DataFrame:
    return df.agg(value.alias("result_value"))


def group_check(
    df: DataFrame, keys: Sequence[Column], where: Column | None, aggs: dict[str, Column], having: Column
) -> DataFrame:
    """Number of groups of ``keys`` (NULL keys form a group) satisfying ``having``."""
    rows = df.filter(where) if where is not None else df
    named = [c.alias(k) for k, c in aggs.items()]
    groups = rows.groupBy(*[k.alias(f"k{i}") for i, k in enumerate(keys)]).agg(*named)
    return _one(groups.filter(having), F.count(F.lit(1)))


def matching_pairs(left: DataFrame, left_key: Column, right: DataFrame, right_key: Column) -> DataFrame:
    """Number of (left, right) row pairs with equal non-NULL keys.

    Both sides are first reduced to (key, rows); the pair count is the sum of the
    products, so duplicated keys multiply exactly as an inner join would, without
    materialising the pairs.
    """
    lhs = left.select(left_key.alias("k")).where(F.col("k").isNotNull()).groupBy("k").agg(
        F.count(F.lit(1)).alias("ln")
    )
    rhs = right.select(right_key.alias("k")).where(F.col("k").isNotNull()).groupBy("k").agg(
        F.count(F.lit(1)).alias("rn")
    )
    joined = lhs.join(rhs, "k", "inner")
    return _one(joined, F.coalesce(F.sum(F.col("ln") * F.col("rn")), F.lit(0)))


def without_partner(left: DataFrame, left_key: Column, right: DataFrame, right_key: Column) -> DataFrame:
    """Rows of ``left`` whose key matches no ``right`` key; a NULL key never matches.

    Left rows are counted per key first, so a hot key reaches the join as one row.
    """
    keys = right.select(right_key.alias("k")).where(F.col("k").isNotNull()).distinct()
    probe = left.select(left_key.alias("k")).groupBy("k").agg(F.count(F.lit(1)).alias("rows"))
    return _one(probe.join(keys, "k", "left_anti"), F.coalesce(F.sum("rows"), F.lit(0)))


def orphans(
    child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, null_is_orphan: bool
) -> DataFrame:
    """Child rows without a parent. NULL child keys count only when ``null_is_orphan``."""
    rows = child if null_is_orphan else child.where(F.col(child_key).isNotNull())
    return without_partner(rows, F.col(child_key), parent, F.col(parent_key))


def counter_match(
    parent: DataFrame,
    parent_key: str,
    counter: str,
    child: DataFrame,
    child_key: str,
    child_hit: Column,
    slack: int,
) -> DataFrame:
    """Parents whose ``counter`` differs by more than ``slack`` from their matching
    child rows (none counts as 0). The child side is aggregated per key before the join."""
    detail = (
        child.where(child_hit)
        .groupBy(F.col(child_key).alias("_k"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = parent.join(detail, parent[parent_key] == detail["_k"], "left")
    diff = F.abs(F.col(counter) - F.coalesce(F.col("_n"), F.lit(0)))
    return _one(joined, count_where(diff > slack))


def required_tables(spark: SparkSession, required: Sequence[str], present: Sequence[str]) -> DataFrame:
    """Number of required table names absent from the catalogue."""
    need = spark.createDataFrame([(n,) for n in sorted(set(required))], "name STRING")
    have = spark.createDataFrame([(n,) for n in sorted(set(present))] or [("",)], "name STRING")
    return _one(need.join(have, "name", "left_anti"), F.count(F.lit(1)))
