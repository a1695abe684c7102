"""Value distributions and banded share checks.

A share is a value's count over all filtered rows (NULL included in the
denominator), as a percentage rounded to 2 places. The total is a one-row
aggregate cross-joined (broadcast) onto the per-value counts, so no global
window funnels rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions import norm

BAND_SCHEMA = "value STRING, min_pct DOUBLE, max_pct DOUBLE"


def value_distribution(rows: DataFrame, value: Column) -> DataFrame:
    """(value, count, pct) per distinct value; NULL is its own group. No rows, no output."""
    counts = rows.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("count"))
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(total).select(
        "value", "count", F.round(F.col("count") * 100.0 / F.col("_total"), 2).alias("pct")
    )


def distribution_check(rows: DataFrame, col: str, bands: DataFrame) -> DataFrame:
    """Per expected value: its share (values compared trimmed, case-insensitively),
    the band, whether it is broken, and the number of broken bands on every row.

    A listed value that is absent has 0%; unlisted values and NULL only count in
    the denominator. No qualifying rows gives no output.
    """
    shares = value_distribution(rows, norm(col)).where(F.col("value").isNotNull())
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    # The band list is configuration (a few values); the observed values are not
    # bounded, so the bands are the broadcast side and every band keeps its row.
    keyed = bands.withColumn("_key", norm("value"))
    observed = shares.select(F.col("value").alias("_key"), F.col("pct").alias("_pct"))
    joined = observed.join(F.broadcast(keyed), "_key", "right")
    with_total = joined.crossJoin(total).where(F.col("_total") > 0)
    pct = F.coalesce(F.col("_pct"), F.lit(0.0))
    broken = ~pct.between(F.col("min_pct"), F.col("max_pct"))
    out = with_total.select("value", pct.alias("pct"), "min_pct", "max_pct", broken.alias("broken"))
    tally = out.agg(F.count_if(F.col("broken")).alias("broken_bands"))
    return out.crossJoin(tally)


def ratio_band(rows: DataFrame, numerator: str, denominator: str, low: float, high: float) -> DataFrame:
    """A pooled ratio 100 * sum(num) / sum(den) that must lie in [low, high]."""
    agg = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(numerator).alias("_num"),
        F.sum(denominator).alias("_den"),
    )
    rate = F.when(F.col("rows") > 0, F.try_divide(F.col("_num") * 100.0, F.col("_den").cast("double")))
    return agg.select(
        rate.alias("valid_rate"),
        F.col("rows").cast("bigint").alias("rows"),
        F.when(F.col("rows") > 0, ~rate.between(low, high)).alias("broken"),
    )


def bands_frame(spark, bands: list[tuple[str, float, float]]) -> DataFrame:
    return spark.createDataFrame([(v, float(lo), float(hi)) for v, lo, hi in bands], BAND_SCHEMA)
