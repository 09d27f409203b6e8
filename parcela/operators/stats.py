"""Exact group medians without holding a group in one task.

Spark's ``median``/``percentile`` keep every distinct value of a group in one
aggregation buffer, which breaks when a single group holds a large share of
all rows.  ``group_price_stats`` computes the exact median in two passes:

1. One aggregate per group gives the row count, the exact mean and a bracket
   ``[lo, hi]`` from ``percentile_approx`` at 0.5 -/+ a margin that exceeds the
   sketch's rank error (1/accuracy of the group size, a deterministic bound).
   The sketch has fixed size per group and merges map-side.
2. Rows below ``hi`` are pre-aggregated per (group, value); rows below ``lo``
   collapse into a single counter row per group.  A running sum over that
   short list (about 4/accuracy of the group) locates the two middle ranks.

The median of an even count is the mean of the two middle values.  NULL values
are ignored; NULL group keys form groups of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ACCURACY = 10_000
# Bracket half-width in quantile units: twice the sketch's rank error.
_MARGIN = 2.0 / _ACCURACY


# Group tables up to this many rows are broadcast; larger ones are shuffled.
MAX_BROADCAST_GROUPS = 1_000_000


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], small: bool) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(F.broadcast(renamed) if small else renamed, cond, "inner").drop(*[f"__r_{k}" for k in keys])


def group_price_stats(df: DataFrame, keys: list[str], value: str,
                      mean: str | None = "avg_price_per_m2", median: str | None = "median_price_per_m2",
                      count: str | None = None, accuracy: int = _ACCURACY, sums: tuple[str, ...] = ()) -> DataFrame:
    """Per group of ``keys``: optional row count, exact mean and exact median of
    ``value`` (both double).  ``count`` counts rows, NULL values included;
    the columns ``sums`` are added up."""
    # The narrow (keys, value) rows are read by three passes; checkpointing them
    # once keeps the upstream plan (dedupe, joins) from running three times.
    df = df.select(*keys, value, *sums).checkpoint(eager=True)
    v = F.col(value)
    margin = 2.0 / accuracy
    aggs: list[Column] = [F.count(v).alias("__n"), *(F.sum(c).alias(c) for c in sums)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    if mean:
        aggs.append(F.avg(v).cast("double").alias(mean))
    if median:
        aggs.append(
            F.percentile_approx(v, [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("__br")
        )
    stats = df.groupBy(*keys).agg(*aggs)
    if not median:
        return stats.drop("__n")

    # One row per group, materialised once; its size decides the join strategy.
    stats = stats.checkpoint(eager=True)
    small = stats.count() <= MAX_BROADCAST_GROUPS
    br = stats.select(*keys, "__n", F.col("__br")[0].alias("__lo"), F.col("__br")[1].alias("__hi"))
    near = _null_safe_join(df.where(v.isNotNull()).select(*keys, v.alias("__v")), br, keys, small)
    near = near.where(F.col("__v") <= F.col("__hi")).withColumn(
        "__v", F.when(F.col("__v") < F.col("__lo"), F.lit(None)).otherwise(F.col("__v"))
    )
    counted = near.groupBy(*keys, "__n", "__v").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*keys).orderBy(F.col("__v").asc_nulls_first())
    ranked = counted.withColumn("__cum", F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    k1 = F.floor((F.col("__n") + 1) / 2)
    k2 = F.floor(F.col("__n") / 2) + 1
    prev = F.col("__cum") - F.col("__c")
    hit1 = (prev < k1) & (k1 <= F.col("__cum"))
    hit2 = (prev < k2) & (k2 <= F.col("__cum"))
    mid = (
        ranked.where(F.col("__v").isNotNull() & (hit1 | hit2))
        .groupBy(*keys)
        .agg(
            F.max(F.when(hit1, F.col("__v"))).alias("__m1"),
            F.max(F.when(hit2, F.col("__v"))).alias("__m2"),
        )
        .select(*keys, ((F.col("__m1") + F.col("__m2")).cast("double") / 2).alias(median))
    )
    out = stats.drop("__br", "__n")
    # Every group with at least one value has a median row; keep all-NULL groups.
    mid = mid.select(*[F.col(k).alias(f"__m_{k}") for k in keys], median)
    out = out.join(
        F.broadcast(mid) if small else mid,
        [out[k].eqNullSafe(F.col(f"__m_{k}")) for k in keys] if keys else F.lit(True),
        "left",
    ).drop(*[f"__m_{k}" for k in keys])
    return out
