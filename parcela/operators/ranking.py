"""Ranks, medians and samples within groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def place_in_groups(rows: DataFrame, group: list[str], value: str, weight: str | None, before: str, total: str) -> DataFrame:
    """``rows`` with the weight of those with a smaller value in their group, and the group's whole weight.

    Without ``weight`` rows are counted.  Rows are sorted over all tasks, so a
    group fills as many partitions as it needs.  What is smaller is the sum
    over earlier partitions and over earlier rows of the same one."""
    w = F.col(weight) if weight else F.lit(1)
    spread = rows.repartitionByRange(*group, value).withColumn("__part", F.spark_partition_id()).checkpoint()
    sums = spread.groupBy(*group, "__part").agg(F.sum(w).alias("__sum"))
    sums = sums.select(
        *(F.col(c).alias(f"__{c}") for c in group), F.col("__part").alias("__of"),
        (F.sum("__sum").over(Window.partitionBy(*group).orderBy("__part")) - F.col("__sum")).alias("__earlier"),
        F.sum("__sum").over(Window.partitionBy(*group)).alias(total),
    )
    upto = Window.partitionBy(*group, "__part").orderBy(value).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    equal = Window.partitionBy(*group, "__part", value)
    local = spread.withColumn("__smaller", F.sum(w).over(upto) - F.sum(w).over(equal))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in group] + [F.col("__part") == F.col("__of")]
    return local.join(sums, same).select(*rows.columns, (F.col("__earlier") + F.col("__smaller")).alias(before), total)


def rank_in_groups(rows: DataFrame, group: list[str], value: str, rank: str, total: str) -> DataFrame:
    """``rows`` with their rank by ``value``, 1 for the smallest and equal for equals, and the size of their group."""
    return place_in_groups(rows, group, value, None, rank, total).withColumn(rank, F.col(rank) + 1)


def stats_of_counts(counts: DataFrame, group: list[str], value: str, count: str) -> DataFrame:
    """Mean and exact median of each group, from one row per value with the number of times it occurs."""
    n, total = F.col(count), F.col("__total")
    at = lambda k: F.max(F.when((F.col("__before") < k) & (k <= F.col("__before") + n), F.col(value)))
    placed = place_in_groups(counts, group, value, count, "__before", "__total")
    return placed.groupBy(*group).agg(
        (F.sum(F.col(value) * n).cast("double") / F.sum(n)).alias("avg_price_per_m2"),
        ((at(F.floor((total + 1) / 2)) + at(F.floor(total / 2) + 1)).cast("double") / 2).alias("median_price_per_m2"),
    )


def smallest_digests(rows: DataFrame, group: list[str], key: str, n: int, seed: str) -> DataFrame:
    """The ``n`` rows of each group whose key, hashed with the seed, sorts first.

    Every task passes on ``n`` rows of a group at most."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key)), 256)
    place = F.row_number().over(Window.partitionBy(*group).orderBy("__digest"))
    return rows.withColumn("__digest", digest).withColumn("__place", place).where(F.col("__place") <= n).drop("__digest", "__place")
