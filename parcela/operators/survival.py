"""Shares of a group that outlast each length of time, when some have not ended yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survival_table(spells: DataFrame, group: list[str], length: str, ended: str, share: str) -> DataFrame:
    """Kaplan-Meier estimate: per group and length at which spells ended, at_risk, the number ended, and ``share``.

    Spells without an end count as at risk up to their length.  They are counted
    per length first, so the windows see one row per length, not per spell."""
    counts = spells.groupBy(*group, length).agg(
        F.count(F.lit(1)).alias("__spells"), F.sum(F.col(ended).cast("bigint")).alias(ended)
    )
    by_group = Window.partitionBy(*group)
    at_risk = F.sum("__spells").over(by_group.orderBy(F.col(length).desc()))
    steps = counts.withColumn("at_risk", at_risk).where(F.col(ended) > 0)
    left = F.product(1 - F.col(ended) / F.col("at_risk")).over(by_group.orderBy(length))
    return steps.select(*group, length, "at_risk", ended, left.alias(share))
