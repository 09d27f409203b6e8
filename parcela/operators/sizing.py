"""Size checks before broadcasting.

A side is broadcast only when a cheap bounded count proves it small; beyond
the bound the join is left to the planner (sort-merge, with AQE able to switch
at run time)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even
    when the side turns out to be large."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
