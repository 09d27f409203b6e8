"""Plausibility bands for price per m2 by repeated three-sigma clipping.

Per offer type: compute the mean m and population standard deviation s of
ln(ratio) over the rows still kept, keep rows with |ln(ratio) - m| <= k*s, and
repeat until a round removes nothing.  Each round is one aggregate over a
narrow, checkpointed (offer, ratio) table; the driver only carries a few
numbers per offer type between rounds.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _kept(conds: list[tuple[float, float]]) -> Column:
    x = F.col("band_lx")
    if not conds:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [F.abs(x - F.lit(m)) <= F.lit(k_s) for m, k_s in conds])


def sigma_clip_bands(rows: DataFrame, offer: str = "offer_type", ratio: str = "ratio", k: float = 3.0) -> DataFrame:
    """Per offer type: rounds run, rows kept, and the lowest and highest kept ratio.

    ``rows`` holds positive ratios.  The loop ends when every offer type has
    had a round that removed nothing."""
    spark = rows.sparkSession
    narrow = rows.select(F.col(offer).alias("band_offer"), F.col(ratio).alias("band_ratio"),
                         F.ln(F.col(ratio).cast("double")).alias("band_lx"))
    narrow = narrow.checkpoint(eager=True)
    offers = [r.band_offer for r in narrow.select("band_offer").distinct().collect()]
    conds: dict = {o: [] for o in offers}
    rounds: dict = {o: 0 for o in offers}
    done: dict = {}

    def stats():
        cases = None
        for o in offers:
            if o in done:
                continue
            c = (F.col("band_offer") == F.lit(o)) & _kept(conds[o])
            cases = c if cases is None else cases | c
        if cases is None:
            return {}
        agg = narrow.where(cases).groupBy("band_offer").agg(
            F.count(F.lit(1)).alias("n"), F.avg("band_lx").alias("m"), F.stddev_pop("band_lx").alias("s"),
            F.min("band_ratio").alias("lo"), F.max("band_ratio").alias("hi"),
        )
        return {r.band_offer: r for r in agg.collect()}

    current = stats()
    while len(done) < len(offers):
        for o in offers:
            if o in done:
                continue
            cur = current.get(o)
            if cur is None or cur.n == 0:
                done[o] = (rounds[o], 0, None, None)
                continue
            rounds[o] += 1
            # Equal ratios have no spread; their mean can still be off by a rounding error.
            conds[o].append((cur.m, math.inf if cur.lo == cur.hi else k * cur.s))
        nxt = stats()
        for o in offers:
            if o in done:
                continue
            cur, new = current.get(o), nxt.get(o)
            new_n = new.n if new is not None else 0
            if new_n == cur.n:
                done[o] = (rounds[o], cur.n, cur.lo, cur.hi)
        current = nxt
    schema = "offer_type string, rounds int, kept_rows bigint, low double, high double"
    return spark.createDataFrame(
        [(o, r, n, float(lo) if lo is not None else None, float(hi) if hi is not None else None)
         for o, (r, n, lo, hi) in done.items()],
        schema,
    )
