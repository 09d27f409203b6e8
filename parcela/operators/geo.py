"""Spatial operators: nearest municipality centre and near-duplicate groups.

Both use a grid of cells as the join key, so points are only compared with
nearby ones; neither emits all pairs of a large table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.functions import great_circle_km
from parcela.operators.graph import connected_components
from parcela.operators.sizing import broadcast_if_small
from parcela.rules import DEFAULT_RULES, Rules


def nearest_centres(points: DataFrame, centres: DataFrame, cell_deg: float = 0.2,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each point (pid, lat, lon) the centre (cid, clat, clon, plus payload
    columns) at the smallest great-circle distance ``d``; ties go to the
    smallest cid.

    Centres are bucketed into grid cells.  A point first searches the 3x3 cells
    around it; the answer is final when its distance does not exceed the
    distance from the point to the edge of the searched block.  Unresolved
    points search ever larger blocks, ending with one that covers every centre
    cell, so the result is exact.  The centre table is a fixed-size register
    and is broadcast after a size check."""
    payload = [c for c in centres.columns if c not in ("cid", "clat", "clon")]
    cen = (centres.withColumn("ci", F.floor(F.col("clat") / cell_deg))
           .withColumn("cj", F.floor(F.col("clon") / cell_deg)))
    lo_i, hi_i, lo_j, hi_j = cen.agg(F.min("ci"), F.max("ci"), F.min("cj"), F.max("cj")).first()
    out_cols = ["pid", "d", "cid", *payload]
    if lo_i is None:
        empty = [F.lit(None).cast("double").alias("d")] + [
            F.lit(None).cast(centres.schema[c].dataType).alias(c) for c in ["cid", *payload]]
        return points.select("pid", *empty).where(F.lit(False))
    cen = broadcast_if_small(cen, 5_000_000)
    pts = (points.select("pid", "lat", "lon")
           .withColumn("pi", F.floor(F.col("lat") / cell_deg))
           .withColumn("pj", F.floor(F.col("lon") / cell_deg))
           .checkpoint(eager=True))
    radius = rules.earth_radius_km
    phi = F.radians(F.col("lat"))
    results = []
    r = 1
    while True:
        probe = (pts.select("*", F.explode(F.sequence(F.lit(-r), F.lit(r))).alias("di"))
                 .select("*", F.explode(F.sequence(F.lit(-r), F.lit(r))).alias("dj")))
        joined = probe.join(cen, (F.col("pi") + F.col("di") == F.col("ci")) & (F.col("pj") + F.col("dj") == F.col("cj")))
        joined = joined.withColumn("d", great_circle_km(F.col("lat"), F.col("lon"), F.col("clat"), F.col("clon"), radius))
        best = joined.groupBy(F.col("pid").alias("best_pid")).agg(F.min(F.struct("d", "cid", *payload)).alias("b"))

        def to_meridian(edge_deg):
            return F.asin(F.least(F.lit(1.0), F.abs(F.sin(F.radians(F.col("lon") - edge_deg))) * F.cos(phi)))

        safe = F.lit(radius) * F.least(
            F.radians(F.col("lat") - (F.col("pi") - r) * cell_deg),
            F.radians((F.col("pi") + r + 1) * cell_deg - F.col("lat")),
            to_meridian((F.col("pj") - r) * cell_deg),
            to_meridian((F.col("pj") + r + 1) * cell_deg),
        )
        covers_all = ((F.col("pi") - r <= lo_i) & (F.col("pi") + r >= hi_i)
                      & (F.col("pj") - r <= lo_j) & (F.col("pj") + r >= hi_j))
        scored = pts.join(best, F.col("pid").eqNullSafe(F.col("best_pid")), "left").drop("best_pid")
        # Strictly inside the safe radius: a centre beyond the block at the same
        # distance could otherwise win the tie on its smaller id.
        done = covers_all | (F.col("b").isNotNull() & (F.col("b.d") < safe))
        results.append(scored.where(done).select("pid", "b.*"))
        rest = scored.where(~done).select("pid", "lat", "lon", "pi", "pj").checkpoint(eager=True)
        if rest.limit(1).count() == 0:
            break
        pts = rest
        r *= 3
    out = results[0]
    for f in results[1:]:
        out = out.unionByName(f)
    return out.select(*out_cols)


def proximity_groups(rows: DataFrame, max_km: float = 0.03, rules: Rules = DEFAULT_RULES,
                     attrs: tuple[str, ...] = ("offer_type", "property_type", "area")) -> DataFrame:
    """Connected groups of rows (listing_id, lat, lon, attrs) linked when their
    attributes are equal and they lie within ``max_km`` of each other.

    Rows at exactly the same point with equal attributes are first collapsed
    into one node (linked to it as a star), so a crowd of listings geocoded to
    one spot never produces all of its pairs.  Distinct points are compared
    only with points in the same or a neighbouring grid cell, whose side is at
    least ``max_km`` everywhere in the country box.  Returns listing_id,
    group_id (smallest listing id) and group_size, for groups of two or more."""
    lat_cell = max_km / 111.0 * 1.05
    lon_cell = max_km / (111.32 * math.cos(math.radians(max(abs(rules.lat_low), abs(rules.lat_high))))) * 1.05
    spots = rows.groupBy(*attrs, "lat", "lon").agg(F.min("listing_id").alias("spot"))
    members = rows.join(spots, [*attrs, "lat", "lon"]).select("listing_id", "spot")
    cells = (spots.withColumn("ci", F.floor(F.col("lat") / lat_cell))
             .withColumn("cj", F.floor(F.col("lon") / lon_cell)))
    probe = (cells.select("spot", *attrs, "lat", "lon", "ci", "cj",
                          F.explode(F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj"))
                                              for a in (-1, 0, 1) for b in (-1, 0, 1)])).alias("o"))
             .select(F.col("spot").alias("s1"), *attrs, F.col("lat").alias("lat1"), F.col("lon").alias("lon1"),
                     (F.col("ci") + F.col("o.di")).alias("ci"), (F.col("cj") + F.col("o.dj")).alias("cj")))
    near = probe.join(cells.select(F.col("spot").alias("s2"), *attrs, F.col("lat").alias("lat2"),
                                   F.col("lon").alias("lon2"), "ci", "cj"), [*attrs, "ci", "cj"])
    near = near.where(F.col("s1") < F.col("s2")).where(
        great_circle_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"), rules.earth_radius_km) <= max_km
    )
    edges = near.select(F.col("s1").alias("src"), F.col("s2").alias("dst")).unionByName(
        members.where(F.col("listing_id") != F.col("spot")).select(F.col("spot").alias("src"),
                                                                     F.col("listing_id").alias("dst"))
    )
    comp = connected_components(edges)
    sized = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sized, "component").where(F.col("group_size") >= 2).select(
        F.col("node").alias("listing_id"), F.col("component").alias("group_id"), "group_size"
    )
