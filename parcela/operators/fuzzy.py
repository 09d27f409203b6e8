"""Closest known district key within a small edit distance.

Candidates come from deletion neighbourhoods: two strings within edit
distance d share a string reachable from each by at most d deletions of code
points.  Each key expands to its deletion variants, the two sides are
equi-joined on the variant, and only those candidate pairs get an exact
Levenshtein distance.  No pair of keys is compared without sharing a variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _delete_one(s: Column) -> Column:
    """All strings with one code point of ``s`` removed (empty for '')."""
    positions = F.when(F.length(s) > 0, F.sequence(F.lit(1), F.length(s))).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(positions, lambda i: F.concat(F.substr(s, F.lit(1), i - 1), F.substr(s, i + 1)))


def deletion_variants(key: Column, max_deletions: int = 2) -> Column:
    """Distinct strings obtained from ``key`` by deleting up to
    ``max_deletions`` code points, the key itself included."""
    out = F.array(key)
    level = F.array(key)
    for _ in range(max_deletions):
        level = F.array_distinct(F.flatten(F.transform(level, _delete_one)))
        out = F.concat(out, level)
    return F.array_distinct(out)


def closest_keys(unknown: DataFrame, known: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each ``key`` of ``unknown``, the ``key`` of ``known`` at the smallest
    code-point edit distance (ties: smallest key), if at most ``max_distance``.

    Returns district_key, matched_key, distance."""
    u = unknown.select(F.col("key").alias("district_key")).distinct()
    k = known.select(F.col("key").alias("matched_key")).distinct()
    # Other texts have no partner, and long ones would have very many variants.
    size = F.length("matched_key")
    sizes = k.select(F.explode(F.sequence(size - max_distance, size + max_distance)).alias("size")).distinct()
    u = u.join(sizes, F.length("district_key") == F.col("size"), "left_semi")
    uv = u.select("district_key", F.explode(deletion_variants(F.col("district_key"), max_distance)).alias("v"))
    kv = k.select("matched_key", F.explode(deletion_variants(F.col("matched_key"), max_distance)).alias("v"))
    pairs = uv.join(kv, "v").select("district_key", "matched_key").distinct()
    scored = pairs.withColumn("distance", F.levenshtein("district_key", "matched_key")).where(
        F.col("distance") <= max_distance
    )
    best = scored.groupBy("district_key").agg(F.min(F.struct("distance", "matched_key")).alias("b"))
    return best.select("district_key", F.col("b.matched_key").alias("matched_key"),
                       F.col("b.distance").cast("int").alias("distance"))
