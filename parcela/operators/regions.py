"""District-to-region matching.

The register is a fixed-size reference (one row per municipality), so its
distinct (district, key, region) triples are small; ``attach_region`` still
checks that size before broadcasting and falls back to a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.functions import register_district_key
from parcela.operators.sizing import broadcast_if_small


def region_lookup(territories: DataFrame) -> DataFrame:
    """Distinct (official_district, district_key, region) triples; no aliases,
    no case change.  A key may repeat (two spellings, two region texts)."""
    return (
        territories.select(
            F.col("okres_text").alias("official_district"),
            register_district_key("okres_text").alias("district_key"),
            F.col("kraj_text").alias("region"),
        )
        .distinct()
    )


def region_labels(territories: DataFrame) -> DataFrame:
    """The lookup with upper-case regions and no spellings of districts, so that
    a listing joins each region once however the register writes it."""
    return region_lookup(territories).select(
        F.lit(None).cast("string").alias("official_district"), "district_key", F.upper("region").alias("region")
    ).distinct()


def attach_region(df: DataFrame, lookup: DataFrame, key: str = "district_key") -> DataFrame:
    """Left join every lookup row with an equal key; unmatched rows keep a NULL
    official_district and region.  A key held by two lookup rows duplicates the
    listing, by design."""
    right = lookup.select(
        F.col("district_key").alias("__lookup_key"), "official_district", "region"
    )
    right = broadcast_if_small(right, max_rows=1_000_000)
    return df.join(right, F.col(key) == F.col("__lookup_key"), "left").drop("__lookup_key")
