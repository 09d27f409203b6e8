"""Jobs that enrich or repair listings beyond the cleaning rules: region from
coordinates, fuzzy district suggestions, cross-id duplicates and data-driven
price bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.functions import in_box, price_per_m2, read_float
from parcela.operators import bands, fuzzy, geo
from parcela.plans import inputs
from parcela.plans.report import listings_with_region, region_lookup, typed_unique_listings
from parcela.plans.staged import _stage
from parcela.rules import DEFAULT_RULES, Rules


def region_from_coordinates(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For report-eligible listings whose district finds no region, the
    nearest municipality centre of the register and its district and region."""
    lost = listings_with_region(spark, data_dir, rules).where(F.col("region").isNull())
    points = lost.select(F.col("listing_id").alias("pid"), read_float("lat").alias("lat"), read_float("lon").alias("lon"))
    centres = inputs.territories(spark, data_dir).where(
        F.col("obec_lat").isNotNull() & F.col("obec_lon").isNotNull()
    ).select(
        F.col("obec_kod").alias("cid"), F.col("obec_lat").alias("clat"), F.col("obec_lon").alias("clon"),
        F.col("okres_text").alias("official_district"), F.col("kraj_text").alias("region"),
    )
    best = geo.nearest_centres(points, centres, rules=rules)
    return best.select(
        F.col("pid").alias("listing_id"), F.col("cid").alias("obec_kod"), "official_district", "region",
        F.col("d").alias("distance_km"),
    )


def fuzzy_district_match(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES,
                         max_distance: int = 2) -> DataFrame:
    """For each unmatched listing district key, the closest register key within
    ``max_distance`` edits."""
    known = region_lookup(spark, data_dir).select(F.col("district_key").alias("key")).where(F.col("key").isNotNull())
    keys = typed_unique_listings(spark, data_dir, rules).select(F.col("district_key").alias("key"))
    unknown = keys.where(F.col("key").isNotNull() & (F.col("key") != "")).join(known, "key", "left_anti")
    return fuzzy.closest_keys(unknown, known, max_distance)


def cross_id_duplicate_groups(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES,
                              max_km: float = 0.03) -> DataFrame:
    """Groups of listings with different ids that share type, offer and area
    and lie within ``max_km`` of each other (transitively)."""
    typed = typed_unique_listings(spark, data_dir, rules)
    lat, lon = read_float("lat"), read_float("lon")
    rows = typed.where(
        F.col("listing_id").isNotNull() & F.col("offer_type").isNotNull()
        & F.col("property_type").isNotNull() & F.col("area").isNotNull()
        & F.coalesce(in_box(lat, lon, rules), F.lit(False))
    ).select("listing_id", "offer_type", "property_type", "area", lat.alias("lat"), lon.alias("lon"))
    return geo.proximity_groups(rows, max_km, rules)


def iterative_price_bands(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES,
                          k: float = 3.0) -> DataFrame:
    """Per-offer price-per-m2 bands from repeated k-sigma clipping of ln(ratio)."""
    logical = _stage(spark, data_dir, "logical", rules)
    rows = logical.where(F.col("data_offerType").isin("rent", "sale")).select(
        F.col("data_offerType").alias("offer_type"),
        price_per_m2("data_priceTotal", "data_livingArea").alias("ratio"),
    ).where(F.col("ratio") > 0)
    return bands.sigma_clip_bands(rows, k=k)


