"""Operators of the regional price report.

The report deduplicates over all scraped rows first, types the survivor
(number parsing, creation year, district alias and join key), joins regions,
filters, and aggregates price per m2 by year, region, offer and property type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.functions import (
    apply_aliases,
    created_year,
    in_box,
    listing_district_key,
    number,
    price_per_m2,
    read_float,
)
from parcela.operators.dedupe import dedupe_listings
from parcela.operators.regions import attach_region
from parcela.operators.stats import group_price_stats
from parcela.rules import DEFAULT_RULES, Rules

TYPED_COLUMNS = (
    "listing_id", "created_at", "year", "offer_type", "property_type", "price", "area",
    "district", "district_key", "lat", "lon",
)


def typed_listings(df: DataFrame, rules: Rules = DEFAULT_RULES, strict: bool = True,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """The report's typed row: renamed columns, parsed numbers and year,
    aliased district and its join key; coordinates stay raw text.  ``carry``
    names further columns to keep as they are."""
    district = apply_aliases("data_district", rules)
    return df.select(
        F.col("id").alias("listing_id"),
        F.col("createdAt").alias("created_at"),
        created_year("createdAt", strict=strict).alias("year"),
        F.col("data_offerType").alias("offer_type"),
        F.col("data_type").alias("property_type"),
        number("data_priceTotal").alias("price"),
        number("data_livingArea").alias("area"),
        district.alias("district"),
        listing_district_key(district).alias("district_key"),
        F.col("data_gpsCoord_lat").alias("lat"),
        F.col("data_gpsCoord_lon").alias("lon"),
        *carry,
    )


def typed_unique_listings(listings: DataFrame, rules: Rules = DEFAULT_RULES, strict: bool = True) -> DataFrame:
    """One typed row per id over all scraped rows (every type), before any filter."""
    return typed_listings(dedupe_listings(listings, rules), rules, strict)


def report_eligible(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Residential sale/rent rows with plausible area, a parsed price (zero and
    negative allowed) and coordinates inside the country box."""
    return typed.where(
        F.col("property_type").isin(*rules.residential_types)
        & F.col("offer_type").isin(*rules.offer_types)
        & F.col("area").between(rules.area_low, rules.area_high)
        & F.col("price").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
        & in_box(read_float("lat"), read_float("lon"), rules)
    )


def with_region(typed: DataFrame, lookup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eligible typed rows joined to every matching lookup row, priced per m2."""
    joined = attach_region(report_eligible(typed, rules), lookup)
    return joined.withColumn("price_per_m2", price_per_m2("price", "area"))


def regional_stats(rows: DataFrame) -> DataFrame:
    """Mean and exact median price per m2 per (year, region text, offer, type),
    with the region upper-cased after grouping, in report order."""
    stats = group_price_stats(rows, ["year", "region", "offer_type", "property_type"], "price_per_m2")
    return order_report(
        stats.select(
            "year",
            F.upper("region").alias("region_label"),
            "region",
            "offer_type",
            "property_type",
            "avg_price_per_m2",
            "median_price_per_m2",
        )
    ).drop("region").withColumnRenamed("region_label", "region").select(
        "year", "region", "offer_type", "property_type", "avg_price_per_m2", "median_price_per_m2"
    )


def order_report(df: DataFrame) -> DataFrame:
    """Year ascending NULLs last, region ascending NULLs first, then offer and
    property type (NULLs last); the raw region text breaks label ties."""
    keys = [
        F.col("year").asc_nulls_last(),
        F.col("region_label").asc_nulls_first() if "region_label" in df.columns else F.col("region").asc_nulls_first(),
        F.col("offer_type").asc_nulls_last(),
        F.col("property_type").asc_nulls_last(),
    ]
    if "region_label" in df.columns:
        keys.append(F.col("region").asc_nulls_first())
    return df.orderBy(*keys)


def offer_summary_by_region(priced: DataFrame, lookup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean price per m2 and rows of the staged priced listings, per region and offer type."""
    keyed = priced.withColumn("district_key", listing_district_key(apply_aliases("data_district", rules)))
    return attach_region(keyed, lookup).groupBy("region", F.col("data_offerType").alias("offer_type")).agg(
        F.avg("price_per_m2").cast("double").alias("avg_price_per_m2"),
        F.count(F.lit(1)).alias("count_rows"),
    )


def eligible_priced(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report-eligible typed rows with their price per m2, without the region join."""
    return report_eligible(typed, rules).withColumn("price_per_m2", price_per_m2("price", "area"))
