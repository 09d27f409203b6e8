"""Prices and sale times by neighbourhood, room layout and kind of property."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.functions import read_float
from parcela.operators.clean import band_pred
from parcela.operators.neighbours import nearest_lists
from parcela.operators.regions import attach_region, region_labels
from parcela.operators.report import eligible_priced, with_region
from parcela.operators.sightings import market_spells
from parcela.operators.stats import group_price_stats
from parcela.operators.survival import survival_table
from parcela.operators.tiles import on_tiles
from parcela.operators.titles import titled_listings
from parcela.plans import inputs
from parcela.plans.report import typed_unique_listings
from parcela.rules import DEFAULT_RULES, Rules


def _placed(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    """Report-eligible listings that have an id and a positive price, with their point."""
    rows = eligible_priced(typed_unique_listings(spark, data_dir, rules), rules)
    return rows.where(F.col("listing_id").isNotNull() & (F.col("price") > 0)).select(
        F.col("listing_id").alias("id"), "offer_type", "property_type", F.col("area").cast("int").alias("area"),
        read_float("lat").alias("lat"), read_float("lon").alias("lon"), "price_per_m2",
    )


def comparable_listings(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, count: int = 5,
                        tolerance: float = 0.2) -> DataFrame:
    """The nearest listings of the same kind and similar size, with their prices per m2, for each listing."""
    rows = _placed(spark, data_dir, rules).checkpoint()
    near = nearest_lists(rows, rows, ["offer_type", "property_type"], count, tolerance, ("price_per_m2",), rules)
    own = rows.select(F.col("id").alias("listing_id"), F.col("price_per_m2").alias("own_price"))
    # One row per listing is joined; its comparables are unfolded after that.
    near = near.join(own, F.col("seeker") == F.col("listing_id")).select("listing_id", "own_price", F.posexplode("near").alias("nth", "near"))
    return near.select(
        "listing_id", (F.col("nth") + 1).alias("rank"), F.col("near.id").alias("comparable_id"), "near.distance_m",
        F.col("own_price").alias("price_per_m2"), F.col("near.price_per_m2").alias("comparable_price_per_m2"),
    )


def rental_yield(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, count: int = 20) -> DataFrame:
    """Yearly rent in percent of the price, from the median of the rents asked nearest to each home for sale."""
    rows = _placed(spark, data_dir, rules)
    rows = rows.where(band_pred(ratio=F.col("price_per_m2"), offer="offer_type", rules=rules)).checkpoint()
    sales, rents = (rows.where(F.col("offer_type") == kind) for kind in ("sale", "rent"))
    near = nearest_lists(sales, rents, ["property_type"], count, carry=("price_per_m2",), rules=rules)
    prices, found = F.array_sort("near.price_per_m2"), F.size("near")
    # The middle price, or both middle ones for an even number.
    middle = [F.get(prices, F.floor(n / 2).cast("int")).cast("double") / 2 for n in (found - 1, found)]
    around = near.where(found > 0).select(
        "seeker", found.alias("rentals"), F.array_max("near.distance_m").alias("farthest_m"), (middle[0] + middle[1]).alias("rent_per_m2"))
    return sales.join(around, F.col("id") == F.col("seeker"), "left").select(
        F.col("id").alias("listing_id"), "price_per_m2", F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        "farthest_m", "rent_per_m2",
        (100 * 12 * F.col("rent_per_m2") / F.col("price_per_m2").cast("double")).alias("yield_pct"),
    )


def title_details(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Room layout and area as each listing's title states them, and the area to go by."""
    rows = titled_listings(inputs.listings(spark, data_dir), rules)
    return rows.select("listing_id", "area", "layout", "title_area", "best_area")


def layout_price_report(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean and exact median price per m2 by region, offer type, property type and room layout.

    Listings whose own area is missing or implausible take part with the area
    in their title; ``from_title`` counts them."""
    titled = titled_listings(inputs.listings(spark, data_dir), rules)
    own = F.coalesce(F.col("area").between(rules.area_low, rules.area_high), F.lit(False))
    titled = titled.withColumn("from_title", (~own).cast("bigint")).withColumn("area", F.col("best_area"))
    rows = with_region(titled, region_labels(inputs.territories(spark, data_dir)), rules)
    keys = ["region", "offer_type", "property_type", "layout"]
    return group_price_stats(rows, keys, "price_per_m2", count="listings", sums=("from_title",)).select(
        *keys, "listings", "from_title", "avg_price_per_m2", "median_price_per_m2"
    )


def price_map_tiles(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES,
                    zooms: range = range(6, 15)) -> DataFrame:
    """Mean and exact median price per m2 of every tile of a web map, from the whole country to neighbourhoods."""
    rows = eligible_priced(typed_unique_listings(spark, data_dir, rules), rules).select(
        "offer_type", "property_type", "price_per_m2", read_float("lat").alias("lat"), read_float("lon").alias("lon")
    )
    keys = ["zoom", "x", "y", "offer_type", "property_type"]
    return group_price_stats(on_tiles(rows, "lat", "lon", zooms), keys, "price_per_m2", count="listings").select(
        *keys, "listings", "avg_price_per_m2", "median_price_per_m2"
    )


def time_on_market(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Share of listings still on offer after so many days, by region, offer type and property type."""
    spells = market_spells(inputs.run_items(spark, data_dir), inputs.scrape_runs(spark, data_dir))
    typed = typed_unique_listings(spark, data_dir, rules).select("listing_id", "offer_type", "property_type", "district_key")
    placed = attach_region(spells.join(typed, "listing_id"), region_labels(inputs.territories(spark, data_dir)))
    return survival_table(placed, ["region", "offer_type", "property_type"], "days", "withdrawn", "share_listed")
