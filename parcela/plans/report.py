"""The regional price report and the jobs built on its typed, deduplicated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcela.functions import apply_aliases, listing_district_key
from parcela.operators import regions
from parcela.operators import report as ops
from parcela.operators.sizing import broadcast_if_small
from parcela.operators.stats import group_price_stats
from parcela.plans import inputs
from parcela.rules import DEFAULT_RULES, Rules


def typed_unique_listings(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One typed row per listing id over all scraped rows."""
    return ops.typed_unique_listings(inputs.listings(spark, data_dir), rules)


def region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct district, join key and region triples of the territory register."""
    return regions.region_lookup(inputs.territories(spark, data_dir))


def listings_with_region(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report-eligible listings, each joined to its region and priced per m2."""
    typed = typed_unique_listings(spark, data_dir, rules)
    return ops.with_region(typed, region_lookup(spark, data_dir), rules)


def regional_price_report(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean and exact median price per m2 by year, region, offer and property type."""
    return ops.regional_stats(listings_with_region(spark, data_dir, rules))


def district_match_keys(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per distinct raw district text: the alias applied, its join key, whether
    the register knows the key, and how many raw rows carry the text."""
    texts = inputs.listings(spark, data_dir).groupBy("data_district").agg(F.count(F.lit(1)).alias("rows"))
    district = apply_aliases("data_district", rules)
    keyed = texts.select(
        "data_district", district.alias("district"), listing_district_key(district).alias("district_key"), "rows"
    )
    known = region_lookup(spark, data_dir).select(F.col("district_key").alias("__known")).distinct()
    joined = keyed.join(broadcast_if_small(known, 1_000_000), F.col("district_key") == F.col("__known"), "left")
    return joined.select(
        "data_district", "district", "district_key", F.col("__known").isNotNull().alias("matched"), "rows"
    )


def unmatched_districts(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """District texts (after aliases) of report-eligible listings that find no
    region, most frequent first."""
    rows = listings_with_region(spark, data_dir, rules).where(F.col("region").isNull())
    return (
        rows.groupBy("district")
        .agg(F.first("district_key").alias("district_key"), F.count(F.lit(1)).alias("listings"))
        .orderBy(F.col("listings").desc(), F.col("district").asc_nulls_last())
    )


def lookup_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join keys held by two or more lookup rows, which multiply listings in the join."""
    return (
        region_lookup(spark, data_dir)
        .groupBy("district_key")
        .agg(
            F.count(F.lit(1)).alias("lookup_rows"),
            F.count_distinct("official_district").alias("spellings"),
            F.count_distinct("region").alias("regions"),
        )
        .where(F.col("lookup_rows") >= 2)
    )


def _eligible(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    return ops.eligible_priced(typed_unique_listings(spark, data_dir, rules), rules)


def yearly_price_trend(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """National mean and exact median price per m2 by year, offer and property type."""
    return group_price_stats(_eligible(spark, data_dir, rules), ["year", "offer_type", "property_type"],
                             "price_per_m2", count="listings").select(
        "year", "offer_type", "property_type", "listings", "avg_price_per_m2", "median_price_per_m2"
    )


def district_price_stats(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean, exact median and count of price per m2 by official district,
    region, offer and property type; unmatched listings form the NULL group."""
    keys = ["official_district", "region", "offer_type", "property_type"]
    return group_price_stats(listings_with_region(spark, data_dir, rules), keys, "price_per_m2",
                             count="listings").select(*keys, "listings", "avg_price_per_m2", "median_price_per_m2")


def top_districts_by_listings(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES,
                              top: int = 20) -> DataFrame:
    """The ``top`` district keys with the most eligible listings per offer type."""
    counts = _eligible(spark, data_dir, rules).groupBy("offer_type", "district_key").agg(
        F.count(F.lit(1)).alias("listings")
    )
    w = Window.partitionBy("offer_type").orderBy(F.col("listings").desc(), F.col("district_key").asc_nulls_last())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("offer_type", F.col("rank").cast("int"), "district_key", "listings")
    )


def approx_distinct_listings(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listing ids per offer and property type of the raw scrape."""
    return inputs.listings(spark, data_dir).groupBy("data_offerType", "data_type").agg(
        F.approx_count_distinct("id", rsd).alias("approx_ids")
    )


def approx_regional_median(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES,
                           accuracy: int = 10_000) -> DataFrame:
    """The regional report with an approximate median (rank error about
    1/accuracy of the group) and the exact mean, in one aggregate."""
    rows = listings_with_region(spark, data_dir, rules)
    stats = rows.groupBy("year", "region", "offer_type", "property_type").agg(
        F.avg("price_per_m2").cast("double").alias("avg_price_per_m2"),
        F.percentile_approx("price_per_m2", 0.5, accuracy).cast("double").alias("median_price_per_m2"),
    )
    return ops.order_report(stats.withColumn("region_label", F.upper("region"))).select(
        "year", F.col("region_label").alias("region"), "offer_type", "property_type",
        "avg_price_per_m2", "median_price_per_m2",
    )


def price_per_m2_deciles(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES,
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of price per m2 per offer type over eligible listings."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    per_offer = _eligible(spark, data_dir, rules).groupBy("offer_type").agg(
        F.percentile_approx("price_per_m2", qs, accuracy).alias("__v")
    )
    return per_offer.select(
        "offer_type",
        F.posexplode("__v").alias("__i", "__p"),
    ).select(
        "offer_type",
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("__i") + 1).alias("quantile"),
        F.col("__p").cast("double").alias("price_per_m2"),
    )
