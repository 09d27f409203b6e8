"""What reviewers of the listings look at: gaps, thin districts, fair samples and each listing's price rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.functions import apply_aliases, is_missing, listing_district_key, register_district_key
from parcela.operators import regions
from parcela.operators.dedupe import dedupe_listings
from parcela.operators.profile import MISSING_REPORT_COLUMNS
from parcela.operators.ranking import rank_in_groups, smallest_digests
from parcela.operators.report import report_eligible, typed_listings
from parcela.plans import inputs
from parcela.plans.report import listings_with_region
from parcela.plans.staged import _stage
from parcela.rules import DEFAULT_RULES, Rules


def missing_field_combinations(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For every set of fields, how many unique listings miss exactly these, and how many miss at least these.

    One pass counts the listings by a bit mask of what they miss; the rest
    works on those few counts."""
    fields = MISSING_REPORT_COLUMNS
    bits = sum((F.when(is_missing(c, rules), 1 << k).otherwise(0) for k, c in enumerate(fields)), F.lit(0))
    masks = _stage(spark, data_dir, "unique", rules, whole_rows=False).groupBy(bits.alias("mask")).count()
    within = F.filter(F.sequence(F.lit(0), F.lit((1 << len(fields)) - 1)), lambda s: s.bitwiseAND(F.col("mask")) == s)
    counts = masks.select("mask", "count", F.explode(within).alias("id")).groupBy("id").agg(
        F.sum(F.when(F.col("id") == F.col("mask"), F.col("count"))).alias("only"), F.sum("count").alias("least")
    )
    named = F.array_join(F.array(*[F.when(F.col("id").bitwiseAND(F.lit(1 << k)) != 0, c) for k, c in enumerate(fields)]), ",")
    return spark.range(1 << len(fields)).join(counts, "id", "left").select(
        named.alias("missing_fields"),
        F.coalesce("only", F.lit(0)).cast("bigint").alias("only_these"),
        F.coalesce("least", F.lit(0)).cast("bigint").alias("at_least_these"),
    )


def listing_price_rank(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Where each listing's price per m2 stands among those of its region, offer type and property type."""
    rows = listings_with_region(spark, data_dir, rules).where("price > 0").select(
        "listing_id", F.upper("region").alias("region"), "offer_type", "property_type", "price_per_m2"
    ).distinct()
    ranked = rank_in_groups(rows, ["region", "offer_type", "property_type"], "price_per_m2", "price_rank", "listings")
    return ranked.withColumn("cheaper_share", (F.col("price_rank") - 1) / F.col("listings"))


def regional_review_sample(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, n: int = 20,
                           seed: str = "1") -> DataFrame:
    """``n`` cleaned listings of every region and offer type, the same ones for the same seed."""
    rows = _stage(spark, data_dir, "logical", rules).where(F.col("id").isNotNull())
    lookup = regions.region_labels(inputs.territories(spark, data_dir))
    keyed = rows.withColumn("district_key", listing_district_key(apply_aliases("data_district", rules)))
    sample = smallest_digests(regions.attach_region(keyed, lookup), ["region", "data_offerType"], "id", n, seed)
    return sample.select("region", *rows.columns)


def district_coverage(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per district, how many of its municipalities have a report-eligible listing, and its number of listings."""
    unique = dedupe_listings(inputs.listings(spark, data_dir), rules)
    # The city travels with the id, as typed rows have no column for it.
    typed = report_eligible(typed_listings(unique.withColumn("id", F.struct("id", "data_city")), rules), rules)
    found = typed.groupBy("district_key", register_district_key("listing_id.data_city").alias("city")).count()
    register = inputs.territories(spark, data_dir).select(
        "obec_kod", "okres_kod", "okres_text", F.upper("kraj_text").alias("region"),
        register_district_key("okres_text").alias("district_key"), register_district_key("obec_text").alias("city"),
    )
    seen = register.join(found, ["district_key", "city"], "left")
    towns = seen.groupBy("okres_kod", "obec_kod").agg(
        F.min("okres_text").alias("district"), F.min("region").alias("region"), F.max(F.col("count").isNotNull().cast("int")).alias("hit")
    )
    totals = register.select("okres_kod", "district_key").distinct().join(found, "district_key").groupBy("okres_kod").agg(
        F.sum("count").alias("listings")
    )
    return towns.groupBy("okres_kod").agg(
        F.min("district").alias("district"), F.min("region").alias("region"),
        F.count(F.lit(1)).alias("municipalities"), F.sum("hit").cast("bigint").alias("covered"),
    ).join(totals, "okres_kod", "left").select(
        "okres_kod", "district", "region", "municipalities", "covered",
        (F.col("covered") / F.col("municipalities")).alias("covered_share"), F.coalesce("listings", F.lit(0)).alias("listings"),
    )
