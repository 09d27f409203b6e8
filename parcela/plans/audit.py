"""Data-quality checks and inspection reports over the cleaning stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.functions import is_iso_datetime, number
from parcela.operators import profile, regions
from parcela.operators.clean import with_price_per_m2
from parcela.operators.report import offer_summary_by_region
from parcela.plans import inputs
from parcela.plans.report import listings_with_region
from parcela.plans.staged import _stage
from parcela.rules import DEFAULT_RULES, Rules
from parcela.sources import load_listings, load_territories, table_path


def load_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scraped row as stored, after checking the declared schema."""
    return load_listings(spark, table_path(data_dir, "listings"))


def preview_listings(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """A few raw listing rows, whichever Spark reads first, to see what a load looks like."""
    return profile.preview(inputs.listings(spark, data_dir), rows)


def load_territories_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """District and region names of the territory register, schema checked."""
    return load_territories(spark, table_path(data_dir, "territories")).select("okres_text", "kraj_text")


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and non-NULL count of every raw listings column."""
    return profile.column_inventory(inputs.listings(spark, data_dir))


def property_type_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct property types of the raw listings with their row counts."""
    return profile.value_counts(inputs.listings(spark, data_dir), "data_type", "rows")


def duplicate_listing_ids(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ids held by two or more residential rows."""
    return profile.duplicate_keys(_stage(spark, data_dir, "residential", rules), "id")


def missing_value_report(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count and share of missing price, area, district and coordinates among unique listings."""
    return profile.missing_report(_stage(spark, data_dir, "unique", rules, whole_rows=False), rules=rules)


def area_profile(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return profile.area_profile(_stage(spark, data_dir, "unique", rules, whole_rows=False), rules)


def price_profile(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return profile.price_profile(_stage(spark, data_dir, "unique", rules, whole_rows=False), rules)


def district_profile(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return profile.district_profile(_stage(spark, data_dir, "unique", rules, whole_rows=False), rules)


def gps_profile(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return profile.gps_profile(_stage(spark, data_dir, "unique", rules, whole_rows=False), rules)


def listing_quality_audit(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All unique-listing quality checks in one table."""
    return profile.quality_audit(_stage(spark, data_dir, "unique", rules, whole_rows=False), rules)


def price_extremes(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Global min, max and mean price per m2 of the logical listings, all offer types."""
    ratio = with_price_per_m2(_stage(spark, data_dir, "logical", rules))
    return ratio.agg(
        F.min("price_per_m2").cast("double").alias("min_price_per_m2"),
        F.max("price_per_m2").cast("double").alias("max_price_per_m2"),
        F.avg("price_per_m2").cast("double").alias("avg_price_per_m2"),
    )


def suspicious_districts(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES,
                         limit: int = 20, prefix: bool = False) -> DataFrame:
    """Up to ``limit`` distinct logical-listing districts that are blank
    placeholders or a single digit (any leading digit with ``prefix``), for
    manual review."""
    return profile.suspicious_district_values(_stage(spark, data_dir, "logical", rules), limit=limit,
                                              prefix=prefix, tokens=rules.placeholder_districts)


def offer_type_counts(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows per offer type among logical listings (before price bands)."""
    return profile.value_counts(_stage(spark, data_dir, "logical", rules), "data_offerType", "count_rows")


def price_stats_by_offer(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Min, max and mean price per m2 per offer type after the price bands."""
    return _stage(spark, data_dir, "priced", rules).groupBy(F.col("data_offerType").alias("offer_type")).agg(
        F.min("price_per_m2").cast("double").alias("min_price_per_m2"),
        F.max("price_per_m2").cast("double").alias("max_price_per_m2"),
        F.avg("price_per_m2").cast("double").alias("avg_price_per_m2"),
    )


def rent_price_ranking(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every in-band rental listing with its price per m2, cheapest first."""
    low, high = dict((o, (lo, hi)) for o, lo, hi in rules.price_bands)["rent"]
    rows = with_price_per_m2(_stage(spark, data_dir, "logical", rules))
    return (
        rows.where(
            (F.col("data_offerType") == "rent")
            & number("data_priceTotal").isNotNull()
            & number("data_livingArea").between(rules.area_low, rules.area_high)
            & F.col("price_per_m2").between(low, high)
        )
        .orderBy(F.col("price_per_m2").asc())
    )


def sample_logical_listings(spark: SparkSession, data_dir: str, percent: float = 0.001, seed: int = 42,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each logical listing kept independently with probability percent/100."""
    return profile.sample_percent(_stage(spark, data_dir, "logical", rules), percent, seed)


def price_band_rejects(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Logical listings the price bands remove, with the reason."""
    rows = with_price_per_m2(_stage(spark, data_dir, "logical", rules))
    offer, ratio = F.col("data_offerType"), F.col("price_per_m2")
    reason = None
    for o, lo, hi in rules.price_bands:
        here = (offer == o)
        step = F.when(here & (ratio < lo), "below_band").when(here & (ratio > hi), "above_band")
        reason = step if reason is None else F.coalesce(reason, step)
    known = F.coalesce(offer.isin(*[o for o, _, _ in rules.price_bands]), F.lit(False))
    reason = F.when(~known, F.lit("offer_type")).otherwise(reason)
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull())


def regional_offer_summary(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The staged offer summary rerun per region: mean price per m2 and rows."""
    priced = _stage(spark, data_dir, "priced", rules)
    return offer_summary_by_region(priced, regions.region_lookup(inputs.territories(spark, data_dir)), rules)


def staged_vs_report_ids(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ids kept by exactly one of the staged and the report rule sets."""
    a = _stage(spark, data_dir, "priced", rules).select(F.col("id"), F.lit(1).alias("a"), F.lit(0).alias("b"))
    b = listings_with_region(spark, data_dir, rules).select(
        F.col("listing_id").alias("id"), F.lit(0).alias("a"), F.lit(1).alias("b")
    )
    flags = a.unionByName(b).groupBy("id").agg(F.max("a").alias("a"), F.max("b").alias("b"))
    return flags.where(F.col("a") != F.col("b")).select(
        "id", (F.col("a") == 1).alias("in_staged"), (F.col("b") == 1).alias("in_report")
    )


def invalid_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose creation time is present but not an ISO-8601 date-time."""
    c = F.col("createdAt")
    return inputs.listings(spark, data_dir).where(c.isNotNull() & ~is_iso_datetime(c)).select(
        "id", "createdAt", "ingested_at"
    )

