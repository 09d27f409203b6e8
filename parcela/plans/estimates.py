"""Model-based and robust estimates over the cleaned listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.functions import apply_aliases, is_missing, listing_district_key, number, price_per_m2, read_float
from parcela.operators import estimates, regions
from parcela.operators import report as report_ops
from parcela.operators.clean import band_pred
from parcela.operators.sizing import broadcast_if_small
from parcela.plans import inputs
from parcela.plans.report import region_lookup, typed_unique_listings
from parcela.plans.staged import _stage
from parcela.rules import DEFAULT_RULES, Rules


def _with_region_and_coords(spark: SparkSession, data_dir: str, typed: DataFrame) -> DataFrame:
    lookup = region_lookup(spark, data_dir)
    # One region per key (the smallest), so a key with two register texts does not duplicate rows.
    one = lookup.groupBy("district_key").agg(F.min("region").alias("region"))
    joined = typed.join(broadcast_if_small(one, 1_000_000), "district_key", "left")
    return joined.withColumn("lat_num", read_float("lat")).withColumn("lon_num", read_float("lon"))


def model_training_rows(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report-eligible listings with a positive price whose price per m2 lies in its offer band."""
    typed = typed_unique_listings(spark, data_dir, rules)
    rows = report_ops.eligible_priced(typed, rules).where(F.col("price") > 0)
    rows = rows.withColumn("data_offerType", F.col("offer_type"))
    rows = rows.where(band_pred(ratio="price_per_m2", rules=rules)).drop("data_offerType")
    return _with_region_and_coords(spark, data_dir, rows.drop("price_per_m2")).withColumn(
        "price_per_m2", price_per_m2("price", "area"))


def price_per_m2_model(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Predicted price per m2 for residential sale/rent listings with a
    plausible area but no usable (readable, positive) price."""
    model = estimates.fit_price_model(model_training_rows(spark, data_dir, rules))
    typed = typed_unique_listings(spark, data_dir, rules)
    targets = typed.where(
        F.col("property_type").isin(*rules.residential_types) & F.col("offer_type").isin(*rules.offer_types)
        & F.col("area").between(rules.area_low, rules.area_high)
        & (F.col("price").isNull() | (F.col("price") <= 0))
    )
    scored = estimates.predict_price_per_m2(model, _with_region_and_coords(spark, data_dir, targets))
    return scored.select("listing_id", "offer_type", "property_type", "region", "year", "area",
                         "predicted_price_per_m2", "predicted_price")


def impute_missing_area(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Unique residential listings whose area is missing or implausible but
    whose price is positive, with an area estimated from the median price per
    m2 of listings like them (same offer, type and district; else offer and type)."""
    unique = _stage(spark, data_dir, "unique", rules, whole_rows=False)
    keyed = unique.withColumn("district_key", listing_district_key(apply_aliases("data_district", rules))).withColumn(
        "price", number("data_priceTotal")).withColumn("area", number("data_livingArea"))
    plausible = F.coalesce(F.col("area").between(rules.area_low, rules.area_high), F.lit(False))
    reference = keyed.where(plausible & (F.col("price") > 0)).withColumn(
        "price_per_m2", price_per_m2("price", "area")).where(band_pred(ratio="price_per_m2", rules=rules))
    candidates = keyed.where(~plausible & (F.col("price") > 0))
    out = estimates.impute_areas(candidates, reference, ["data_offerType", "data_type", "district_key"],
                                 ["data_offerType", "data_type"], rules.area_low, rules.area_high)
    return out.select("id", "data_offerType", "data_type", "data_district", "data_priceTotal", "data_livingArea",
                      F.when(is_missing("data_livingArea", rules), F.lit("missing")).otherwise(F.lit("implausible"))
                      .alias("area_problem"), "imputed_area", "basis")


def price_anomaly_scores(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Robust z-score of each priced listing's price per m2 within its region,
    property type and offer type; |score| above 3.5 is flagged."""
    priced = _stage(spark, data_dir, "priced", rules)
    keyed = priced.withColumn("district_key", listing_district_key(apply_aliases("data_district", rules)))
    lookup = regions.region_lookup(inputs.territories(spark, data_dir))
    one = lookup.groupBy("district_key").agg(F.min("region").alias("region"))
    rows = keyed.join(broadcast_if_small(one, 1_000_000), "district_key", "left").select(
        "id", "region", F.col("data_type").alias("property_type"), F.col("data_offerType").alias("offer_type"),
        "price_per_m2")
    scored = estimates.robust_scores(rows, ["region", "property_type", "offer_type"])
    return scored.select("id", "region", "property_type", "offer_type", "price_per_m2",
                         "group_median_price_per_m2", "group_rows", "score", "flagged")
