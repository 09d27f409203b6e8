"""Model, imputation and anomaly scores: held-out accuracy and laws."""

import math
import statistics

from pyspark.sql import functions as F

from parcela.operators import estimates as ops
from parcela.plans import estimates


def test_price_model_beats_offer_median_on_held_out_rows(spark, sf001):
    rows = estimates.model_training_rows(spark, sf001)
    train, test = rows.randomSplit([0.8, 0.2], seed=11)
    model = ops.fit_price_model(train)
    scored = ops.predict_price_per_m2(model, test).collect()
    base = {r.offer_type: r.m for r in train.groupBy("offer_type").agg(
        F.percentile(F.ln(F.col("price_per_m2").cast("double")), 0.5).alias("m")).collect()}
    err_model = statistics.median(abs(math.log(r.predicted_price_per_m2) - math.log(float(r.price_per_m2))) for r in scored)
    err_base = statistics.median(abs(base[r.offer_type] - math.log(float(r.price_per_m2))) for r in scored)
    assert len(scored) > 50 and err_model < err_base


def test_price_model_targets_lack_a_usable_price(spark, sf001):
    out = estimates.price_per_m2_model(spark, sf001)
    ids = {r.listing_id for r in out.select("listing_id").collect()}
    typed = {r.listing_id: r for r in
             __import__("parcela.plans.report", fromlist=["x"]).typed_unique_listings(spark, sf001).collect()}
    assert ids and all(typed[i].price is None or typed[i].price <= 0 for i in ids)
    assert all(r.predicted_price_per_m2 > 0 for r in out.collect())


def test_imputed_area_held_out(spark, sf001):
    # Listings with a known plausible area play the part of listings without one.
    from parcela.functions import apply_aliases, listing_district_key, number, price_per_m2
    from parcela.plans.staged import unique_listings
    u = unique_listings(spark, sf001).withColumn(
        "district_key", listing_district_key(apply_aliases("data_district"))).withColumn(
        "price", number("data_priceTotal")).withColumn("area", number("data_livingArea"))
    ref = u.where(F.col("area").between(16, 500) & (F.col("price") > 0)).withColumn(
        "price_per_m2", price_per_m2("price", "area"))
    train, held = ref.randomSplit([0.8, 0.2], seed=5)
    out = ops.impute_areas(held.drop("price_per_m2"), train, ["data_offerType", "data_type", "district_key"],
                           ["data_offerType", "data_type"]).collect()
    areas = [float(r.area) for r in out]
    typical = statistics.median(areas)
    err_imp = statistics.median(abs(r.imputed_area - float(r.area)) / float(r.area) for r in out if r.imputed_area)
    err_base = statistics.median(abs(typical - a) / a for a in areas)
    assert err_imp < err_base


def test_impute_only_touches_missing_or_implausible_areas(spark, sf001):
    rows = estimates.impute_missing_area(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.area_problem in ("missing", "implausible")
        assert r.imputed_area is None or 16 <= r.imputed_area <= 500
    assert any(r.imputed_area is not None for r in rows)


def test_robust_scores_flag_an_outlier(spark):
    # Made-up prices: a tight group and one listing ten times too expensive.
    data = [(f"l{i}", "R", "apartment", "sale", 100.0 + (i % 5)) for i in range(30)]
    data.append(("bad", "R", "apartment", "sale", 1000.0))
    data += [(f"m{i}", None, "house", "rent", 200.0 + i) for i in range(10)]
    df = spark.createDataFrame(data, "id string, region string, property_type string, offer_type string, "
                                     "price_per_m2 double")
    out = {r.id: r for r in ops.robust_scores(df, ["region", "property_type", "offer_type"]).collect()}
    assert out["bad"].flagged and not any(r.flagged for k, r in out.items() if k != "bad")
    assert out["m0"].group_rows == 10 and math.isclose(out["m0"].group_median_price_per_m2, math.sqrt(204 * 205))
