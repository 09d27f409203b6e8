"""Estimates from plausible listings: a price-per-m2 model, area imputation
and robust price anomaly scores.

All group statistics use the exact distributed median of
``parcela.operators.stats``; the model is a Spark ML gradient-boosted tree
ensemble trained and applied on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.operators.sizing import broadcast_if_small
from parcela.operators.stats import MAX_BROADCAST_GROUPS, group_price_stats

CATEGORICAL = ("offer_type", "property_type", "region")
NUMERIC = ("area_f", "year_f", "lat_f", "lon_f")


def model_features(df: DataFrame) -> DataFrame:
    """Numeric feature columns (NULL year, region and coordinates are allowed)."""
    return df.select(
        "*",
        F.col("area").cast("double").alias("area_f"),
        F.coalesce(F.col("year").cast("double"), F.lit(-1.0)).alias("year_f"),
        F.coalesce(F.col("lat_num"), F.lit(0.0)).alias("lat_f"),
        F.coalesce(F.col("lon_num"), F.lit(0.0)).alias("lon_f"),
        F.coalesce(F.col("region"), F.lit("(none)")).alias("region_f"),
    )


def fit_price_model(train: DataFrame, max_iter: int = 20, seed: int = 7) -> PipelineModel:
    """Gradient-boosted trees on ln(price per m2)."""
    cats = ["offer_type", "property_type", "region_f"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in cats] + list(NUMERIC), outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=5, seed=seed)
    data = model_features(train).withColumn("label", F.ln(F.col("price_per_m2").cast("double")))
    data = data.checkpoint(eager=True)
    return Pipeline(stages=[*indexers, encoder, assembler, gbt]).fit(data)


def predict_price_per_m2(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_price_per_m2`` (and total price from the area)."""
    scored = model.transform(model_features(rows))
    keep = [c for c in rows.columns]
    return scored.select(
        *keep,
        F.exp("prediction").alias("predicted_price_per_m2"),
        (F.exp("prediction") * F.col("area").cast("double")).alias("predicted_price"),
    )


def impute_areas(candidates: DataFrame, reference: DataFrame, keys: list[str], fallback: list[str],
                 low: float = 16, high: float = 500) -> DataFrame:
    """Area = price / median price per m2 of the candidate's group in the
    reference rows, using ``keys`` and falling back to ``fallback`` when the
    finer group has no reference rows.  Adds imputed_area and basis; an
    implied area outside [low, high] (a placeholder price) stays NULL."""
    fine = group_price_stats(reference, keys, "price_per_m2", mean=None, median="fine_median")
    coarse = group_price_stats(reference, fallback, "price_per_m2", mean=None, median="coarse_median")
    joined = candidates.join(broadcast_if_small(fine, MAX_BROADCAST_GROUPS), keys, "left").join(
        broadcast_if_small(coarse, MAX_BROADCAST_GROUPS), fallback, "left")
    med = F.coalesce(F.col("fine_median"), F.col("coarse_median"))
    basis = F.when(F.col("fine_median").isNotNull(), F.lit("+".join(keys))).when(
        F.col("coarse_median").isNotNull(), F.lit("+".join(fallback)))
    implied = F.round(F.col("price").cast("double") / med, 1)
    imputed = F.when(implied.between(low, high), implied)
    return joined.withColumn("imputed_area", imputed).withColumn(
        "basis", F.when(imputed.isNotNull(), basis)).drop("fine_median", "coarse_median")


def robust_scores(rows: DataFrame, keys: list[str], threshold: float = 3.5) -> DataFrame:
    """Robust z-score of ln(price per m2) within each group: distance from the
    group median in units of 1.4826 * MAD (the median absolute deviation)."""
    # Checkpointed once: both median passes and the joins read this narrow table.
    x = rows.withColumn("__lx", F.ln(F.col("price_per_m2").cast("double"))).checkpoint(eager=True)
    med = group_price_stats(x, keys, "__lx", mean=None, median="group_median_log", count="group_rows")
    med = broadcast_if_small(med, MAX_BROADCAST_GROUPS)
    with_med = x.join(med, [x[k].eqNullSafe(med[k]) for k in keys], "left")
    for k in keys:
        with_med = with_med.drop(med[k])
    dev = with_med.withColumn("__dev", F.abs(F.col("__lx") - F.col("group_median_log"))).checkpoint(eager=True)
    mad = group_price_stats(dev, keys, "__dev", mean=None, median="mad_log")
    mad = broadcast_if_small(mad, MAX_BROADCAST_GROUPS)
    out = dev.join(mad, [dev[k].eqNullSafe(mad[k]) for k in keys], "left")
    for k in keys:
        out = out.drop(mad[k])
    scale = F.lit(1.4826) * F.col("mad_log")
    score = F.when(scale > 0, (F.col("__lx") - F.col("group_median_log")) / scale)
    return out.withColumn("score", score).withColumn(
        "flagged", F.coalesce(F.abs(F.col("score")) > threshold, F.lit(False))
    ).withColumn("group_median_price_per_m2", F.exp("group_median_log")).drop("__lx", "__dev")
