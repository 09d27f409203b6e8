"""Reports kept current while listing rows stream in.

Each ends equal to the batch report over everything read so far; the work of a
batch goes into the listings that it holds, not into the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.functions import is_missing, percent_2dp, price_per_m2
from parcela.operators import clean, profile, regions
from parcela.operators import report as report_ops
from parcela.operators import staged as staged_ops
from parcela.operators.ranking import stats_of_counts
from parcela.rules import DEFAULT_RULES, Rules
from parcela.streaming.deltas import run_change_stream
from parcela.streaming.ingest import run_ingest_stream, stored_raw
from parcela.streaming.sources import listing_stream
from parcela.streaming.survivors import current_survivors, run_survivor_stream


def stream_ingest_listings(spark: SparkSession, landing_dir: str, runs: DataFrame, warehouse: str) -> DataFrame:
    """Ingest what has landed (resuming from the checkpoint); return the stored rows."""
    run_ingest_stream(spark, landing_dir, runs, warehouse)
    return stored_raw(spark, warehouse)


def stream_unique_listings(spark: SparkSession, landing_dir: str, warehouse: str,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One survivor row per id over every row read so far, of every type."""
    run_survivor_stream(listing_stream(spark, landing_dir), warehouse, rules)
    return current_survivors(spark, warehouse, rules)


def stream_offer_price_summary(spark: SparkSession, landing_dir: str, warehouse: str,
                               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The staged offer summary over the residential survivors read so far:
    a listing counts towards its offer type only while its survivor passes the
    location, area, logic and price-band rules."""
    ratio = price_per_m2("data_priceTotal", "data_livingArea")
    counted = clean.geoarea_pred(rules) & clean.logical_pred(rules) & clean.band_pred(ratio=ratio, rules=rules)

    def add(rows: DataFrame) -> DataFrame:
        micros = (ratio * F.lit(1_000_000)).cast("long")
        return rows.where(counted).select("id", F.col("data_offerType").alias("offer_type"), F.lit(1).alias("n"), micros.alias("micros"))

    stream = staged_ops.residential(listing_stream(spark, landing_dir), rules)
    sums = run_change_stream(stream, add, {"offer_type": "string"}, ["n", "micros"], warehouse, rules)
    return sums.select(
        "offer_type",
        (F.col("micros") / F.col("n") / F.lit(1e6)).cast("double").alias("avg_price_per_m2"),
        F.col("n").alias("count_rows"),
    )


def stream_missing_value_report(spark: SparkSession, landing_dir: str, warehouse: str,
                                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The missing-value report over the residential survivors read so far."""
    columns = profile.MISSING_REPORT_COLUMNS
    flags = [F.when(is_missing(c, rules), 1).otherwise(0).alias(f"m{i}") for i, c in enumerate(columns)]
    names = [f"m{i}" for i in range(len(columns))]

    def add(rows: DataFrame) -> DataFrame:
        return rows.select("id", F.lit(1).alias("n"), *flags)

    stream = staged_ops.residential(listing_stream(spark, landing_dir), rules)
    sums = run_change_stream(stream, add, {}, ["n", *names], warehouse, rules)
    wide = sums.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), *[F.sum(m).alias(m) for m in names])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(m).alias("nulls")) for c, m in zip(columns, names)]))
    return (
        wide.select("total", rows.alias("r"))
        .select("r.column_name", "r.nulls", "total", percent_2dp(F.col("r.nulls"), F.col("total")).alias("null_pct"))
        .orderBy(F.col("null_pct").desc_nulls_last(), F.col("column_name").asc())
    )


def stream_regional_price_report(spark: SparkSession, landing_dir: str, territories: DataFrame, warehouse: str,
                                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The regional report over the survivors of all rows read so far.

    What is kept is how often each price per m2 occurs in each group, which
    gives exact medians.  The register must stay the same for one ``warehouse``."""
    lookup = regions.region_lookup(territories)
    group = ["year", "region", "offer_type", "property_type"]

    def add(rows: DataFrame) -> DataFrame:
        priced = report_ops.with_region(report_ops.typed_listings(rows, rules), lookup, rules)
        return priced.select(F.col("listing_id").alias("id"), *group, "price_per_m2", F.lit(1).alias("n"))

    keys = {"year": "int", **dict.fromkeys(group[1:], "string"), "price_per_m2": "decimal(38,6)"}
    counts = run_change_stream(listing_stream(spark, landing_dir), add, keys, ["n"], warehouse, rules)
    stats = stats_of_counts(counts, group, "price_per_m2", "n").withColumn("region_label", F.upper("region"))
    return report_ops.order_report(stats).select(
        "year", F.col("region_label").alias("region"), "offer_type", "property_type", "avg_price_per_m2", "median_price_per_m2"
    )
