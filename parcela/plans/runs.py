"""Scrape-run and listing-history reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.operators import history, sightings
from parcela.operators.clean import residential_pred
from parcela.operators.sizing import broadcast_if_small
from parcela.plans import inputs
from parcela.rules import DEFAULT_RULES, Rules
from parcela.sources import LISTING_COLUMNS


def scrape_run_stats(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per scrape run: delivered rows, distinct ids, exact copies, late rows and
    residential rows, next to the count the crawler reported.

    Exact copies are found by a SHA-256 digest of every listing column, so
    the shuffle carries 32 bytes per row instead of whole descriptions."""
    listings = inputs.listings(spark, data_dir)
    runs = inputs.scrape_runs(spark, data_dir)
    ends = broadcast_if_small(
        runs.select(F.col("run_id").alias("__run"), F.col("finished_at").alias("__end")).distinct(), 1_000_000
    )
    rows = listings.select(
        "run_id", "id", "ingested_at",
        history.row_digest(listings, list(LISTING_COLUMNS)).alias("digest"),
        F.when(residential_pred(rules=rules), 1).otherwise(0).alias("res"),
    ).join(ends, F.col("run_id") == F.col("__run"), "left")
    late = F.when(
        F.col("__end").isNotNull() & (F.col("ingested_at") > F.col("__end") + F.expr("INTERVAL 1 HOUR")), 1
    ).otherwise(0)
    copies = rows.groupBy("run_id", "digest").agg(
        F.count(F.lit(1)).alias("c"), F.first("id", ignorenulls=True).alias("id"),
        F.sum(late).alias("late"), F.sum("res").alias("res"),
    )
    per_run = copies.groupBy("run_id").agg(
        F.sum("c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.sum("late").alias("late_rows"),
        F.sum("res").alias("residential_rows"),
    ).withColumnRenamed("run_id", "__rid")
    joined = runs.join(broadcast_if_small(per_run, 1_000_000), F.col("run_id") == F.col("__rid"), "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "run_id", "status", "items_count",
        F.coalesce(F.col("rows").cast("bigint"), zero).alias("rows"),
        F.coalesce(F.col("distinct_ids").cast("bigint"), zero).alias("distinct_ids"),
        F.coalesce((F.col("rows") - F.col("distinct_rows")).cast("bigint"), zero).alias("copies"),
        F.coalesce(F.col("late_rows").cast("bigint"), zero).alias("late_rows"),
        F.coalesce(F.col("residential_rows").cast("bigint"), zero).alias("residential_rows"),
    )


def listing_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each listing was first and last scraped, in how many runs, and for how long."""
    return history.lifetimes(inputs.listings(spark, data_dir))


def listing_price_changes(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Price changes of each listing between consecutive scrapes."""
    return history.price_changes(inputs.listings(spark, data_dir), rules)


def run_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run the listings it saw but never delivered, or delivered unseen, to decide what to crawl again."""
    return sightings.delivery_gaps(
        inputs.run_items(spark, data_dir), inputs.listings(spark, data_dir), inputs.scrape_runs(spark, data_dir)
    )


def listing_relists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that vanish from a search for one or more runs and come back, with the gap and both prices."""
    return sightings.relists(inputs.run_items(spark, data_dir), inputs.scrape_runs(spark, data_dir))
