"""What scrape runs saw on the search pages, against what they delivered and saw before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcela.functions import number


def delivery_gaps(items: DataFrame, listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Listings that a run saw and did not deliver, or delivered without having seen them.

    Both sides are grouped together, so repeated rows shrink before the shuffle."""
    seen = items.select("run_id", F.col("item_id").alias("listing_id"), F.lit(1).alias("seen"), F.lit(0).alias("delivered"))
    brought = listings.select("run_id", F.col("id").alias("listing_id"), F.lit(0).alias("seen"), F.lit(1).alias("delivered"))
    pairs = seen.unionByName(brought).where(F.col("listing_id").isNotNull()).groupBy("run_id", "listing_id").agg(
        F.max("seen").alias("seen"), F.max("delivered").alias("delivered")
    )
    # One row per run is left of each listing, so its window stays small.
    deliveries = F.sum("delivered").over(Window.partitionBy("listing_id"))
    gaps = pairs.withColumn("elsewhere", deliveries > F.col("delivered")).where("seen != delivered")
    return gaps.join(runs.select("run_id", "status"), "run_id", "left").select(
        "run_id",
        "listing_id",
        F.when(F.col("seen") == 1, "undelivered").otherwise("unreported").alias("gap"),
        "status",
        F.col("elsewhere").alias("delivered_elsewhere"),
    )


def search_runs(items: DataFrame, runs: DataFrame) -> DataFrame:
    """The runs of each search, numbered in order of their start, with the start of the next one."""
    of_search = Window.partitionBy("search_id").orderBy("started_at", "run_id")
    found = items.select("search_id", "run_id").distinct().join(runs.select("run_id", "started_at"), "run_id")
    return found.withColumn("place", F.row_number().over(of_search).cast("bigint")).withColumn(
        "next_start", F.lead("started_at").over(of_search)
    )


def market_spells(items: DataFrame, runs: DataFrame) -> DataFrame:
    """How long each listing stayed in each search: search_id, listing_id, days and whether it was withdrawn.

    A spell lasts from the first run that saw the listing to the first run after
    the last that did.  Where no run came after, the listing counts as still
    on offer at the last one.  Listings that a search's first run already saw
    are left out, as nobody knows since when they had been on offer."""
    seen = items.where(F.col("item_id").isNotNull()).join(search_runs(items, runs), ["search_id", "run_id"])
    ends = seen.groupBy("search_id", F.col("item_id").alias("listing_id")).agg(
        F.min(F.struct("place", "started_at")).alias("first"),
        F.max(F.struct("place", "started_at", "next_start")).alias("last"),
    ).where("first.place > 1")
    end = F.coalesce("last.next_start", "last.started_at")
    length = (F.unix_micros(end) - F.unix_micros("first.started_at")) / F.lit(86_400_000_000)
    return ends.select(
        "search_id", "listing_id", F.floor(length).cast("int").alias("days"), F.col("last.next_start").isNotNull().alias("withdrawn")
    )


def relists(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Listings that were missing from one or more runs of a search and came back, with the price on either side."""
    price = number("listed_price")
    sightings = items.select("search_id", "run_id", "item_id", "seen_at", price.alias("price")).groupBy(
        "search_id", "run_id", "item_id"
    ).agg(
        # Rows seen at the same time: the smallest price, NULL last.
        F.max(F.struct("seen_at", (-F.col("price")).alias("less"))).alias("latest"),
        F.min(F.struct("seen_at", F.col("price").isNull().alias("none"), "price")).alias("earliest"),
    )
    before = F.lag(F.struct("run_id", "started_at", "place", (-F.col("latest.less")).alias("price"))).over(
        Window.partitionBy("search_id", "item_id").orderBy("place")
    )
    found = sightings.where(F.col("item_id").isNotNull()).join(search_runs(items, runs), ["search_id", "run_id"]).withColumn("before", before)
    return found.where(F.col("place") - F.col("before.place") > 1).select(
        "search_id",
        F.col("item_id").alias("listing_id"),
        F.col("before.run_id").alias("last_run"),
        F.col("run_id").alias("return_run"),
        (F.col("place") - F.col("before.place") - 1).alias("runs_missed"),
        ((F.unix_micros("started_at") - F.unix_micros("before.started_at")) / F.lit(86400e6)).alias("days_missed"),
        F.col("before.price").cast("decimal(38,0)").alias("price_before"),
        F.col("earliest.price").alias("price_after"),
    )
