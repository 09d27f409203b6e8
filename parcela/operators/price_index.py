"""Chained monthly price index over listings seen in consecutive months.

Comparing the same listings in both months keeps a changed mix of what is on
offer out of the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcela.functions import price_per_m2, utc_date
from parcela.operators.dedupe import first_per_key, survivor_order
from parcela.operators.regions import attach_region
from parcela.operators.report import report_eligible, typed_listings
from parcela.operators.stats import group_price_stats
from parcela.operators.versions import run_starts
from parcela.rules import DEFAULT_RULES, Rules


def monthly_prices(rows: DataFrame, runs: DataFrame, lookup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """listing_id, month, region, offer_type and price_per_m2 of each listing's last state in each month.

    A listing counts once in every region that its district matches."""
    dated = rows.join(run_starts(runs), "run_id").withColumn("month", F.trunc(utc_date("started_at"), "month"))
    last = first_per_key(dated, ["id", "month"], [F.col("started_at").desc(), *survivor_order(rules, latest=True)])
    # Each month is typed with its listing's id, so that it stays with the row.
    typed = typed_listings(last.withColumn("id", F.struct("id", "month")), rules)
    priced = attach_region(report_eligible(typed, rules).where("price > 0"), lookup)
    return priced.select(
        "listing_id.id", "listing_id.month", F.upper("region").alias("region"), "offer_type",
        price_per_m2("price", "area").alias("price_per_m2"),
    ).distinct()


def chained_index(monthly: DataFrame) -> DataFrame:
    """matched, change and price_index for every region, offer type and month with prices.

    The index is 100 in a group's first month and stays where a month has no
    listing in common with the calendar month before."""
    group = ["region", "offer_type", "month"]
    past = Window.partitionBy("id", "region", "offer_type").orderBy("month")
    follows = F.lag("month").over(past) == F.add_months("month", -1)
    pairs = monthly.withColumn("before", F.when(follows, F.lag("price_per_m2").over(past)))
    side = lambda name, value: F.struct(F.lit(name).alias("side"), value.cast("decimal(38,6)").alias("value"))
    both = F.array(side("now", F.col("price_per_m2")), side("before", F.col("before")))
    sides = F.when(F.col("before").isNotNull(), both).otherwise(F.array(side("unmatched", F.lit(None))))
    prices = pairs.select(*group, F.explode(sides).alias("s")).select(*group, "s.*")
    medians = group_price_stats(prices, [*group, "side"], "value", mean=None, median="median", count="listings")
    of = lambda name, column: F.max(F.when(F.col("side") == name, F.col(column)))
    changes = medians.groupBy(*group).agg(
        F.coalesce(of("now", "listings"), F.lit(0)).alias("matched"),
        (of("now", "median") / of("before", "median")).alias("change"),
    )
    months = Window.partitionBy("region", "offer_type").orderBy("month")
    step = F.when(F.row_number().over(months) == 1, 1.0).otherwise(F.coalesce("change", F.lit(1.0)))
    return changes.withColumn("step", step).select(
        *group, "matched", "change", (100 * F.product("step").over(months)).alias("price_index")
    )
