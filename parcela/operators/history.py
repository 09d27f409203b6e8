"""Per-listing history over repeated scrapes: lifetimes and price change logs.

A listing id can hold a large share of all rows, so nothing here gathers an
id's rows into one task.  Lifetimes are plain mergeable aggregates.  The price
change log orders rows within (id, UTC load day) only, and stitches day
boundaries through per-day first/last aggregates; the number of days a listing
is scraped stays small however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcela.functions import number, percent_2dp, utc_date
from parcela.rules import DEFAULT_RULES, Rules


def lifetimes(listings: DataFrame) -> DataFrame:
    """First and last load, distinct runs, rows and days listed per non-NULL id."""
    stats = listings.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
        F.count_distinct("run_id").alias("runs_seen"),
        F.count(F.lit(1)).alias("rows"),
    )
    span = F.unix_micros("last_seen") - F.unix_micros("first_seen")
    return stats.withColumn("days_listed", (span / F.lit(86_400_000_000)).cast("double"))


def _sort_key(cols: list[str]) -> Column:
    """A struct that orders like ``cols`` ascending with NULLs last."""
    fields = []
    for i, c in enumerate(cols):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return F.struct(*fields)


def price_changes(listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per pair of neighbouring loads of an id whose parsed price differs.

    Rows are ordered by ingested_at, then the text tie-break; exact copies and
    rows without a readable price drop out.  Rows tied on the whole order hold
    the same price text, so collapsing them cannot hide a change."""
    order_cols = ["ingested_at", *rules.tie_break_columns]
    rows = (
        listings.where(F.col("id").isNotNull())
        .select("id", *order_cols)
        .distinct()
        .withColumn("p", number("data_priceTotal"))
        .where(F.col("p").isNotNull())
        .withColumn("day", utc_date("ingested_at"))
    )
    order = [F.col(c).asc_nulls_last() for c in order_cols]

    within = Window.partitionBy("id", "day").orderBy(*order)
    inside = (
        rows.withColumn("old_price", F.lag("p").over(within))
        .where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("p")))
        .select("id", F.col("ingested_at").alias("changed_at"), "old_price", F.col("p").alias("new_price"))
    )

    key = _sort_key(order_cols)
    days = rows.groupBy("id", "day").agg(
        F.min_by(F.struct("p", "ingested_at"), key).alias("first"),
        F.max_by("p", key).alias("last_p"),
    )
    across = Window.partitionBy("id").orderBy(F.col("day").asc_nulls_last())
    edges = (
        days.withColumn("old_price", F.lag("last_p").over(across))
        .where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("first.p")))
        .select("id", F.col("first.ingested_at").alias("changed_at"), "old_price",
                F.col("first.p").alias("new_price"))
    )
    changes = inside.unionByName(edges)
    return changes.select(
        "id", "changed_at", "old_price", "new_price",
        percent_2dp(F.col("new_price") - F.col("old_price"), F.abs(F.col("old_price"))).alias("change_pct"),
    )


def row_digest(df: DataFrame, columns: list[str]) -> Column:
    """SHA-256 of a row's values (NULL-aware, microsecond timestamps), used to
    find exact copies without shuffling whole rows."""
    fields = []
    for c in columns:
        dtype = dict(df.dtypes)[c]
        v = F.unix_micros(F.col(c)) if dtype == "timestamp" else F.col(c)
        fields.append(v.alias(c))
    return F.sha2(F.to_json(F.struct(*fields)), 256)
