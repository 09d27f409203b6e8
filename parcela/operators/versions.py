"""Versioned history of listings: what each run saw, and the versions that follow from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcela.operators.dedupe import first_per_key, order_columns, survivor_order
from parcela.rules import DEFAULT_RULES, Rules

#: The texts whose change starts a new version.
VERSIONED = (
    "data_offerType", "data_type", "data_priceTotal", "data_livingArea", "data_city", "data_district",
    "data_gpsCoord_lat", "data_gpsCoord_lon",
)


def run_states(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The latest row of each listing in each run, with the columns that decide ties."""
    columns = dict.fromkeys(("id", "run_id", "ingested_at", *VERSIONED, *order_columns(rules)))
    return first_per_key(rows.select(*columns), ["id", "run_id"], survivor_order(rules, latest=True))


def run_starts(runs: DataFrame) -> DataFrame:
    return runs.groupBy("run_id").agg(F.min("started_at").alias("started_at"))


def versions(states: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per listing and stretch of successive runs that saw it unchanged.

    All steps need the rows of an id together, so they share one shuffle; an id
    has one row per run at most."""
    seen = states.join(run_starts(runs), "run_id")
    order = Window.partitionBy("id").orderBy("started_at", "run_id")
    changed: Column = F.row_number().over(order) == 1
    for c in VERSIONED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(order))
    numbered = seen.withColumn("__new", changed.cast("int")).withColumn("version", F.sum("__new").over(order).cast("int"))
    found = numbered.groupBy("id", "version").agg(
        F.any_value(F.struct(*VERSIONED)).alias("__row"),
        F.min("started_at").alias("valid_from"),
        F.max("started_at").alias("last_seen"),
        F.count(F.lit(1)).alias("runs_seen"),
    )
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return found.withColumn("valid_to", following).select(
        "id", "version", *(F.col(f"__row.{c}") for c in VERSIONED), "valid_from", "valid_to", "last_seen", "runs_seen"
    )
