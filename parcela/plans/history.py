"""Reports over what each run delivered: the versioned listing history and the monthly price index."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcela.operators import ingest, price_index, regions, versions
from parcela.operators.dedupe import order_columns
from parcela.plans import inputs
from parcela.rules import DEFAULT_RULES, Rules
from parcela.sources import LISTINGS_SCHEMA
from parcela.sources.storage import read_or_empty, replace_partitions, shared_folder

#: Parts by id; a load rewrites those that hold its listings.
PARTS = 16

HISTORY_SCHEMA = (
    "id string, version int, " + ", ".join(f"{c} string" for c in versions.VERSIONED)
    + ", valid_from timestamp, valid_to timestamp, last_seen timestamp, runs_seen bigint, part int"
)


def add_to_history(spark: SparkSession, listings: DataFrame, runs: DataFrame, warehouse: str,
                   rules: Rules = DEFAULT_RULES) -> None:
    """Add listing rows, whole runs or parts of them, to the history in ``warehouse``.

    ``run_states`` holds what each run saw of each listing.  New rows are folded
    into it, and the versions of the same parts are derived anew, so a late run
    can split a version.  Both steps give the same when repeated: a load that
    was stopped is made good by loading its rows again."""
    part = F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int").alias("part")
    accepted = ingest.validate(listings, runs).where(F.col(ingest.REASON).isNull())
    new = versions.run_states(accepted, rules).checkpoint()
    touched = [r.part for r in new.select(part).distinct().collect()]

    columns = dict.fromkeys(("id", "run_id", "ingested_at", *versions.VERSIONED, *order_columns(rules)))
    schema = T.StructType([*(LISTINGS_SCHEMA[c] for c in columns), T.StructField("part", T.IntegerType())])
    path = os.path.join(warehouse, "run_states")
    known = read_or_empty(spark, path, schema).where(F.col("part").isin(touched)).drop("part")
    replace_partitions(versions.run_states(known.unionByName(new), rules).select("*", part), path, "part")

    states = read_or_empty(spark, path, schema).where(F.col("part").isin(touched)).drop("part")
    replace_partitions(versions.versions(states, runs).select("*", part), os.path.join(warehouse, "history"), "part")


def history_table(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_or_empty(spark, os.path.join(warehouse, "history"), HISTORY_SCHEMA).drop("part")


def listing_history(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every version of every listing, with the time it held and the runs that saw it.

    A listing's state at a time is its version with valid_from <= time < valid_to."""
    warehouse = warehouse or shared_folder(spark, "history")
    add_to_history(spark, inputs.listings(spark, data_dir), inputs.scrape_runs(spark, data_dir), warehouse, rules)
    return history_table(spark, warehouse)


def monthly_price_index(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How the median price per m2 of the same listings moved from month to month, per region and offer type."""
    runs = inputs.scrape_runs(spark, data_dir)
    accepted = ingest.validate(inputs.listings(spark, data_dir), runs).where(F.col(ingest.REASON).isNull())
    lookup = regions.region_lookup(inputs.territories(spark, data_dir))
    return price_index.chained_index(price_index.monthly_prices(accepted, runs, lookup, rules))
