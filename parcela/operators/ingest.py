"""Validation of scraped rows, and the incremental per-listing tables.

``validate`` tags each row with the first reason that refuses it, or NULL.
``merge_first_loaded`` and ``upsert_latest`` fold one batch into a
one-row-per-id state; both are associative and idempotent, so batches can be
applied in any grouping, and applying a batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.functions import WHITESPACE
from parcela.operators.dedupe import dedupe_listings, struct_columns, survivor_struct
from parcela.operators.sizing import broadcast_if_small
from parcela.rules import DEFAULT_RULES, Rules
from parcela.sources import LISTING_COLUMNS

REASON = "reason"


def validate(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Append ``reason``: 'missing_id' for a NULL or blank id, else
    'unknown_run' for a run id the run table lacks, else NULL (accepted)."""
    known = broadcast_if_small(runs.select(F.col("run_id").alias("__known")).distinct(), 1_000_000)
    tagged = listings.join(known, F.col("run_id") == F.col("__known"), "left")
    blank = F.col("id").isNull() | F.col("id").rlike(f"^{WHITESPACE}*$")
    reason = F.when(blank, F.lit("missing_id")).when(F.col("__known").isNull(), F.lit("unknown_run"))
    return tagged.withColumn(REASON, reason).drop("__known")


def merge_first_loaded(state: DataFrame, batch: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One survivor per id over the state and the batch (first-loaded rule)."""
    return dedupe_listings(state.select(*LISTING_COLUMNS).unionByName(batch.select(*LISTING_COLUMNS)), rules,
                           whole_rows=True)


def latest_state_rows(batch: DataFrame) -> DataFrame:
    """A batch in state form: each row is its own latest row, first load and run set."""
    return batch.select(
        *LISTING_COLUMNS,
        F.col("ingested_at").alias("first_ingested_at"),
        F.array("run_id").alias("run_ids"),
    )


def upsert_latest(state: DataFrame, batch: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fold a batch into the latest-row state: per id the newest load (ties by
    the text rule), the earliest load time and the set of runs seen.

    One aggregate with partial aggregation, so a hot id is combined map-side."""
    rows = state.unionByName(latest_state_rows(batch))
    kept = [c for c in LISTING_COLUMNS if c != "id"]
    return rows.groupBy("id").agg(
        F.min(survivor_struct(kept, rules, latest=True)).alias("__row"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("run_ids")))).alias("run_ids"),
    ).select("id", *struct_columns("__row", kept, latest=True), "first_ingested_at", "run_ids")
