"""Streaming one-row-per-id tables and the reports kept current from them.

A streaming aggregation keeps, per listing id, the minimum of a struct whose
leading fields encode the survivor order (earliest load, then the text
tie-break, NULLs last) and which holds each value of the row once.  The state store
therefore holds exactly one row per id, partial aggregation combines a hot
id's rows map-side, and a late row that precedes the counted one replaces it.

Each micro-batch emits the ids it changed; they are stored as one partition per
batch id, so a replayed batch overwrites its own.  The current table is the
minimum per id over the partitions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.operators.dedupe import survivor_struct
from parcela.rules import DEFAULT_RULES, Rules
from parcela.sources import LISTING_COLUMNS, LISTINGS_SCHEMA
from parcela.sources.storage import read_or_empty, replace_partitions

SURVIVORS = "survivors"
_KEPT = [c for c in LISTING_COLUMNS if c != "id"]


def changed_survivors(stream: DataFrame, rules: Rules = DEFAULT_RULES, whole_rows: bool = True) -> DataFrame:
    """id and survivor, as a struct, of every listing that a batch holds rows of.

    Without ``whole_rows`` the survivor has only the columns that decide."""
    columns = _KEPT if whole_rows else []
    return stream.groupBy("id").agg(F.min(survivor_struct(columns, rules, whole_rows=whole_rows)).alias("s"))


def survivor_rows(changed: DataFrame) -> DataFrame:
    """The listing columns of survivors, as far as they were kept."""
    kept = changed.schema["s"].dataType.names
    return changed.select(*(c if c == "id" else F.col(f"s.{c}").alias(c) for c in LISTING_COLUMNS if c == "id" or c in kept))


def run_survivor_stream(stream: DataFrame, warehouse: str, rules: Rules = DEFAULT_RULES) -> None:
    """Keep the survivor per id of ``stream`` in ``warehouse``: process what has landed, then stop."""

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("id", "s", F.lit(batch_id).alias("batch"))
        replace_partitions(rows, os.path.join(warehouse, SURVIVORS), "batch")

    query = (
        changed_survivors(stream, rules).writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(warehouse, "_checkpoints", "survivors"))
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_survivors(spark: SparkSession, warehouse: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The current survivor rows (listing columns): the minimum per id over all batches."""
    nothing = spark.createDataFrame([], LISTINGS_SCHEMA)
    stored = changed_survivors(nothing, rules).withColumn("batch", F.lit(0).cast("long")).schema
    rows = read_or_empty(spark, os.path.join(warehouse, SURVIVORS), stored)
    return survivor_rows(rows.groupBy("id").agg(F.min("s").alias("s"))).select(*LISTING_COLUMNS)
