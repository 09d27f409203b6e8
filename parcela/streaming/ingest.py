"""Continuous ingest with validation and quarantine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcela.functions import utc_date
from parcela.operators import ingest as ops
from parcela.sources import LISTING_COLUMNS, LISTINGS_SCHEMA
from parcela.streaming.sources import listing_stream


def run_ingest_stream(spark: SparkSession, landing_dir: str, runs: DataFrame, warehouse: str) -> None:
    """Process every file that has landed, then stop.

    Accepted rows append to ``warehouse/raw`` (partitioned by UTC load date),
    refused rows with their reason to ``warehouse/quarantine``.  Both are file
    sinks with their own checkpoints under ``warehouse/_checkpoints``, so a
    restart resumes after the last committed batch without losing or
    repeating rows.  The run table is static and joined to each batch."""
    stream = listing_stream(spark, landing_dir)
    checked = ops.validate(stream, runs)
    accepted = checked.where(F.col(ops.REASON).isNull()).select(
        *LISTING_COLUMNS, utc_date("ingested_at").alias("load_date")
    )
    refused = checked.where(F.col(ops.REASON).isNotNull()).select(*LISTING_COLUMNS, ops.REASON)
    queries = [
        accepted.writeStream.format("parquet").partitionBy("load_date")
        .option("checkpointLocation", os.path.join(warehouse, "_checkpoints", "raw"))
        .trigger(availableNow=True).start(os.path.join(warehouse, "raw")),
        refused.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(warehouse, "_checkpoints", "quarantine"))
        .trigger(availableNow=True).start(os.path.join(warehouse, "quarantine")),
    ]
    for q in queries:
        q.awaitTermination()


def stored_raw(spark: SparkSession, warehouse: str) -> DataFrame:
    """The accepted rows committed so far (the sink's log decides what is visible)."""
    path = os.path.join(warehouse, "raw")
    return spark.read.schema(LISTINGS_SCHEMA).parquet(path).select(*LISTING_COLUMNS)


def stored_quarantine(spark: SparkSession, warehouse: str) -> DataFrame:
    path = os.path.join(warehouse, "quarantine")
    schema = T.StructType([*LISTINGS_SCHEMA.fields, T.StructField("reason", T.StringType())])
    return spark.read.schema(schema).parquet(path).select(*LISTING_COLUMNS, ops.REASON)
