"""Streaming readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcela.sources import LISTINGS_SCHEMA


def listing_stream(spark: SparkSession, landing_dir: str, bytes_per_batch: int = 64 << 30) -> DataFrame:
    """Listing files anywhere under ``landing_dir`` as a stream, oldest file
    first, with the declared listings schema (no inference on a stream)."""
    return (
        spark.readStream.schema(LISTINGS_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
