"""Readers for the input tables.

Listings arrive as text exactly as scraped; nothing is parsed on read.  Each
reader checks the declared columns and their types, lets unknown extra columns
pass through, and fails loudly on a missing or retyped column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("createdAt", T.StringType()),
        T.StructField("data_offerType", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("data_priceTotal", T.StringType()),
        T.StructField("data_livingArea", T.StringType()),
        T.StructField("data_city", T.StringType()),
        T.StructField("data_district", T.StringType()),
        T.StructField("data_gpsCoord_lat", T.StringType()),
        T.StructField("data_gpsCoord_lon", T.StringType()),
        T.StructField("data_title", T.StringType()),
        T.StructField("data_description", T.StringType()),
        T.StructField("data_url", T.StringType()),
        T.StructField("data_images", T.ArrayType(T.StringType())),
        T.StructField("run_id", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
LISTING_COLUMNS = tuple(f.name for f in LISTINGS_SCHEMA.fields)

# The two register columns the district matching needs.
TERRITORIES_SCHEMA = T.StructType(
    [
        T.StructField("okres_text", T.StringType()),
        T.StructField("kraj_text", T.StringType()),
    ]
)

SCRAPE_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("actor_name", T.StringType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("items_count", T.LongType()),
    ]
)


RUN_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("search_id", T.LongType()),
        T.StructField("position", T.LongType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("listed_price", T.StringType()),
        T.StructField("seen_at", T.TimestampType()),
    ]
)


class SchemaMismatch(ValueError):
    """A declared column is absent or has another type."""


def check_schema(df: DataFrame, declared: T.StructType, what: str) -> DataFrame:
    """Fail unless every declared column is present with its declared type.

    Extra columns are allowed and pass through unchanged."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name!r}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name!r} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet dataset each)."""
    return os.path.join(data_dir, f"{name}.parquet")


def _read(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    return source if isinstance(source, DataFrame) else spark.read.parquet(source)


def load_listings(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Scraped listings with every column as stored; the schema is checked."""
    return check_schema(_read(spark, source), LISTINGS_SCHEMA, "listings")


def load_territories(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """The territory register; district and region names must be text."""
    return check_schema(_read(spark, source), TERRITORIES_SCHEMA, "territories")


def load_scrape_runs(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Scrape runs of the crawler; the schema is checked."""
    return check_schema(_read(spark, source), SCRAPE_RUNS_SCHEMA, "scrape_runs")


def load_run_items(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Items that runs saw on their search pages; the schema is checked."""
    return check_schema(_read(spark, source), RUN_ITEMS_SCHEMA, "run_items")
