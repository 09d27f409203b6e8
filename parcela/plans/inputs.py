"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcela.sources import load_listings, load_run_items, load_scrape_runs, load_territories, table_path


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_listings(spark, table_path(data_dir, "listings"))


def territories(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_territories(spark, table_path(data_dir, "territories"))


def scrape_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_scrape_runs(spark, table_path(data_dir, "scrape_runs"))


def run_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_run_items(spark, table_path(data_dir, "run_items"))
