"""Loading scrape runs: validated appends with quarantine, and the incremental
one-row-per-listing tables.

All tables are plain Parquet folders in which a load replaces whole partitions,
so loading anything twice, or again after a stop, changes nothing.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcela.functions import utc_date
from parcela.operators import ingest as ops
from parcela.plans import inputs
from parcela.rules import DEFAULT_RULES, Rules
from parcela.sources import LISTING_COLUMNS, LISTINGS_SCHEMA
from parcela.sources.storage import read_or_empty, replace_partitions, shared_folder

#: A stored table's own columns: whether the row only marks an emptied partition, the load date and the run.
_STORED = "emptied boolean, load_date date, stored_run string"
STATE_SCHEMA = T.StructType(
    LISTINGS_SCHEMA.fields
    + [T.StructField("first_ingested_at", T.TimestampType()), T.StructField("run_ids", T.ArrayType(T.StringType()))]
)
#: Parts of a one-row-per-listing table; a load rewrites those that hold its listings.
STATE_PARTS = 16
#: A load of many waiting runs brings so many times the rows that the table was made from.
LOAD_GROWTH = 7


def _stored_run() -> Column:
    """The run id as a folder name, which could not tell empty text from NULL otherwise."""
    return F.coalesce(F.concat(F.lit("run-"), F.col("run_id")), F.lit("none"))


def _stored_schema(columns: T.StructType) -> T.StructType:
    return T.StructType([*columns.fields, *T.StructType.fromDDL(_STORED).fields])


def _replace_runs(rows: DataFrame, loaded: DataFrame, path: str) -> None:
    """Replace all stored rows of the loaded runs.

    A date on which a run has no rows any more keeps one marker, which readers skip."""
    now = rows.withColumns({"emptied": F.lit(False), "load_date": utc_date("ingested_at"), "stored_run": _stored_run()})
    place = ["load_date", "stored_run"]
    before = read_or_empty(rows.sparkSession, path, _stored_schema(rows.schema)).select(*place).distinct()
    held = now.select(*(F.col(c).alias(f"now_{c}") for c in place)).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"now_{c}")) for c in place]
    left = before.join(loaded, "stored_run", "left_semi").join(held, same, "left_anti")
    markers = left.withColumn("emptied", F.lit(True))
    replace_partitions(now.unionByName(markers, allowMissingColumns=True), path, *place)


def ingest_runs(spark: SparkSession, listings: DataFrame, runs: DataFrame, warehouse: str) -> None:
    """Validate rows and store accepted ones in ``raw`` and refused ones with
    their reason in ``quarantine``, both by UTC load date and run.

    Loading a run again replaces that run's rows in both tables, also where it
    has none left."""
    loaded = listings.select(_stored_run().alias("stored_run")).distinct()
    checked = ops.validate(listings, runs).select(*LISTING_COLUMNS, ops.REASON)
    accepted = checked.where(F.col(ops.REASON).isNull()).drop(ops.REASON)
    _replace_runs(accepted, loaded, os.path.join(warehouse, "raw"))
    _replace_runs(checked.where(F.col(ops.REASON).isNotNull()), loaded, os.path.join(warehouse, "quarantine"))


def _stored_rows(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    return read_or_empty(spark, path, _stored_schema(columns)).where("NOT emptied").select(*columns.names)


def raw_table(spark: SparkSession, warehouse: str) -> DataFrame:
    return _stored_rows(spark, os.path.join(warehouse, "raw"), LISTINGS_SCHEMA)


def quarantine_table(spark: SparkSession, warehouse: str) -> DataFrame:
    columns = T.StructType([*LISTINGS_SCHEMA.fields, T.StructField(ops.REASON, T.StringType())])
    return _stored_rows(spark, os.path.join(warehouse, "quarantine"), columns)


def ingest_scrape_batches(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Accepted listing rows as stored in the raw table after loading every run."""
    warehouse = warehouse or shared_folder(spark, "ingest")
    ingest_runs(spark, inputs.listings(spark, data_dir), inputs.scrape_runs(spark, data_dir), warehouse)
    return raw_table(spark, warehouse)


def quarantined_listings(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rows refused at ingest, with the first reason that applies."""
    warehouse = warehouse or shared_folder(spark, "ingest")
    ingest_runs(spark, inputs.listings(spark, data_dir), inputs.scrape_runs(spark, data_dir), warehouse)
    return quarantine_table(spark, warehouse)


def _rows_of(run: tuple[str | None, str]) -> int:
    """The number of rows in a run's mark."""
    return int(run[1].split("-")[0])


def loads(pending: list[tuple[str | None, str]], held: int, least_runs: int) -> Iterator[list[tuple[str | None, str]]]:
    """Successive runs, cut so that rewriting a table made from ``held`` rows stays a small part of each load."""
    load, rows = [], 0
    for run in pending:
        load.append(run)
        rows += _rows_of(run)
        if len(load) >= least_runs and rows >= LOAD_GROWTH * held:
            yield load
            held += rows
            load, rows = [], 0
    if load:
        yield load


def run_order(listings: DataFrame, runs: DataFrame) -> list[tuple[str | None, str]]:
    """Run ids of the listing rows, by run start then run id (unknown runs last).

    With each comes a mark of its rows: it changes when rows arrive late."""
    starts = runs.groupBy("run_id").agg(F.min("started_at").alias("started_at"))
    row = F.xxhash64(*listings.columns)
    marks = listings.groupBy("run_id").agg(F.count("*").alias("rows"), F.bit_xor(row).alias("hash"))
    present = marks.join(starts, "run_id", "left")
    ordered = present.orderBy(F.col("started_at").asc_nulls_last(), F.col("run_id").asc_nulls_last())
    return [(r.run_id, f"{r.rows}-{r.hash}") for r in ordered.collect()]


def _fold_runs(spark: SparkSession, listings: DataFrame, runs: DataFrame, warehouse: str, table: str,
               schema: T.StructType, fold, stop_after_runs: int | None = None, runs_per_load: int = 50) -> DataFrame:
    """Fold the rows of new runs, and of runs that got more rows, into ``table``.

    Runs are folded in order, at least ``runs_per_load`` at a time and more as
    the table grows, so that a long backlog rewrites it few times; each load is
    noted when it is complete, so a stopped job goes on with the first run that
    is not.  Folding a row again changes nothing.  Listings are dealt into parts
    by id, and only parts with new rows are rewritten.  ``stop_after_runs``
    leaves the runs after the first few pending ones for the next call."""
    path, notes = os.path.join(warehouse, table), os.path.join(warehouse, f"{table}_merged_runs")
    done = {r.run for r in read_or_empty(spark, notes, "run string").collect()}
    pending = [run for run in run_order(listings, runs) if json.dumps(run) not in done][:stop_after_runs]
    stored = T.StructType([*schema.fields, T.StructField("part", T.IntegerType())])
    part = F.pmod(F.xxhash64("id"), F.lit(STATE_PARTS)).cast("int").alias("part")
    for load in loads(pending, sum(_rows_of(json.loads(run)) for run in done), runs_per_load):
        named = [run for run, _ in load if run is not None]
        batch = listings.where(F.coalesce(F.col("run_id").isin(named), F.lit(len(named) < len(load))))
        touched = [r.part for r in batch.select(part).distinct().collect()]
        state = read_or_empty(spark, path, stored).where(F.col("part").isin(touched)).drop("part")
        replace_partitions(fold(state, batch).select("*", part), path, "part")
        spark.createDataFrame([(json.dumps(run),) for run in load], "run string").coalesce(1).write.mode("append").parquet(notes)
    return read_or_empty(spark, path, stored).select(*schema.names)


def merge_runs_first_loaded(spark: SparkSession, listings: DataFrame, runs: DataFrame, warehouse: str,
                            rules: Rules = DEFAULT_RULES, stop_after_runs: int | None = None) -> DataFrame:
    return _fold_runs(spark, listings, runs, warehouse, "unique", LISTINGS_SCHEMA,
                      lambda s, b: ops.merge_first_loaded(s, b, rules), stop_after_runs)


def upsert_runs_latest(spark: SparkSession, listings: DataFrame, runs: DataFrame, warehouse: str,
                       rules: Rules = DEFAULT_RULES, stop_after_runs: int | None = None) -> DataFrame:
    return _fold_runs(spark, listings, runs, warehouse, "latest", STATE_SCHEMA,
                      lambda s, b: ops.upsert_latest(s, b, rules), stop_after_runs)


def merge_unique_listings(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merge each scrape run, in run order, into a table of first-loaded rows per id."""
    warehouse = warehouse or shared_folder(spark, "merge-unique")
    return merge_runs_first_loaded(spark, inputs.listings(spark, data_dir), inputs.scrape_runs(spark, data_dir),
                                   warehouse, rules)


def upsert_latest_listings(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Upsert each scrape run into the current state of every listing."""
    warehouse = warehouse or shared_folder(spark, "upsert-latest")
    state = upsert_runs_latest(spark, inputs.listings(spark, data_dir), inputs.scrape_runs(spark, data_dir),
                               warehouse, rules)
    return state.select(*LISTING_COLUMNS, "first_ingested_at", F.size("run_ids").cast("bigint").alias("runs_seen"))
