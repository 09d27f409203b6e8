"""Ingest with quarantine, incremental merges and upserts."""

import pytest
from pyspark.sql import functions as F

from parcela.plans import ingest, ingest_sql, inputs
from tests.oracle import assert_same

DECIDED = ["id", "createdAt", "data_offerType", "data_type", "data_priceTotal", "data_livingArea",
           "data_city", "data_district", "data_gpsCoord_lat", "data_gpsCoord_lon", "ingested_at"]


def _decided(sql):
    return f"SELECT {', '.join(DECIDED)} FROM ({sql})"


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_ingest_and_quarantine_partition_the_input(spark, folder, request, scratch):
    data = request.getfixturevalue(folder)
    ingest.ingest_runs(spark, inputs.listings(spark, data), inputs.scrape_runs(spark, data), scratch)
    assert_same(ingest.raw_table(spark, scratch), ingest_sql.INGEST_SCRAPE_BATCHES_SQL, data)
    assert_same(ingest.quarantine_table(spark, scratch), ingest_sql.QUARANTINED_LISTINGS_SQL, data)


def test_reloading_a_run_replaces_it(spark, odd, scratch):
    listings, runs = inputs.listings(spark, odd), inputs.scrape_runs(spark, odd)
    ingest.ingest_runs(spark, listings, runs, scratch)
    first = ingest.raw_table(spark, scratch).count()
    one_run = listings.select("run_id").first().run_id
    ingest.ingest_runs(spark, listings.where(F.col("run_id") == one_run), runs, scratch)
    assert ingest.raw_table(spark, scratch).count() == first
    assert_same(ingest.raw_table(spark, scratch), ingest_sql.INGEST_SCRAPE_BATCHES_SQL, odd)
    moved = listings.where(F.col("run_id") == one_run).withColumn("ingested_at", F.expr("ingested_at + INTERVAL 90 DAYS"))
    ingest.ingest_runs(spark, moved, runs, scratch)
    assert ingest.raw_table(spark, scratch).count() == first


def test_merge_unique_with_stop_and_resume(spark, odd, scratch):
    listings, runs = inputs.listings(spark, odd), inputs.scrape_runs(spark, odd)
    ingest.merge_runs_first_loaded(spark, listings, runs, scratch, stop_after_runs=2)
    out = ingest.merge_runs_first_loaded(spark, listings, runs, scratch)
    assert_same(out.select(*DECIDED), _decided(ingest_sql.MERGE_UNIQUE_LISTINGS_SQL), odd)
    # Merging a batch twice changes nothing.
    from parcela.operators.ingest import merge_first_loaded
    again = merge_first_loaded(out, listings.where(F.col("run_id") == runs.first().run_id))
    assert sorted(map(tuple, again.select(*DECIDED).collect()), key=str) == sorted(
        map(tuple, out.select(*DECIDED).collect()), key=str)


def test_upsert_latest_matches_sql_and_is_order_free(spark, odd, scratch):
    out = ingest.upsert_latest_listings(spark, odd, warehouse=scratch)
    cols = DECIDED + ["first_ingested_at", "runs_seen"]
    assert_same(out.select(*cols), f"SELECT {', '.join(cols)} FROM ({ingest_sql.UPSERT_LATEST_LISTINGS_SQL})", odd)
    from parcela.operators.ingest import latest_state_rows, upsert_latest
    listings = inputs.listings(spark, odd)
    empty = spark.createDataFrame([], ingest.STATE_SCHEMA)
    halves = listings.randomSplit([0.5, 0.5], seed=3)
    step = upsert_latest(upsert_latest(empty, halves[1]), halves[0])
    one = upsert_latest(empty, listings)
    key = lambda df: sorted(map(tuple, df.select(*DECIDED, "first_ingested_at", F.size("run_ids")).collect()), key=str)
    assert key(step) == key(one)
    assert latest_state_rows(listings).count() == listings.count()


def test_a_run_moves_between_the_tables_when_its_verdict_changes(spark, odd, scratch):
    listings, runs = inputs.listings(spark, odd), inputs.scrape_runs(spark, odd)
    one = ingest.ops.validate(listings, runs).where(F.col(ingest.ops.REASON).isNull()).first().run_id
    rows, others = listings.where(F.col("run_id") == one), runs.where(F.col("run_id") != one)
    held = lambda table: table.where(F.col("run_id") == one).count()
    accepted = ingest.ops.validate(rows, runs).where(F.col(ingest.ops.REASON).isNull()).count()
    for known, in_raw in ((others, 0), (runs, accepted), (others, 0)):
        ingest.ingest_runs(spark, rows, known, scratch)
        assert held(ingest.raw_table(spark, scratch)) == in_raw
        assert held(ingest.quarantine_table(spark, scratch)) == rows.count() - in_raw


def test_an_empty_run_id_is_stored_as_it_came(spark, odd, scratch):
    listings = inputs.listings(spark, odd).limit(6)
    mixed = listings.withColumn("run_id", F.lit("")).unionByName(
        listings.withColumn("run_id", F.lit(None).cast("string")))
    ingest.ingest_runs(spark, mixed, inputs.scrape_runs(spark, odd), scratch)
    counts = {r.run_id: r["count"] for r in ingest.quarantine_table(spark, scratch).groupBy("run_id").count().collect()}
    assert counts == {"": 6, None: 6}


def test_a_long_backlog_rewrites_the_table_few_times():
    pending = [(f"run{i}", "100-7") for i in range(10_000)]
    cut = list(ingest.loads(pending, 0, 50))
    assert [run for load in cut for run in load] == pending and len(cut) > 2
    held = [100 * sum(map(len, cut[:k])) for k in range(len(cut))]
    assert sum(held) < 100 * len(pending)
    # A single new run does not wait for others.
    assert list(ingest.loads(pending[:1], 1_000_000, 50)) == [pending[:1]]
