"""The published staged cleaning: committed stage tables, reruns and restarts."""

import math

import pytest
from pyspark.sql import functions as F

from parcela.plans import audit, report, staged
from parcela.sources import catalog
from tests.oracle import duck_rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def _summary(rows):
    return {r[0]: (round(r[1], 6), r[2]) for r in rows}


def test_staged_job_publishes_every_stage(spark, sf001):
    database = catalog.new_database(spark)
    out = staged.staged_listing_cleaning(spark, sf001, database)
    assert _summary(_rows(out)) == _summary(_rows(staged.offer_price_summary(spark, sf001)))
    assert _rows(spark.table(f"{database}.logical_listings")) == _rows(staged.logical_listings(spark, sf001))
    assert _rows(spark.table(f"{database}.reduced_listings")) == _rows(staged.reduced_listings(spark, sf001))


@pytest.mark.parametrize("stop_after", ["unique", "logical", "priced"])
def test_restart_after_a_stage(spark, sf0001, stop_after):
    out = staged.restart_staged_cleaning(spark, sf0001, stop_after=stop_after)
    assert _summary(_rows(out)) == _summary(_rows(staged.offer_price_summary(spark, sf0001)))


def test_a_stopped_run_shows_the_counts_of_its_tables_and_goes_on(spark, sf0001):
    database = catalog.new_database(spark)
    with pytest.raises(staged.StopRequested):
        staged.run_staged_cleaning(spark, sf0001, database, stop_after="reduced")
    counts = staged.published_counts(spark, database).collect()
    assert [r.table_name for r in counts] == ["unique_listings", "geoarea_listings", "reduced_listings"]
    # What a write that died midway leaves behind is never seen, and goes with the next one.
    spark.range(5).write.saveAsTable(f"{database}.logical_listings__interrupted")
    first = catalog.details(spark, database, "unique_listings")["mark"]
    staged.run_staged_cleaning(spark, sf0001, database)
    assert {catalog.details(spark, database, t)["mark"] for t in staged.STAGE_TABLES} == {first}
    assert _rows(spark.table(f"{database}.logical_listings")) == _rows(staged.logical_listings(spark, sf0001))
    assert not spark.catalog.tableExists(f"{database}.logical_listings__interrupted")
    staged.run_staged_cleaning(spark, sf0001, database)
    assert catalog.details(spark, database, "unique_listings")["mark"] != first


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_published_tables_open_by_name(spark, folder, request):
    data, database = request.getfixturevalue(folder), catalog.new_database(spark)
    for _ in range(2):
        rows = staged.publish_listing_tables(spark, data, database).orderBy("step").collect()
    jobs = [getattr(staged, name) for name in staged.STAGE_TABLES] + [audit.regional_offer_summary, report.regional_price_report]
    assert [(r.step, r.table_name) for r in rows] == [(k, job.__name__) for k, job in enumerate(jobs, 1)]
    for row, job in zip(rows, jobs):
        opened, expected = spark.table(f"{database}.{row.table_name}"), job(spark, data)
        assert opened.columns == expected.columns and opened.count() == expected.count() == row.total_rows
        assert row.unique_ids == (opened.agg(F.count_distinct("id")).first()[0] if "id" in opened.columns else None)
    # One table for each name is left.
    assert len(spark.sql(f"SHOW TABLES IN {database} LIKE '*__*'").collect()) == len(rows)


def test_column_inventory(spark, odd):
    rows = audit.column_inventory(spark, odd).orderBy("position").collect()
    names = [r.column_name for r in rows]
    assert names[:3] == ["id", "createdAt", "data_offerType"]
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    types = {r.column_name: r.data_type for r in rows}
    assert types["data_images"] == "array<string>" and types["ingested_at"] == "timestamp"
    _, expect = duck_rows("SELECT " + ", ".join(f'count("{n}")' for n in names) + " FROM listings", odd)
    assert [r.non_null_rows for r in rows] == list(expect[0])


def test_quality_audit_laws(spark, odd):
    rows = audit.listing_quality_audit(spark, odd).collect()
    total = staged.unique_listings(spark, odd).count()
    assert {r.total for r in rows} == {total}
    for check in ("area", "price", "district", "gps"):
        assert sum(r.n for r in rows if r.check == check) == total
    missing = {r.category: r.n for r in rows if r.check == "missing"}
    report = {r.column_name: r.nulls for r in audit.missing_value_report(spark, odd).collect()}
    assert missing == report
    assert all(math.isclose(r.share, r.n / total) for r in rows)


def test_missing_report_on_empty_input(spark):
    from parcela.operators.profile import missing_report
    from parcela.sources import LISTINGS_SCHEMA
    rows = missing_report(spark.createDataFrame([], LISTINGS_SCHEMA)).collect()
    assert len(rows) == 5 and all(r.total == 0 and r.nulls is None and r.null_pct is None for r in rows)


def test_sample_is_a_seeded_subset_within_bounds(spark, sf001):
    logical = staged.logical_listings(spark, sf001)
    n = logical.count()
    q = 0.1
    a = audit.sample_logical_listings(spark, sf001, percent=10, seed=7)
    b = audit.sample_logical_listings(spark, sf001, percent=10, seed=7)
    got = a.count()
    assert abs(got - n * q) <= 4 * math.sqrt(n * q * (1 - q)) + 1
    assert _rows(a) == _rows(b)
    assert a.subtract(logical).count() == 0
    assert audit.sample_logical_listings(spark, sf001).columns == logical.columns
    assert a.select(F.count("id")).first()[0] == got
