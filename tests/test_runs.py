"""Scrape-run and listing-history reports against plain SQL."""

import datetime as dt

import pytest

from parcela.operators import history
from parcela.plans import runs, runs_sql
from parcela.sources import LISTINGS_SCHEMA
from tests.oracle import assert_same

CASES = [
    (runs.scrape_run_stats, runs_sql.SCRAPE_RUN_STATS_SQL),
    (runs.listing_lifetimes, runs_sql.LISTING_LIFETIMES_SQL),
    (runs.listing_price_changes, runs_sql.LISTING_PRICE_CHANGES_SQL),
    (runs.run_delivery_gaps, runs_sql.RUN_DELIVERY_GAPS_SQL),
    (runs.listing_relists, runs_sql.LISTING_RELISTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, job, sql, folder, request):
    data = request.getfixturevalue(folder)
    assert_same(job(spark, data), sql, data)


def _row(id_, ts, price, text="x"):
    vals = {f.name: None for f in LISTINGS_SCHEMA.fields}
    vals.update(id=id_, ingested_at=ts, data_priceTotal=price, data_title=text, run_id="r", data_url="u")
    return tuple(vals[f.name] for f in LISTINGS_SCHEMA.fields)


def test_price_changes_across_day_boundaries(spark):
    t0 = dt.datetime(2025, 5, 1, 23, 0)
    rows = [
        _row("a", t0, "100"),
        _row("a", t0 + dt.timedelta(hours=2), "100"),       # next day, no change
        _row("a", t0 + dt.timedelta(hours=3), "120"),       # change inside a day
        _row("a", t0 + dt.timedelta(days=3), "n/a"),        # unreadable price is skipped
        _row("a", t0 + dt.timedelta(days=4), "90"),         # change across days
        _row("a", t0 + dt.timedelta(days=4), "90", "copy"), # tie with equal price
        _row("b", t0, "0"),
        _row("b", t0 + dt.timedelta(days=1), "50"),         # old price 0: no percentage
        _row(None, t0, "1"),
        _row(None, t0 + dt.timedelta(days=1), "2"),         # NULL ids are ignored
    ]
    df = spark.createDataFrame(rows, LISTINGS_SCHEMA)
    got = sorted((r.id, r.changed_at, int(r.old_price), int(r.new_price), r.change_pct)
                 for r in history.price_changes(df).collect())
    assert got == [
        ("a", t0 + dt.timedelta(hours=3), 100, 120, 20.0),
        ("a", t0 + dt.timedelta(days=4), 120, 90, -25.0),
        ("b", t0 + dt.timedelta(days=1), 0, 50, None),
    ]
