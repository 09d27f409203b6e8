"""The versioned history and the monthly index, and loads in any order."""

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from parcela.operators.price_index import chained_index
from parcela.plans import history, history_sql, inputs
from parcela.sources.storage import shared_folder
from tests.oracle import assert_same


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_history_matches_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same(history.listing_history(spark, data), history_sql.LISTING_HISTORY_SQL, data)


def test_runs_loaded_late_in_parts_or_again_give_the_same_history(spark, sf0001):
    listings, runs = inputs.listings(spark, sf0001), inputs.scrape_runs(spark, sf0001)
    once, pieces = shared_folder(spark, "t"), shared_folder(spark, "t")
    history.add_to_history(spark, listings, runs, once)
    late = F.pmod(F.xxhash64("run_id"), F.lit(2)) == 0
    some = F.pmod(F.xxhash64("data_url"), F.lit(3)) == 0
    for load in (~late & some, ~late, late & ~some, late & some, ~late & some):
        history.add_to_history(spark, listings.where(load), runs, pieces)
    assert _rows(history.history_table(spark, pieces)) == _rows(history.history_table(spark, once))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_monthly_index_matches_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same(history.monthly_price_index(spark, data), history_sql.MONTHLY_PRICE_INDEX_SQL, data)


def test_index_over_months_without_common_listings(spark):
    day = lambda month: datetime.date(2025, month, 1)
    prices = {("a", 1): 100, ("b", 1): 300, ("a", 2): 110, ("b", 2): 330, ("c", 2): 9000, ("d", 3): 5, ("a", 5): 220, ("d", 5): 5, ("d", 6): 10, ("a", 6): 220}
    rows = [(i, day(m), None, "rent", decimal.Decimal(p)) for (i, m), p in prices.items()]
    table = spark.createDataFrame(rows, "id string, month date, region string, offer_type string, price_per_m2 decimal(38,6)")
    found = [(r.month.month, r.matched, r.change, round(r.price_index, 6)) for r in chained_index(table).orderBy("month").collect()]
    assert found == [(1, 0, None, 100), (2, 2, 1.1, 110), (3, 0, None, 110), (5, 0, None, 110), (6, 2, 115 / 112.5, round(110 * 115 / 112.5, 6))]
