"""The regional report family against plain SQL, and its plan shape."""

import pytest

from parcela.plans import report, report_sql
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_regional_price_report_matches_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    df = report.regional_price_report(spark, data)
    assert_same(df, report_sql.REGIONAL_PRICE_REPORT_SQL, data, ordered=True)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_listings_with_region_matches_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same(report.listings_with_region(spark, data), report_sql.LISTINGS_WITH_REGION_SQL, data)


def test_typed_unique_listings_matches_sql(spark, odd):
    assert_same(report.typed_unique_listings(spark, odd), report_sql.TYPED_UNIQUE_LISTINGS_SQL, odd)


def test_region_lookup_matches_sql(spark, sf001):
    assert_same(report.region_lookup(spark, sf001), report_sql.REGION_LOOKUP_SQL, sf001)
