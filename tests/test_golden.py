"""A small example worked out by hand, through both rule sets."""

import datetime as dt

import pytest

from parcela.operators import regions
from parcela.operators import report as report_ops
from parcela.operators import staged as staged_ops
from parcela.sources import LISTINGS_SCHEMA

# Made-up listings: (id, created, offer, type, price, area, district); rows load in this order.
ROWS = [
    ("a", "2023-01-01", "sale", "apartment", "5000000", "50", "Hlavní město Praha"),
    ("a", "2023-02-01", "sale", "apartment", "9000000", "50", "Praha"),
    ("b", "2023-03-01", "sale", "apartment", "2400000", "15.5", "praha"),
    ("c", "2023-04-01", "sale", "apartment", "0", "40", "Praha"),
    ("d", "2023-05-01", "rent", "house", "20000", "100", "OSTRAVA"),
    ("e", "2023-06-01", "rent", "house", "30000", "100", " Ostrava "),
    ("f", "2024-01-01", "sale", "house", "10000000", "300", "Brno-venkov"),
    ("g", "2024-02-01", "sale", "land", "1000000", "100", "Praha"),
    ("g", "2024-03-01", "sale", "house", "6000000", "100", "Praha"),
    ("h", "2024-04-01", "rent", "apartment", "15000", "50", "Praha"),
    ("i", "2024-05-01", "sale", "house", "4000000", "100", "12345"),
    ("j", "2024-06-01", "sale", "house", "4000000", "500.5", "Praha"),
    ("k", "2024-07-01", "rent", "apartment", "100000", "50", "Praha"),
]
TERRITORIES = [
    ("Praha", "Hlavní město Praha"), ("Praha", "Hlavní město Praha"),
    ("Ostrava-město", "Moravskoslezský kraj"), ("Brno - venkov", "Jihomoravský kraj"),
]


@pytest.fixture()
def listings(spark):
    start = dt.datetime(2025, 5, 1)
    out = []
    for n, (i, created, offer, kind, price, area, district) in enumerate(ROWS):
        out.append((i, created + "T00:00:00Z", offer, kind, price, area, "City", district,
                    "" if i == "h" else "50.0", "14.4", "t", "d", f"https://example.org/{n}", [], "run",
                    start + dt.timedelta(hours=n)))
    return spark.createDataFrame(out, LISTINGS_SCHEMA)


def test_staged_counts_and_summary(listings):
    stages = staged_ops.run_stages(listings)
    counts = {k: v.count() for k, v in stages.items() if k != "summary"}
    assert counts == {"raw": 13, "residential": 12, "unique": 11, "geoarea": 10, "reduced": 10,
                      "logical": 8, "priced": 7}
    summary = {r.offer_type: (round(r.avg_price_per_m2, 6), r.count_rows) for r in stages["summary"].collect()}
    assert summary == {"rent": (266.666667, 3), "sale": (85833.333333, 4)}


def test_regional_report(spark, listings):
    lookup = regions.region_lookup(spark.createDataFrame(TERRITORIES, "okres_text string, kraj_text string"))
    typed = report_ops.typed_unique_listings(listings)
    rows = report_ops.regional_stats(report_ops.with_region(typed, lookup)).collect()
    got = [(r.year, r.region, r.offer_type, r.property_type, round(r.avg_price_per_m2, 6),
            round(r.median_price_per_m2, 6)) for r in rows]
    assert got == [
        (2023, None, "rent", "house", 300.0, 300.0),
        (2023, "HLAVNÍ MĚSTO PRAHA", "sale", "apartment", 83333.333333, 100000.0),
        (2023, "MORAVSKOSLEZSKÝ KRAJ", "rent", "house", 200.0, 200.0),
        (2024, None, "sale", "house", 40000.0, 40000.0),
        (2024, "HLAVNÍ MĚSTO PRAHA", "rent", "apartment", 2000.0, 2000.0),
        (2024, "JIHOMORAVSKÝ KRAJ", "sale", "house", 33333.333333, 33333.333333),
    ]
