"""Enrichment jobs against brute-force versions computed in plain Python."""

import math

import numpy as np
import pytest

from parcela.plans import enrich, report, staged
from tests.oracle import duck_rows
from parcela.plans.sql_parts import REPORT_CTES

R = 6371.0088


def hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_region_from_coordinates_is_the_nearest_centre(spark, folder, request):
    sf001 = request.getfixturevalue(folder)
    got = {r.listing_id: r for r in enrich.region_from_coordinates(spark, sf001).collect()}
    lost = [r for r in report.listings_with_region(spark, sf001).collect() if r.region is None]
    _, centres = duck_rows(
        "SELECT obec_kod, obec_lat, obec_lon FROM territories WHERE obec_lat IS NOT NULL AND obec_lon IS NOT NULL", sf001)
    assert len(got) == len({r.listing_id for r in lost}) and lost
    for r in lost:
        lat, lon = float(r.lat.strip()), float(r.lon.strip())
        best = min((hav(lat, lon, a, b), k) for k, a, b in centres)
        g = got[r.listing_id]
        assert math.isclose(g.distance_km, best[0], rel_tol=1e-9, abs_tol=1e-9)
        assert g.obec_kod == best[1]


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fuzzy_district_match_brute_force(spark, folder, request):
    sf001 = request.getfixturevalue(folder)
    got = {r.district_key: (r.matched_key, r.distance) for r in enrich.fuzzy_district_match(spark, sf001).collect()}
    known = sorted({r.district_key for r in report.region_lookup(spark, sf001).collect() if r.district_key is not None})
    keys = {r.district_key for r in report.typed_unique_listings(spark, sf001).select("district_key").collect()}
    expect = {}
    for k in keys:
        if k is None or k == "" or k in known:
            continue
        d, m = min((lev(k, c), c) for c in known)
        if d <= 2:
            expect[k] = (m, d)
    assert got == expect and expect


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cross_id_groups_brute_force(spark, folder, request):
    sf001 = request.getfixturevalue(folder)
    _, rows = duck_rows(
        f"WITH {REPORT_CTES} SELECT listing_id, offer_type, property_type, area, "
        "TRY_CAST(trim(lat) AS DOUBLE), TRY_CAST(trim(lon) AS DOUBLE) FROM typed "
        "WHERE listing_id IS NOT NULL AND offer_type IS NOT NULL AND property_type IS NOT NULL AND area IS NOT NULL",
        sf001)
    rows = [r for r in rows if r[4] is not None and r[5] is not None and 48.5 <= r[4] <= 51.1 and 12.0 <= r[5] <= 18.9]
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_attr = {}
    for r in rows:
        by_attr.setdefault((r[1], r[2], r[3]), []).append(r)
    for grp in by_attr.values():
        for i in range(len(grp)):
            for j in range(i + 1, len(grp)):
                a, b = grp[i], grp[j]
                if hav(a[4], a[5], b[4], b[5]) <= 0.03:
                    ra, rb = find(a[0]), find(b[0])
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for r in rows:
        comps.setdefault(find(r[0]), []).append(r[0])
    expect = {m: (min(ms), len(ms)) for ms in comps.values() if len(ms) > 1 for m in ms}
    got = {r.listing_id: (r.group_id, r.group_size) for r in enrich.cross_id_duplicate_groups(spark, sf001).collect()}
    assert got == expect


def test_proximity_groups_small_cases(spark):
    from decimal import Decimal
    from parcela.operators.geo import proximity_groups
    d_lat = 0.00018  # about 20 m north
    base = (50.0, 14.4)
    rows = [
        ("a1", "sale", "house", Decimal(100), base[0], base[1]),
        ("a2", "sale", "house", Decimal(100), base[0] + d_lat, base[1]),          # 20 m from a1
        ("a3", "sale", "house", Decimal(100), base[0] + 2 * d_lat, base[1]),      # 20 m from a2, 40 m from a1
        ("b1", "sale", "house", Decimal(101), base[0], base[1]),                  # other area: alone
        ("c1", "rent", "apartment", Decimal(50), 49.0, 16.0),                     # four at one spot
        ("c2", "rent", "apartment", Decimal(50), 49.0, 16.0),
        ("c3", "rent", "apartment", Decimal(50), 49.0, 16.0),
        ("c4", "rent", "apartment", Decimal(50), 49.0, 16.0),
        ("d1", "sale", "apartment", Decimal(70), 50.5, 15.0),
        ("d2", "sale", "apartment", Decimal(70), 50.5 + 0.000315, 15.0),          # about 35 m: not linked
    ]
    df = spark.createDataFrame(rows, "listing_id string, offer_type string, property_type string, "
                                     "area decimal(38,0), lat double, lon double")
    got = {r.listing_id: (r.group_id, r.group_size) for r in proximity_groups(df).collect()}
    assert got == {"a1": ("a1", 3), "a2": ("a1", 3), "a3": ("a1", 3),
                   "c1": ("c1", 4), "c2": ("c1", 4), "c3": ("c1", 4), "c4": ("c1", 4)}


def test_iterative_price_bands_brute_force(spark, sf001):
    got = {r.offer_type: r for r in enrich.iterative_price_bands(spark, sf001).collect()}
    rows = staged.priced_listings(spark, sf001)  # only for non-emptiness below
    assert rows.count() > 0
    logical = staged.logical_listings(spark, sf001).collect()
    from decimal import Decimal, ROUND_HALF_UP

    def num(x):
        import re
        m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\x0b\f\r]*", x or "")
        return None if not m else Decimal(m.group(1)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    for offer in ("rent", "sale"):
        vals = []
        for r in logical:
            if r.data_offerType != offer:
                continue
            p, a = num(r.data_priceTotal), num(r.data_livingArea)
            ratio = (p / a).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
            if ratio > 0:
                vals.append(float(ratio))
        x = np.log(np.array(vals))
        keep = np.ones(len(x), bool)
        rounds = 0
        while True:
            rounds += 1
            m, s = x[keep].mean(), x[keep].std()
            new = keep & (np.abs(x - m) <= 3 * s)
            if new.sum() == keep.sum():
                break
            keep = new
        g = got[offer]
        assert (g.rounds, g.kept_rows) == (rounds, int(keep.sum()))
        assert math.isclose(g.low, min(np.array(vals)[keep])) and math.isclose(g.high, max(np.array(vals)[keep]))
