"""District audits, trend statistics and approximate reports."""

import bisect

import pytest

from parcela.plans import report, report_sql
from tests.oracle import assert_same, duck_rows
from parcela.plans.sql_parts import REPORT_CTES

CASES = [
    (report.district_match_keys, report_sql.DISTRICT_MATCH_KEYS_SQL, False),
    (report.unmatched_districts, report_sql.UNMATCHED_DISTRICTS_SQL, True),
    (report.lookup_key_collisions, report_sql.LOOKUP_KEY_COLLISIONS_SQL, False),
    (report.yearly_price_trend, report_sql.YEARLY_PRICE_TREND_SQL, False),
    (report.district_price_stats, report_sql.DISTRICT_PRICE_STATS_SQL, False),
    (report.top_districts_by_listings, report_sql.TOP_DISTRICTS_BY_LISTINGS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, job, sql, ordered, folder, request):
    data = request.getfixturevalue(folder)
    assert_same(job(spark, data), sql, data, ordered=ordered)


def test_lookup_collisions_exist(spark, sf001):
    rows = report.lookup_key_collisions(spark, sf001).collect()
    assert rows and all(r.lookup_rows >= 2 for r in rows)


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {(r.data_offerType, r.data_type): r.approx_ids for r in report.approx_distinct_listings(spark, sf001).collect()}
    _, exact = duck_rows("SELECT data_offerType, data_type, count(DISTINCT id) FROM listings GROUP BY ALL", sf001)
    assert len(got) == len(exact)
    for o, t, n in exact:
        assert abs(got[(o, t)] - n) <= 0.05 * n




def test_approx_median_rank_bound(spark, sf001):
    _, rows = duck_rows(
        f"WITH {REPORT_CTES} SELECT year, region, offer_type, property_type, "
        "list(ppm_micros / 1e6 ORDER BY ppm_micros) FROM with_region GROUP BY ALL", sf001)
    groups = {(y, r, o, p): v for y, r, o, p, v in rows}
    out = report.approx_regional_median(spark, sf001)
    exact = {(r.year, r.offer_type, r.property_type, r.avg_price_per_m2) for r in report.regional_price_report(spark, sf001).collect()}
    got = out.collect()
    assert len(got) == len(groups)
    for r in got:
        assert (r.year, r.offer_type, r.property_type, r.avg_price_per_m2) in exact
    # every approximate median is a group value within the allowed rank distance
    by_label = {}
    for (y, reg, o, p), vals in groups.items():
        by_label.setdefault((y, reg.upper() if reg else None, o, p), []).append(vals)
    for r in got:
        cands = by_label[(r.year, r.region, r.offer_type, r.property_type)]
        ok = False
        for vals in cands:
            n = len(vals)
            lo, hi = bisect.bisect_left(vals, r.median_price_per_m2 - 1e-7), bisect.bisect_right(vals, r.median_price_per_m2 + 1e-7)
            if hi > lo and any(abs(rank - n / 2) <= 0.01 * n + 1 for rank in range(lo + 1, hi + 1)):
                ok = True
        assert ok, r


def test_deciles_rank_bound(spark, sf001):
    _, rows = duck_rows(
        f"WITH {REPORT_CTES} SELECT offer_type, list(ppm_micros / 1e6 ORDER BY ppm_micros) FROM eligible GROUP BY ALL",
        sf001)
    groups = dict(rows)
    got = report.price_per_m2_deciles(spark, sf001).collect()
    assert len(got) == 9 * len(groups)
    for r in got:
        vals = groups[r.offer_type]
        n = len(vals)
        lo = bisect.bisect_left(vals, r.price_per_m2 - 1e-7)
        hi = bisect.bisect_right(vals, r.price_per_m2 + 1e-7)
        assert any(abs(rank - r.quantile * n) <= 0.001 * n + 1 for rank in range(lo + 1, hi + 1)), r
