"""Staged cleaning stages and quality reports against plain SQL."""

import pytest

from parcela.plans import audit, audit_sql, staged, staged_sql
from tests.oracle import assert_same

CASES = [
    (staged.residential_listings, staged_sql.RESIDENTIAL_LISTINGS_SQL, False),
    (staged.reduced_listings, staged_sql.REDUCED_LISTINGS_SQL, False),
    (staged.logical_listings, staged_sql.LOGICAL_LISTINGS_SQL, False),
    (staged.priced_listings, staged_sql.PRICED_LISTINGS_SQL, False),
    (staged.offer_price_summary, staged_sql.OFFER_PRICE_SUMMARY_SQL, False),
    (staged.cleaning_funnel, staged_sql.CLEANING_FUNNEL_SQL, True),
    (audit.missing_value_report, audit_sql.MISSING_VALUE_REPORT_SQL, True),
    (audit.area_profile, audit_sql.AREA_PROFILE_SQL, True),
    (audit.price_profile, audit_sql.PRICE_PROFILE_SQL, True),
    (audit.district_profile, audit_sql.DISTRICT_PROFILE_SQL, True),
    (audit.gps_profile, audit_sql.GPS_PROFILE_SQL, True),
    (audit.property_type_domain, audit_sql.PROPERTY_TYPE_DOMAIN_SQL, False),
    (audit.duplicate_listing_ids, audit_sql.DUPLICATE_LISTING_IDS_SQL, False),
    (audit.price_extremes, audit_sql.PRICE_EXTREMES_SQL, False),
    (audit.suspicious_districts, audit_sql.SUSPICIOUS_DISTRICTS_SQL, False),
    (audit.offer_type_counts, audit_sql.OFFER_TYPE_COUNTS_SQL, False),
    (audit.price_stats_by_offer, audit_sql.PRICE_STATS_BY_OFFER_SQL, False),
    (audit.price_band_rejects, audit_sql.PRICE_BAND_REJECTS_SQL, False),
    (audit.regional_offer_summary, audit_sql.REGIONAL_OFFER_SUMMARY_SQL, False),
    (audit.staged_vs_report_ids, audit_sql.STAGED_VS_REPORT_IDS_SQL, False),
    (audit.invalid_created_at, audit_sql.INVALID_CREATED_AT_SQL, False),
    (audit.load_raw_listings, audit_sql.LOAD_RAW_LISTINGS_SQL, False),
    (audit.load_territories_names, audit_sql.LOAD_TERRITORIES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, job, sql, ordered, folder, request):
    data = request.getfixturevalue(folder)
    assert_same(job(spark, data), sql, data, ordered=ordered)


DECIDED = ["id", "createdAt", "data_offerType", "data_type", "data_priceTotal", "data_livingArea",
           "data_city", "data_district", "data_gpsCoord_lat", "data_gpsCoord_lon", "ingested_at"]


@pytest.mark.parametrize("job,sql", [
    (staged.unique_listings, staged_sql.UNIQUE_LISTINGS_SQL),
    (staged.geoarea_listings, staged_sql.GEOAREA_LISTINGS_SQL),
], ids=["unique", "geoarea"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_survivor_stages_match_sql(spark, job, sql, folder, request):
    # Ties on the decided columns are broken on the open ones as well, so the
    # whole rows agree.
    data = request.getfixturevalue(folder)
    df = job(spark, data)
    ids = [r.id for r in df.select("id").collect()]
    assert len(set(ids)) == len(ids)
    assert_same(df, sql, data)


def test_rent_ranking_is_sorted(spark, sf001):
    vals = [r.price_per_m2 for r in audit.rent_price_ranking(spark, sf001).collect()]
    assert vals == sorted(vals) and len(vals) > 0
