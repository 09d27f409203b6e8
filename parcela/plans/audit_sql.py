"""DuckDB restatements of the quality checks and inspection reports."""

from parcela.plans.sql_parts import (
    CORE_COLS, LISTING_COLS, REPORT_CTES, STAGED_CTES, alias, flt, listing_key, missing, num,
)

_PCT = "CASE WHEN total > 0 THEN CAST((nulls * 20000 + total) // (2 * total) AS DOUBLE) / 100 END"

MISSING_VALUE_REPORT_SQL = f"""WITH {STAGED_CTES},
wide AS (
  SELECT count(*) AS total,
    sum(CASE WHEN {missing('data_priceTotal')} THEN 1 ELSE 0 END) AS p,
    sum(CASE WHEN {missing('data_livingArea')} THEN 1 ELSE 0 END) AS a,
    sum(CASE WHEN {missing('data_district')} THEN 1 ELSE 0 END) AS d,
    sum(CASE WHEN {missing('data_gpsCoord_lat')} THEN 1 ELSE 0 END) AS la,
    sum(CASE WHEN {missing('data_gpsCoord_lon')} THEN 1 ELSE 0 END) AS lo
  FROM unique_rows
),
longer AS (
  SELECT 'data_priceTotal' AS column_name, CAST(p AS BIGINT) AS nulls, total FROM wide
  UNION ALL SELECT 'data_livingArea', CAST(a AS BIGINT), total FROM wide
  UNION ALL SELECT 'data_district', CAST(d AS BIGINT), total FROM wide
  UNION ALL SELECT 'data_gpsCoord_lat', CAST(la AS BIGINT), total FROM wide
  UNION ALL SELECT 'data_gpsCoord_lon', CAST(lo AS BIGINT), total FROM wide
)
SELECT column_name, nulls, total, {_PCT} AS null_pct FROM longer
ORDER BY null_pct DESC NULLS LAST, column_name"""


def _buckets(case: str) -> str:
    return f"""WITH {STAGED_CTES}
SELECT category, count(*) AS n FROM (SELECT {case} AS category FROM unique_rows)
GROUP BY category ORDER BY n DESC, category"""


AREA_PROFILE_SQL = _buckets(
    f"CASE WHEN {missing('data_livingArea')} THEN 'missing' "
    f"WHEN {num('data_livingArea')} <= 16 THEN 'suspiciously_small' "
    f"WHEN {num('data_livingArea')} > 500 THEN 'suspiciously_large' ELSE 'ok' END"
)
PRICE_PROFILE_SQL = _buckets(
    f"CASE WHEN {missing('data_priceTotal')} THEN 'missing' "
    f"WHEN {num('data_priceTotal')} <= 0 THEN 'invalid_zero_or_neg' ELSE 'ok' END"
)
DISTRICT_PROFILE_SQL = _buckets(f"CASE WHEN {missing('data_district')} THEN 'missing' ELSE 'ok' END")
GPS_PROFILE_SQL = _buckets(
    "CASE WHEN data_gpsCoord_lat IS NULL OR data_gpsCoord_lon IS NULL THEN 'missing' "
    f"WHEN {flt('data_gpsCoord_lat')} BETWEEN 48.5 AND 51.1 AND {flt('data_gpsCoord_lon')} BETWEEN 12.0 AND 18.9 "
    "THEN 'valid_cz_range' ELSE 'out_of_range' END"
)

PROPERTY_TYPE_DOMAIN_SQL = "SELECT data_type, count(*) AS rows FROM listings GROUP BY data_type"

DUPLICATE_LISTING_IDS_SQL = f"""WITH {STAGED_CTES}
SELECT id, count(*) AS count_duplicate FROM residential GROUP BY id HAVING count(*) > 1"""

PRICE_EXTREMES_SQL = f"""WITH {STAGED_CTES}
SELECT min(ppm_micros) / 1e6 AS min_price_per_m2, max(ppm_micros) / 1e6 AS max_price_per_m2,
       CAST(sum(ppm_micros) AS DOUBLE) / count(ppm_micros) / 1e6 AS avg_price_per_m2
FROM logical_priced"""

SUSPICIOUS_DISTRICTS_SQL = f"""WITH {STAGED_CTES}
SELECT DISTINCT data_district FROM logical
WHERE data_district IN ('', '.', ' ') OR regexp_full_match(data_district, '[0-9]')"""

OFFER_TYPE_COUNTS_SQL = f"""WITH {STAGED_CTES}
SELECT data_offerType, count(*) AS count_rows FROM logical GROUP BY data_offerType"""

PRICE_STATS_BY_OFFER_SQL = f"""WITH {STAGED_CTES}
SELECT data_offerType AS offer_type, min(ppm_micros) / 1e6 AS min_price_per_m2,
       max(ppm_micros) / 1e6 AS max_price_per_m2,
       CAST(sum(ppm_micros) AS DOUBLE) / count(*) / 1e6 AS avg_price_per_m2
FROM priced GROUP BY data_offerType"""

RENT_PRICE_RANKING_SQL = f"""WITH {STAGED_CTES}
SELECT {CORE_COLS}, CAST(ppm_micros AS DECIMAL(38,0)) / 1000000.0 AS price_per_m2 FROM logical_priced
WHERE data_offerType = 'rent' AND {num('data_priceTotal')} IS NOT NULL
  AND {num('data_livingArea')} BETWEEN 16 AND 500 AND ppm_micros BETWEEN 50000000 AND 1500000000
ORDER BY ppm_micros"""

PRICE_BAND_REJECTS_SQL = f"""WITH {STAGED_CTES}
SELECT {CORE_COLS}, CAST(ppm_micros AS DECIMAL(38,0)) / 1000000.0 AS price_per_m2,
  CASE WHEN data_offerType IS NULL OR data_offerType NOT IN ('rent', 'sale') THEN 'offer_type'
       WHEN data_offerType = 'rent' AND ppm_micros < 50000000 THEN 'below_band'
       WHEN data_offerType = 'rent' AND ppm_micros > 1500000000 THEN 'above_band'
       WHEN data_offerType = 'sale' AND ppm_micros < 5000000000 THEN 'below_band'
       WHEN data_offerType = 'sale' AND ppm_micros > 300000000000 THEN 'above_band' END AS reason
FROM logical_priced
WHERE NOT ((data_offerType = 'rent' AND ppm_micros BETWEEN 50000000 AND 1500000000)
        OR (data_offerType = 'sale' AND ppm_micros BETWEEN 5000000000 AND 300000000000))
   OR data_offerType IS NULL"""

REGIONAL_OFFER_SUMMARY_SQL = f"""WITH {STAGED_CTES}, {REPORT_CTES}
SELECT l.region, p.data_offerType AS offer_type,
       CAST(sum(p.ppm_micros) AS DOUBLE) / count(*) / 1e6 AS avg_price_per_m2, count(*) AS count_rows
FROM priced p LEFT JOIN lookup l ON {listing_key(alias('p.data_district'))} = l.district_key
GROUP BY l.region, p.data_offerType"""

STAGED_VS_REPORT_IDS_SQL = f"""WITH {STAGED_CTES}, {REPORT_CTES},
a AS (SELECT DISTINCT id FROM priced), b AS (SELECT DISTINCT listing_id AS id FROM with_region),
flags AS (
  SELECT id, max(x) AS x, max(y) AS y FROM (
    SELECT id, 1 AS x, 0 AS y FROM a UNION ALL SELECT id, 0, 1 FROM b
  ) GROUP BY id
)
SELECT id, x = 1 AS in_staged, y = 1 AS in_report FROM flags WHERE x <> y"""

INVALID_CREATED_AT_SQL = """SELECT id, createdAt, ingested_at FROM listings
WHERE createdAt IS NOT NULL AND NOT (
  regexp_full_match(createdAt,
    '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
  AND TRY_CAST(substr(createdAt, 1, 19) AS TIMESTAMP) IS NOT NULL)"""

LOAD_RAW_LISTINGS_SQL = f"SELECT {LISTING_COLS} FROM listings"
LOAD_TERRITORIES_SQL = "SELECT okres_text, kraj_text FROM territories"

