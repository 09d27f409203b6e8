"""DuckDB restatements of the reviewers' reports."""

from parcela.plans.sql_parts import CORE_COLS, REPORT_CTES, STAGED_CTES, alias, listing_key, missing, register_key

_FIELDS = ("data_priceTotal", "data_livingArea", "data_district", "data_gpsCoord_lat", "data_gpsCoord_lon")
_MASK = " + ".join(f"CASE WHEN {missing(c)} THEN {1 << k} ELSE 0 END" for k, c in enumerate(_FIELDS))
_NAMES = ", ".join(f"CASE WHEN s & {1 << k} > 0 THEN '{c}' END" for k, c in enumerate(_FIELDS))

MISSING_FIELD_COMBINATIONS_SQL = f"""WITH {STAGED_CTES},
masks AS (SELECT {_MASK} AS mask FROM unique_rows)
SELECT concat_ws(',', {_NAMES}) AS missing_fields, count(*) FILTER (mask = s) AS only_these,
       count(*) FILTER (mask & s = s) AS at_least_these
FROM range(32) sets(s) LEFT JOIN masks ON true GROUP BY s"""

LISTING_PRICE_RANK_SQL = f"""WITH {REPORT_CTES},
priced AS (
  SELECT DISTINCT listing_id, upper(region) AS region, offer_type, property_type, ppm_micros FROM with_region WHERE price > 0
)
SELECT listing_id, region, offer_type, property_type, ppm_micros / 1e6 AS price_per_m2,
       rank() OVER (PARTITION BY region, offer_type, property_type ORDER BY ppm_micros) AS price_rank,
       count(*) OVER (PARTITION BY region, offer_type, property_type) AS listings,
       (price_rank - 1) / listings AS cheaper_share
FROM priced"""

REGIONAL_REVIEW_SAMPLE_SQL = f"""WITH {STAGED_CTES},
placed AS (
  SELECT DISTINCT upper(kraj_text) AS region, {CORE_COLS}
  FROM logical LEFT JOIN territories ON {listing_key(alias('data_district'))} = {register_key('okres_text')}
  WHERE id IS NOT NULL
)
SELECT region, {CORE_COLS} FROM placed
QUALIFY row_number() OVER (PARTITION BY region, data_offerType ORDER BY sha256('1:' || id)) <= 20"""

DISTRICT_COVERAGE_SQL = f"""WITH {REPORT_CTES},
placed AS (
  SELECT e.district_key, {register_key('u.data_city')} AS city FROM eligible e JOIN all_unique u ON e.listing_id IS NOT DISTINCT FROM u.id
),
towns AS (
  SELECT okres_kod, obec_kod, bool_or(EXISTS (
    SELECT 1 FROM placed p WHERE p.district_key = {register_key('okres_text')} AND p.city = {register_key('obec_text')}
  )) AS hit FROM territories GROUP BY ALL
),
names AS (SELECT okres_kod, min(okres_text) AS district, min(upper(kraj_text)) AS region FROM territories GROUP BY ALL)
SELECT okres_kod, district, region, count(*) AS municipalities, count(*) FILTER (hit) AS covered,
       covered / municipalities AS covered_share,
       (SELECT count(*) FROM placed WHERE district_key IN (
          SELECT {register_key('okres_text')} FROM territories t WHERE t.okres_kod = towns.okres_kod)) AS listings
FROM towns JOIN names USING (okres_kod) GROUP BY ALL"""
