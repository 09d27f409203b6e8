"""DuckDB restatements of the regional report family (see ``sql_parts``)."""

from parcela.plans.sql_parts import MEAN_MICROS, MEDIAN_MICROS, REPORT_CTES, alias, listing_key, ratio

TYPED_UNIQUE_LISTINGS_SQL = f"WITH {REPORT_CTES} SELECT * FROM typed"

REGION_LOOKUP_SQL = f"WITH {REPORT_CTES} SELECT * FROM lookup"

LISTINGS_WITH_REGION_SQL = f"""WITH {REPORT_CTES}
SELECT listing_id, created_at, year, offer_type, property_type, price, area, district, district_key,
       lat, lon, official_district, region, {ratio('price', 'area')} AS price_per_m2
FROM with_region"""

REGIONAL_PRICE_REPORT_SQL = f"""WITH {REPORT_CTES}
SELECT year, region, offer_type, property_type, avg_price_per_m2, median_price_per_m2 FROM (
  SELECT year, upper(region) AS region, region AS raw_region, offer_type, property_type,
         {MEAN_MICROS} AS avg_price_per_m2, {MEDIAN_MICROS} AS median_price_per_m2
  FROM with_region
  GROUP BY year, raw_region, offer_type, property_type
)
ORDER BY year ASC NULLS LAST, region ASC NULLS FIRST, offer_type, property_type, raw_region ASC NULLS FIRST"""


DISTRICT_MATCH_KEYS_SQL = f"""WITH {REPORT_CTES},
texts AS (SELECT data_district, count(*) AS rows FROM listings GROUP BY data_district),
keyed AS (
  SELECT data_district, {alias('data_district')} AS district, {listing_key(alias('data_district'))} AS district_key, rows
  FROM texts
)
SELECT k.data_district, k.district, k.district_key,
       k.district_key IN (SELECT district_key FROM lookup WHERE district_key IS NOT NULL) AND k.district_key IS NOT NULL
         AS matched,
       k.rows
FROM keyed k"""

UNMATCHED_DISTRICTS_SQL = f"""WITH {REPORT_CTES}
SELECT district, any_value(district_key) AS district_key, count(*) AS listings
FROM with_region WHERE region IS NULL
GROUP BY district ORDER BY listings DESC, district ASC NULLS LAST"""

LOOKUP_KEY_COLLISIONS_SQL = f"""WITH {REPORT_CTES}
SELECT district_key, count(*) AS lookup_rows, count(DISTINCT official_district) AS spellings,
       count(DISTINCT region) AS regions
FROM lookup GROUP BY district_key HAVING count(*) >= 2"""

YEARLY_PRICE_TREND_SQL = f"""WITH {REPORT_CTES}
SELECT year, offer_type, property_type, count(*) AS listings,
       {MEAN_MICROS} AS avg_price_per_m2, {MEDIAN_MICROS} AS median_price_per_m2
FROM eligible GROUP BY year, offer_type, property_type"""

DISTRICT_PRICE_STATS_SQL = f"""WITH {REPORT_CTES}
SELECT official_district, region, offer_type, property_type, count(*) AS listings,
       {MEAN_MICROS} AS avg_price_per_m2, {MEDIAN_MICROS} AS median_price_per_m2
FROM with_region GROUP BY official_district, region, offer_type, property_type"""

TOP_DISTRICTS_BY_LISTINGS_SQL = f"""WITH {REPORT_CTES},
counts AS (SELECT offer_type, district_key, count(*) AS listings FROM eligible GROUP BY offer_type, district_key),
ranked AS (
  SELECT offer_type, CAST(row_number() OVER (PARTITION BY offer_type ORDER BY listings DESC,
         district_key ASC NULLS LAST) AS INTEGER) AS rank, district_key, listings FROM counts
)
SELECT * FROM ranked WHERE rank <= 20"""
