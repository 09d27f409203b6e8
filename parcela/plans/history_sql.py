"""DuckDB restatements of the reports over what each run delivered."""

from parcela.plans.ingest_sql import INGEST_SCRAPE_BATCHES_SQL
from parcela.plans.sql_parts import TIE_BREAK, alias, flt, listing_key, micros, num, register_key

_VERSIONED = (
    "data_offerType, data_type, data_priceTotal, data_livingArea, data_city, data_district, data_gpsCoord_lat, "
    "data_gpsCoord_lon"
)
_TIES = ", ".join(f"{c} ASC NULLS LAST" for c in TIE_BREAK)
_STARTS = "(SELECT run_id, min(started_at) AS started_at FROM scrape_runs GROUP BY run_id)"

LISTING_HISTORY_SQL = f"""WITH latest AS (
  SELECT * FROM ({INGEST_SCRAPE_BATCHES_SQL}) JOIN {_STARTS} USING (run_id)
  QUALIFY row_number() OVER (PARTITION BY id, run_id ORDER BY ingested_at DESC, {_TIES}) = 1
),
compared AS (
  SELECT *, struct_pack({', '.join(f'{c} := {c}' for c in _VERSIONED.split(', '))}) AS state FROM latest
),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND state IS NOT DISTINCT FROM lag(state) OVER w THEN 0 ELSE 1 END AS fresh
  FROM compared WINDOW w AS (PARTITION BY id ORDER BY started_at, run_id)
),
numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY id ORDER BY started_at, run_id) AS version FROM marked
),
found AS (
  SELECT id, CAST(version AS INTEGER) AS version, any_value(state) AS state, min(started_at) AS valid_from,
         max(started_at) AS last_seen, count(*) AS runs_seen
  FROM numbered GROUP BY ALL
)
SELECT id, version, {', '.join(f'state.{c} AS {c}' for c in _VERSIONED.split(', '))}, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, last_seen, runs_seen
FROM found"""

MONTHLY_PRICE_INDEX_SQL = f"""WITH monthly AS (
  SELECT *, date_trunc('month', started_at)::DATE AS month
  FROM ({INGEST_SCRAPE_BATCHES_SQL}) JOIN {_STARTS} USING (run_id)
  QUALIFY row_number() OVER (PARTITION BY id, month ORDER BY started_at DESC, ingested_at DESC, {_TIES}) = 1
),
typed AS (
  SELECT id, month, data_offerType AS offer_type, {num('data_priceTotal')} AS price, {num('data_livingArea')} AS area,
         {listing_key(alias('data_district'))} AS district_key
  FROM monthly
  WHERE data_type IN ('apartment', 'house') AND data_offerType IN ('sale', 'rent')
    AND {flt('data_gpsCoord_lat')} BETWEEN 48.5 AND 51.1 AND {flt('data_gpsCoord_lon')} BETWEEN 12.0 AND 18.9
),
priced AS (
  SELECT DISTINCT id, month, offer_type, upper(kraj_text) AS region, {micros('price', 'area')} AS ppm
  FROM typed LEFT JOIN territories ON district_key = {register_key('okres_text')}
  WHERE price > 0 AND area BETWEEN 16 AND 500
),
paired AS (
  SELECT n.*, p.ppm AS before FROM priced n LEFT JOIN priced p
    ON n.id = p.id AND n.offer_type = p.offer_type AND n.region IS NOT DISTINCT FROM p.region
   AND p.month = n.month - INTERVAL 1 MONTH
),
changes AS (
  SELECT region, offer_type, month, count(before) AS matched,
         median(ppm) FILTER (before IS NOT NULL) / median(before) AS change
  FROM paired GROUP BY ALL
)
SELECT region, offer_type, month, matched, change,
       100 * product(CASE WHEN place = 1 THEN 1.0 ELSE coalesce(change, 1.0) END)
         OVER (PARTITION BY region, offer_type ORDER BY month) AS price_index
FROM (SELECT *, row_number() OVER (PARTITION BY region, offer_type ORDER BY month) AS place FROM changes)"""
