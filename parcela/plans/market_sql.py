"""DuckDB restatements of the market reports; those of neighbours compare all pairs."""

from parcela.plans.sql_parts import ELIGIBLE, MEAN_MICROS, MEDIAN_MICROS, REPORT_CTES, flt, micros, num

_PLACED = f"""{REPORT_CTES},
placed AS (
  SELECT listing_id, offer_type, property_type, area, ppm_micros, radians({flt('lat')}) AS phi, radians({flt('lon')}) AS lambda
  FROM eligible WHERE listing_id IS NOT NULL AND price > 0
)"""
_METRES = """CAST(floor(2 * 6371008.8 * asin(least(1, sqrt(sin((b.phi - a.phi) / 2) ** 2
  + cos(a.phi) * cos(b.phi) * sin((b.lambda - a.lambda) / 2) ** 2))) + 0.5) AS BIGINT)"""

COMPARABLE_LISTINGS_SQL = f"""WITH {_PLACED}
SELECT a.listing_id, CAST(row_number() OVER (PARTITION BY a.listing_id ORDER BY {_METRES}, b.listing_id) AS INTEGER) AS rank,
       b.listing_id AS comparable_id, {_METRES} AS distance_m, a.ppm_micros / 1e6 AS price_per_m2,
       b.ppm_micros / 1e6 AS comparable_price_per_m2
FROM placed a JOIN placed b ON a.offer_type = b.offer_type AND a.property_type = b.property_type
 AND a.listing_id <> b.listing_id AND 5 * abs(a.area - b.area) <= a.area
QUALIFY rank <= 5"""

RENTAL_YIELD_SQL = f"""WITH {_PLACED},
banded AS (
  SELECT * FROM placed WHERE (offer_type = 'rent' AND ppm_micros BETWEEN 50000000 AND 1500000000)
     OR (offer_type = 'sale' AND ppm_micros BETWEEN 5000000000 AND 300000000000)
),
near AS (
  SELECT a.listing_id, b.ppm_micros, {_METRES} AS distance_m
  FROM banded a JOIN banded b ON a.offer_type = 'sale' AND b.offer_type = 'rent' AND a.property_type = b.property_type
  QUALIFY row_number() OVER (PARTITION BY a.listing_id ORDER BY {_METRES}, b.listing_id) <= 20
),
around AS (
  SELECT listing_id, count(*) AS rentals, max(distance_m) AS farthest_m, median(ppm_micros) / 1e6 AS rent_per_m2
  FROM near GROUP BY listing_id
)
SELECT listing_id, ppm_micros / 1e6 AS price_per_m2, coalesce(rentals, 0) AS rentals, farthest_m, rent_per_m2,
       1200 * rent_per_m2 / (ppm_micros / 1e6) AS yield_pct
FROM banded LEFT JOIN around USING (listing_id) WHERE offer_type = 'sale'"""


# RE2 has no lookaround, so the characters around a match are matched too.
_SPACE = r"[\s\x0B\x{85}\p{Z}]"
_LAYOUT = rf"(^|[^\p{{L}}\p{{Nd}}])([1-9]){_SPACE}*\+{_SPACE}*([kK][kK]|1)($|[^\p{{L}}\p{{Nd}}])"
_AREA = rf"(?:^|[^\p{{Nd}}.,])((?:[0-9]{{1,3}}(?:{_SPACE}[0-9]{{3}})+|[0-9]+)(?:[.,][0-9]+)?){_SPACE}*m[²2]"
_STATED = (
    f"replace(regexp_replace(regexp_extract(regexp_replace(data_title, '{_LAYOUT}', '\\1|\\4'), '{_AREA}', 1), "
    f"'{_SPACE}', '', 'g'), ',', '.')"
)
_TITLED = f"""{REPORT_CTES},
stated AS (
  SELECT t.*, {num(_STATED)} AS title_area,
         nullif(lower(regexp_extract(data_title, '{_LAYOUT}', 2) || '+' || regexp_extract(data_title, '{_LAYOUT}', 3)), '+') AS layout
  FROM typed t JOIN all_unique u ON t.listing_id IS NOT DISTINCT FROM u.id
),
titled AS (
  SELECT *, CASE WHEN area BETWEEN 16 AND 500 THEN area WHEN title_area BETWEEN 16 AND 500 THEN title_area END AS best_area
  FROM stated
)"""

TITLE_DETAILS_SQL = f"WITH {_TITLED} SELECT listing_id, area, layout, title_area, best_area FROM titled"

LAYOUT_PRICE_REPORT_SQL = f"""WITH {_TITLED},
completed AS (
  SELECT * REPLACE (best_area AS area), CASE WHEN area BETWEEN 16 AND 500 THEN 0 ELSE 1 END AS by_title FROM titled
),
placed AS (
  SELECT DISTINCT c.*, {micros('price', 'area')} AS ppm_micros, upper(l.region) AS label
  FROM (SELECT * FROM completed WHERE {ELIGIBLE}) c LEFT JOIN lookup l ON c.district_key = l.district_key
)
SELECT label AS region, offer_type, property_type, layout, count(*) AS listings, CAST(sum(by_title) AS BIGINT) AS from_title,
       {MEAN_MICROS} AS avg_price_per_m2, {MEDIAN_MICROS} AS median_price_per_m2
FROM placed GROUP BY ALL"""

PRICE_MAP_TILES_SQL = f"""WITH {REPORT_CTES},
points AS (SELECT *, {flt('lon')} AS east, radians({flt('lat')}) AS p FROM eligible),
tiled AS (
  SELECT *, CAST(floor((east + 180) / 360 * 2 ** zoom) AS INTEGER) AS x,
         CAST(floor((1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2 * 2 ** zoom) AS INTEGER) AS y
  FROM points, (SELECT CAST(unnest(range(6, 15)) AS INTEGER) AS zoom)
)
SELECT zoom, x, y, offer_type, property_type, count(*) AS listings, {MEAN_MICROS} AS avg_price_per_m2,
       {MEDIAN_MICROS} AS median_price_per_m2
FROM tiled GROUP BY ALL"""

TIME_ON_MARKET_SQL = f"""WITH {REPORT_CTES},
search_runs AS (
  SELECT *, row_number() OVER w AS place, lead(started_at) OVER w AS next_start
  FROM (SELECT DISTINCT search_id, run_id FROM run_items) JOIN scrape_runs USING (run_id)
  WINDOW w AS (PARTITION BY search_id ORDER BY started_at, run_id)
),
spells AS (
  SELECT search_id, item_id, min(place) AS first, max(place) AS last
  FROM run_items JOIN search_runs USING (search_id, run_id) WHERE item_id IS NOT NULL GROUP BY ALL
),
lives AS (
  SELECT upper(l.region) AS region, t.offer_type, t.property_type, s.search_id, s.item_id, b.next_start IS NOT NULL AS over,
         CAST((epoch_us(coalesce(b.next_start, b.started_at)) - epoch_us(a.started_at)) // 86400000000 AS INTEGER) AS days
  FROM spells s JOIN search_runs a ON a.search_id = s.search_id AND a.place = s.first
  JOIN search_runs b ON b.search_id = s.search_id AND b.place = s.last
  JOIN typed t ON t.listing_id = s.item_id LEFT JOIN lookup l ON t.district_key = l.district_key
  WHERE s.first > 1 GROUP BY ALL
),
ends AS (SELECT region, offer_type, property_type, days, count(*) AS withdrawn FROM lives WHERE over GROUP BY ALL),
steps AS (
  SELECT e.region, e.offer_type, e.property_type, e.days, count(*) AS at_risk, e.withdrawn
  FROM ends e JOIN lives l ON e.region IS NOT DISTINCT FROM l.region AND e.offer_type IS NOT DISTINCT FROM l.offer_type
   AND e.property_type IS NOT DISTINCT FROM l.property_type AND l.days >= e.days
  GROUP BY ALL
)
SELECT *, product(1 - withdrawn / at_risk) OVER (PARTITION BY region, offer_type, property_type ORDER BY days) AS share_listed
FROM steps"""
