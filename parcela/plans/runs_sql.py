"""DuckDB restatements of the scrape-run and listing-history reports."""

from parcela.plans.sql_parts import DECIDED_ORDER, LISTING_COLS, TIE_BREAK, num

SCRAPE_RUN_STATS_SQL = f"""WITH
per_row AS (
  SELECT l.run_id, l.id,
         CASE WHEN r.finished_at IS NOT NULL AND l.ingested_at > r.finished_at + INTERVAL 1 HOUR THEN 1 ELSE 0 END AS late,
         CASE WHEN l.data_type IN ('apartment', 'house') THEN 1 ELSE 0 END AS res
  FROM listings l LEFT JOIN (SELECT DISTINCT run_id, finished_at FROM scrape_runs) r ON l.run_id = r.run_id
),
distinct_rows AS (
  SELECT run_id, count(*) AS n FROM (SELECT DISTINCT {LISTING_COLS} FROM listings) GROUP BY run_id
),
per_run AS (
  SELECT run_id, count(*) AS rows, count(DISTINCT id) AS distinct_ids, sum(late) AS late_rows,
         sum(res) AS residential_rows
  FROM per_row GROUP BY run_id
)
SELECT s.run_id, s.status, s.items_count,
       coalesce(p.rows, 0) AS rows, coalesce(p.distinct_ids, 0) AS distinct_ids,
       coalesce(p.rows - d.n, 0) AS copies,
       CAST(coalesce(p.late_rows, 0) AS BIGINT) AS late_rows,
       CAST(coalesce(p.residential_rows, 0) AS BIGINT) AS residential_rows
FROM scrape_runs s LEFT JOIN per_run p ON s.run_id = p.run_id LEFT JOIN distinct_rows d ON s.run_id = d.run_id"""

LISTING_LIFETIMES_SQL = """SELECT id, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       count(DISTINCT run_id) AS runs_seen, count(*) AS rows,
       (epoch_us(max(ingested_at)) - epoch_us(min(ingested_at))) / 86400e6 AS days_listed
FROM listings WHERE id IS NOT NULL GROUP BY id"""

_ORDER = DECIDED_ORDER
LISTING_PRICE_CHANGES_SQL = f"""WITH
rows AS (
  SELECT DISTINCT id, ingested_at, {', '.join(TIE_BREAK)} FROM listings WHERE id IS NOT NULL
),
priced AS (SELECT *, {num('data_priceTotal')} AS p FROM rows WHERE {num('data_priceTotal')} IS NOT NULL),
seq AS (SELECT id, ingested_at, p, CAST(p AS HUGEINT) AS ip, CAST(lag(p) OVER (PARTITION BY id ORDER BY {_ORDER}) AS HUGEINT) AS iold, lag(p) OVER (PARTITION BY id ORDER BY {_ORDER}) AS old FROM priced)
SELECT id, ingested_at AS changed_at, old AS old_price, p AS new_price,
       CASE WHEN iold <> 0 THEN CAST(sign(ip - iold) * ((abs(ip - iold) * 20000 + abs(iold)) // (2 * abs(iold))) AS DOUBLE) / 100 END
         AS change_pct
FROM seq WHERE old IS NOT NULL AND old <> p"""

RUN_DELIVERY_GAPS_SQL = """WITH
seen AS (SELECT DISTINCT run_id, item_id AS listing_id FROM run_items WHERE item_id IS NOT NULL),
delivered AS (SELECT DISTINCT run_id, id AS listing_id FROM listings WHERE id IS NOT NULL),
gaps AS (
  SELECT *, 'undelivered' AS gap FROM (SELECT * FROM seen EXCEPT SELECT * FROM delivered)
  UNION ALL
  SELECT *, 'unreported' AS gap FROM (SELECT * FROM delivered EXCEPT SELECT * FROM seen)
)
SELECT g.run_id, g.listing_id, g.gap, r.status,
       EXISTS (SELECT 1 FROM delivered d WHERE d.listing_id = g.listing_id AND d.run_id <> g.run_id) AS delivered_elsewhere
FROM gaps g LEFT JOIN scrape_runs r ON g.run_id = r.run_id"""

LISTING_RELISTS_SQL = f"""WITH
items AS (
  SELECT i.*, r.started_at, {num('listed_price')} AS price,
         dense_rank() OVER (PARTITION BY search_id ORDER BY r.started_at, i.run_id) AS place
  FROM run_items i JOIN scrape_runs r ON i.run_id = r.run_id
),
ends AS (
  SELECT *, row_number() OVER (PARTITION BY search_id, item_id, run_id ORDER BY seen_at, price NULLS LAST) AS from_first,
         row_number() OVER (PARTITION BY search_id, item_id, run_id ORDER BY seen_at DESC, price NULLS LAST) AS from_last
  FROM items WHERE item_id IS NOT NULL
),
pairs AS (
  SELECT a.search_id, a.item_id, a.run_id, a.started_at, a.place, a.price AS price_after, b.price AS price_before
  FROM ends a JOIN ends b USING (search_id, item_id, run_id) WHERE a.from_first = 1 AND b.from_last = 1
),
steps AS (
  SELECT *, lag(run_id) OVER w AS last_run, lag(started_at) OVER w AS last_start, lag(place) OVER w AS last_place,
         lag(price_before) OVER w AS last_price
  FROM pairs WINDOW w AS (PARTITION BY search_id, item_id ORDER BY place)
)
SELECT search_id, item_id AS listing_id, last_run, run_id AS return_run, place - last_place - 1 AS runs_missed,
       (epoch_us(started_at) - epoch_us(last_start)) / 86400e6 AS days_missed, last_price AS price_before, price_after
FROM steps WHERE place - last_place > 1"""
