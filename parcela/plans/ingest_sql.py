"""DuckDB restatements of the ingest and incremental-table jobs."""

from parcela.plans.sql_parts import LATEST_ORDER, LISTING_COLS, SURVIVOR_ORDER, WS

_BLANK_ID = f"(id IS NULL OR regexp_full_match(id, '{WS}*'))"
_KNOWN_RUN = "EXISTS (SELECT 1 FROM scrape_runs s WHERE s.run_id = l.run_id)"

INGEST_SCRAPE_BATCHES_SQL = f"""SELECT {LISTING_COLS} FROM listings l
WHERE NOT {_BLANK_ID} AND {_KNOWN_RUN}"""

QUARANTINED_LISTINGS_SQL = f"""SELECT {LISTING_COLS},
  CASE WHEN {_BLANK_ID} THEN 'missing_id' ELSE 'unknown_run' END AS reason
FROM listings l WHERE {_BLANK_ID} OR NOT {_KNOWN_RUN}"""

MERGE_UNIQUE_LISTINGS_SQL = f"""SELECT {LISTING_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {SURVIVOR_ORDER}) AS rn FROM listings
) WHERE rn = 1"""

UPSERT_LATEST_LISTINGS_SQL = f"""WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {LATEST_ORDER}) AS rn FROM listings
  ) WHERE rn = 1
),
agg AS (
  SELECT id, min(ingested_at) AS first_ingested_at, count(DISTINCT run_id) AS runs_seen
  FROM listings GROUP BY id
)
SELECT {', '.join('l.' + c.strip() for c in LISTING_COLS.split(','))}, a.first_ingested_at, a.runs_seen
FROM latest l JOIN agg a ON l.id IS NOT DISTINCT FROM a.id"""
