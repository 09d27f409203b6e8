"""DuckDB restatements of the staged cleaning stages (see ``sql_parts``)."""

from parcela.plans.sql_parts import CORE_COLS, LISTING_COLS, STAGED_CTES

_PRICED_COLS = f"{CORE_COLS}, CAST(ppm_micros AS DECIMAL(38,0)) / 1000000.0 AS price_per_m2"

RESIDENTIAL_LISTINGS_SQL = f"WITH {STAGED_CTES} SELECT {LISTING_COLS} FROM residential"
UNIQUE_LISTINGS_SQL = f"WITH {STAGED_CTES} SELECT {LISTING_COLS} FROM unique_rows"
GEOAREA_LISTINGS_SQL = f"WITH {STAGED_CTES} SELECT {LISTING_COLS} FROM geoarea"
REDUCED_LISTINGS_SQL = f"WITH {STAGED_CTES} SELECT {CORE_COLS} FROM reduced"
LOGICAL_LISTINGS_SQL = f"WITH {STAGED_CTES} SELECT {CORE_COLS} FROM logical"
PRICED_LISTINGS_SQL = f"WITH {STAGED_CTES} SELECT {_PRICED_COLS} FROM priced"
OFFER_PRICE_SUMMARY_SQL = f"""WITH {STAGED_CTES}
SELECT data_offerType AS offer_type, CAST(sum(ppm_micros) AS DOUBLE) / count(*) / 1e6 AS avg_price_per_m2,
       count(*) AS count_rows
FROM priced GROUP BY data_offerType"""

CLEANING_FUNNEL_SQL = f"""WITH {STAGED_CTES},
counts AS (
  SELECT 1 AS step, 'raw' AS stage, count(*) AS total_rows, count(DISTINCT id) AS unique_ids FROM listings
  UNION ALL SELECT 2, 'residential', count(*), count(DISTINCT id) FROM residential
  UNION ALL SELECT 3, 'unique', count(*), count(DISTINCT id) FROM unique_rows
  UNION ALL SELECT 4, 'geoarea', count(*), count(DISTINCT id) FROM geoarea
  UNION ALL SELECT 5, 'reduced', count(*), count(DISTINCT id) FROM reduced
  UNION ALL SELECT 6, 'logical', count(*), count(DISTINCT id) FROM logical
  UNION ALL SELECT 7, 'priced', count(*), count(DISTINCT id) FROM priced
)
SELECT CAST(step AS INTEGER) AS step, stage, total_rows, unique_ids,
       CASE WHEN lag(total_rows) OVER (ORDER BY step) > 0 THEN
         CAST(((lag(total_rows) OVER (ORDER BY step) - total_rows) * 20000 + lag(total_rows) OVER (ORDER BY step))
              // (2 * lag(total_rows) OVER (ORDER BY step)) AS DOUBLE) / 100 END AS removed_pct
FROM counts ORDER BY step"""
