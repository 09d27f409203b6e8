"""Building blocks of the DuckDB statements that restate each job in plain SQL.

The statements run over views named ``listings``, ``territories`` and
``scrape_runs`` and serve as independent checks of the Spark jobs.  Numbers
follow the same reading rules as ``parcela.functions``; price per m2 is carried
as integer millionths (rounded half away from zero), which keeps the mean and
median exact in DuckDB.
"""

from __future__ import annotations

# White space of the cleaning rules (space, tab, LF, VT, FF, CR) as an RE2 class.
WS = r"[ \t\n\v\f\r]"
NUMERAL_RE = rf"^{WS}*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?){WS}*$"
FLOAT_RE = rf"^{WS}*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?){WS}*$"
ISO_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"

TIE_BREAK = (
    "createdAt", "data_priceTotal", "data_livingArea", "data_district", "data_gpsCoord_lat",
    "data_gpsCoord_lon", "data_offerType", "data_type", "data_city",
)
# Columns left open among tied rows, ordered too where whole rows are returned.
OPEN_TIE_BREAK = ("data_title", "data_description", "data_url", "run_id", "data_images")
DECIDED_ORDER = "ingested_at ASC NULLS LAST, " + ", ".join(f"{c} ASC NULLS LAST" for c in TIE_BREAK)
SURVIVOR_ORDER = "ingested_at ASC NULLS LAST, " + ", ".join(f"{c} ASC NULLS LAST" for c in TIE_BREAK + OPEN_TIE_BREAK)
LATEST_ORDER = "ingested_at DESC NULLS LAST, " + ", ".join(
    f"{c} ASC NULLS LAST" for c in TIE_BREAK + OPEN_TIE_BREAK)
LISTING_COLS = (
    "id, createdAt, data_offerType, data_type, data_priceTotal, data_livingArea, data_city, "
    "data_district, data_gpsCoord_lat, data_gpsCoord_lon, data_title, data_description, data_url, "
    "data_images, run_id, ingested_at"
)
CORE_COLS = "id, data_offerType, data_type, data_priceTotal, data_livingArea, data_city, data_district"


def num(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '{NUMERAL_RE}', 1), '') AS DECIMAL(38,0))"


def flt(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '{FLOAT_RE}', 1), '') AS DOUBLE)"


def missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ('', '.'))"


def micros(p: str, a: str) -> str:
    """Price over area in integer millionths, rounded half away from zero (a > 0)."""
    return (
        f"CASE WHEN {a} = 0 THEN NULL ELSE CAST(sign({p}) * ((2 * abs(CAST({p} AS HUGEINT)) * 1000000 "
        f"+ CAST({a} AS HUGEINT)) // (2 * CAST({a} AS HUGEINT))) AS HUGEINT) END"
    )


def ratio(p: str, a: str) -> str:
    """Price per m2 as a six-decimal number."""
    return f"CAST({micros(p, a)} AS DECIMAL(38,0)) / 1000000.0"


def alias(d: str) -> str:
    return (
        f"CASE WHEN lower({d}) = 'hlavní město praha' THEN 'Praha' "
        f"WHEN lower({d}) = 'ostrava' THEN 'Ostrava-město' ELSE {d} END"
    )


def register_key(d: str) -> str:
    return (
        f"lower(regexp_replace(regexp_replace(trim({d}, ' '), '{WS}*-{WS}*', '-', 'g'), '{WS}+', ' ', 'g'))"
    )


def listing_key(d: str) -> str:
    return f"trim({register_key(d)}, ' ')"


def year(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{ISO_RE}') THEN CAST(substr({c}, 1, 4) AS INTEGER) END"


RESIDENTIAL = "data_type IN ('apartment', 'house')"

# Stages of the staged cleaning, as CTEs.
STAGED_CTES = f"""
residential AS (SELECT * FROM listings WHERE {RESIDENTIAL}),
unique_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {SURVIVOR_ORDER}) AS rn FROM residential
  ) WHERE rn = 1
),
geoarea AS (
  SELECT * FROM unique_rows
  WHERE ((NOT {missing('data_gpsCoord_lat')} AND NOT {missing('data_gpsCoord_lon')}) OR NOT {missing('data_district')})
    AND {num('data_livingArea')} BETWEEN 16 AND 500
),
reduced AS (SELECT {CORE_COLS} FROM geoarea),
logical AS (
  SELECT * FROM reduced
  WHERE {num('data_priceTotal')} > 0
    AND {num('data_livingArea')} BETWEEN 16 AND 500
    AND (data_district IS NULL OR NOT regexp_full_match(data_district, '[0-9]+'))
),
logical_priced AS (
  SELECT *, {micros(num('data_priceTotal'), num('data_livingArea'))} AS ppm_micros FROM logical
),
priced AS (
  SELECT * FROM logical_priced
  WHERE (data_offerType = 'rent' AND ppm_micros BETWEEN 50000000 AND 1500000000)
     OR (data_offerType = 'sale' AND ppm_micros BETWEEN 5000000000 AND 300000000000)
)"""

# What the regional report takes of the typed rows.
ELIGIBLE = f"""property_type IN ('apartment', 'house') AND offer_type IN ('sale', 'rent')
    AND area BETWEEN 16 AND 500 AND price IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    AND {flt('lat')} BETWEEN 48.5 AND 51.1 AND {flt('lon')} BETWEEN 12.0 AND 18.9"""

# Typed survivors over all rows and the region lookup, as CTEs.
REPORT_CTES = f"""
all_unique AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {SURVIVOR_ORDER}) AS rn FROM listings
  ) WHERE rn = 1
),
typed AS (
  SELECT id AS listing_id, createdAt AS created_at, {year('createdAt')} AS year,
         data_offerType AS offer_type, data_type AS property_type,
         {num('data_priceTotal')} AS price, {num('data_livingArea')} AS area,
         {alias('data_district')} AS district, {listing_key(alias('data_district'))} AS district_key,
         data_gpsCoord_lat AS lat, data_gpsCoord_lon AS lon
  FROM all_unique
),
lookup AS (
  SELECT DISTINCT okres_text AS official_district, {register_key('okres_text')} AS district_key,
         kraj_text AS region
  FROM territories
),
eligible AS (
  SELECT *, {micros('price', 'area')} AS ppm_micros FROM typed
  WHERE {ELIGIBLE}
),
with_region AS (
  SELECT e.*, l.official_district, l.region FROM eligible e LEFT JOIN lookup l ON e.district_key = l.district_key
)"""

MEAN_MICROS = "CAST(sum(ppm_micros) AS DOUBLE) / count(ppm_micros) / 1e6"
MEDIAN_MICROS = "median(ppm_micros) / 1e6"
