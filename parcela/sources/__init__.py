"""Readers with schema checks, and table writes."""

from parcela.sources.listings import (
    LISTING_COLUMNS,
    LISTINGS_SCHEMA,
    SCRAPE_RUNS_SCHEMA,
    TERRITORIES_SCHEMA,
    SchemaMismatch,
    check_schema,
    load_listings,
    load_run_items,
    load_scrape_runs,
    load_territories,
    table_path,
)

__all__ = [
    "LISTING_COLUMNS",
    "LISTINGS_SCHEMA",
    "SCRAPE_RUNS_SCHEMA",
    "TERRITORIES_SCHEMA",
    "SchemaMismatch",
    "check_schema",
    "load_listings",
    "load_run_items",
    "load_scrape_runs",
    "load_territories",
    "table_path",
]
