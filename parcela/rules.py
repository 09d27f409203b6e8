"""Cleaning constants, gathered in one immutable object.

Every operator takes a ``Rules`` instance (default ``DEFAULT_RULES``) instead of
hard-coding thresholds, so a caller can tighten or relax one rule without
touching the code that applies it.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # Property types treated as residential.
    residential_types: tuple[str, ...] = ("apartment", "house")
    # Offer types the reports keep.
    offer_types: tuple[str, ...] = ("sale", "rent")
    # Placeholder texts that count as a missing value (besides NULL).
    missing_tokens: tuple[str, ...] = ("", ".")
    # Plausible living area in m2, inclusive, compared after rounding.
    area_low: int = 16
    area_high: int = 500
    # Bounding box of the Czech Republic in degrees, inclusive.
    lat_low: float = 48.5
    lat_high: float = 51.1
    lon_low: float = 12.0
    lon_high: float = 18.9
    # Plausible price per m2 per offer type, inclusive: (offer type, low, high).
    price_bands: tuple[tuple[str, int, int], ...] = (("rent", 50, 1500), ("sale", 5000, 300000))
    # Whole-value district rewrites, matched ignoring case: (spelling, replacement).
    district_aliases: tuple[tuple[str, str], ...] = (
        ("Hlavní město Praha", "Praha"),
        ("Ostrava", "Ostrava-město"),
    )
    # District texts reported as blank placeholders for manual review.
    placeholder_districts: tuple[str, ...] = ("", ".", " ")
    # Text columns that break ties between rows of one listing, in order.
    tie_break_columns: tuple[str, ...] = (
        "createdAt",
        "data_priceTotal",
        "data_livingArea",
        "data_district",
        "data_gpsCoord_lat",
        "data_gpsCoord_lon",
        "data_offerType",
        "data_type",
        "data_city",
    )
    # Columns the rules leave open among rows still tied; jobs that return whole
    # rows break such ties on them too, so their output is fully deterministic.
    open_tie_break_columns: tuple[str, ...] = ("data_title", "data_description", "data_url", "run_id", "data_images")
    # Mean Earth radius in km used for great-circle distances.
    earth_radius_km: float = 6371.0088


DEFAULT_RULES = Rules()
