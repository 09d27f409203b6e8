"""Column expressions shared by the operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from parcela.functions.text import (
    WHITESPACE,
    all_digits,
    apply_aliases,
    is_missing,
    listing_district_key,
    number,
    read_float,
    register_district_key,
)
from parcela.functions.time import created_year, is_iso_datetime, utc_date
from parcela.functions.geo import great_circle_km, in_box
from parcela.functions.money import price_per_m2
from parcela.functions.num import percent_2dp

__all__ = [
    "WHITESPACE",
    "all_digits",
    "apply_aliases",
    "created_year",
    "great_circle_km",
    "in_box",
    "is_iso_datetime",
    "is_missing",
    "listing_district_key",
    "number",
    "percent_2dp",
    "price_per_m2",
    "read_float",
    "register_district_key",
    "utc_date",
]
