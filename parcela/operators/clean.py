"""Row filters and projections of the cleaning rules.

All ranges are inclusive, and a predicate that evaluates to NULL drops the row.
Numbers are always compared after ``number()`` parsing, so the filters work on
raw text columns and on already parsed ones alike.  Each rule is available as
a predicate (a never-NULL boolean Column) and as a filter, so stage filters,
stage counts and reject reports share one definition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.functions import all_digits, in_box, is_missing, number, price_per_m2, read_float
from parcela.rules import DEFAULT_RULES, Rules

CORE_COLUMNS = (
    "id",
    "data_offerType",
    "data_type",
    "data_priceTotal",
    "data_livingArea",
    "data_city",
    "data_district",
)


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def residential_pred(column: str = "data_type", rules: Rules = DEFAULT_RULES) -> Column:
    return _true(F.col(column).isin(*rules.residential_types))


def locatable_pred(rules: Rules = DEFAULT_RULES) -> Column:
    """Both coordinates present, or a district present.  Presence only: no
    parsing, so one space or 'abc' counts as present."""
    has_coords = ~is_missing("data_gpsCoord_lat", rules) & ~is_missing("data_gpsCoord_lon", rules)
    return has_coords | ~is_missing("data_district", rules)


def area_pred(column: str = "data_livingArea", rules: Rules = DEFAULT_RULES) -> Column:
    """Parsed, rounded area within [area_low, area_high]."""
    return _true(number(column).between(rules.area_low, rules.area_high))


def priced_pred(column: str = "data_priceTotal", positive: bool = True) -> Column:
    price = number(column)
    return _true(price > 0 if positive else price.isNotNull())


def not_numeric_district_pred(column: str = "data_district") -> Column:
    col = F.col(column)
    return _true(col.isNull() | ~all_digits(col))


def geoarea_pred(rules: Rules = DEFAULT_RULES) -> Column:
    """A unique listing that is locatable and has a plausible area."""
    return locatable_pred(rules) & area_pred(rules=rules)


def logical_pred(rules: Rules = DEFAULT_RULES) -> Column:
    """A reduced listing with a positive price, plausible area and no all-digit district."""
    return priced_pred() & area_pred(rules=rules) & not_numeric_district_pred()


def band_pred(offer: str = "data_offerType", ratio: str | Column = "price_per_m2",
              rules: Rules = DEFAULT_RULES) -> Column:
    """The ratio lies inside its offer type's band; other offer types fail."""
    r = F.col(ratio) if isinstance(ratio, str) else ratio
    conds = [(F.col(offer) == o) & r.between(lo, hi) for o, lo, hi in rules.price_bands]
    return _true(reduce(lambda a, b: a | b, conds))


def keep_property_types(df: DataFrame, column: str = "data_type", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Residential listings only; exact, case-sensitive match."""
    return df.where(residential_pred(column, rules))


def keep_offer_types(df: DataFrame, column: str = "data_offerType", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Known offer types only (sale, rent)."""
    return df.where(_true(F.col(column).isin(*rules.offer_types)))


def keep_locatable(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return df.where(locatable_pred(rules))


def keep_area_range(df: DataFrame, column: str = "data_livingArea", rules: Rules = DEFAULT_RULES) -> DataFrame:
    return df.where(area_pred(column, rules))


def keep_priced(df: DataFrame, column: str = "data_priceTotal", positive: bool = True) -> DataFrame:
    """Price must parse; with ``positive`` it must also be above zero after rounding."""
    return df.where(priced_pred(column, positive))


def drop_numeric_districts(df: DataFrame, column: str = "data_district") -> DataFrame:
    """Drop districts made only of ASCII digits (postal codes); NULL is kept."""
    return df.where(not_numeric_district_pred(column))


def keep_in_box(df: DataFrame, lat: str = "data_gpsCoord_lat", lon: str = "data_gpsCoord_lon",
                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Both coordinates read as numbers inside the country box."""
    return df.where(_true(in_box(read_float(lat), read_float(lon), rules)))


def with_price_per_m2(df: DataFrame, price: str = "data_priceTotal", area: str = "data_livingArea",
                      out: str = "price_per_m2") -> DataFrame:
    return df.withColumn(out, price_per_m2(price, area))


def keep_price_bands(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows whose price per m2 lies in the band of their offer type; any other
    or NULL offer type is dropped."""
    return df.where(band_pred(rules=rules))


def select_core(df: DataFrame) -> DataFrame:
    """The seven core columns, still as text."""
    return df.select(*CORE_COLUMNS)
