"""Price expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcela.functions.text import number


def price_per_m2(price: str | Column, area: str | Column) -> Column:
    """Parsed price over parsed area as decimal(38,6), rounded half up.

    A zero area gives NULL rather than an error, whatever the ANSI setting."""
    return F.try_divide(number(price), number(area)).cast("decimal(38,6)")
