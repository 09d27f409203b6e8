"""What a listing's title says about the property."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcela.functions.text import number

# Titles are typeset, so white space includes no-break spaces here.
_SPACE = r"\p{IsWhite_Space}"
# Rooms and kitchen: '3+kk' has a kitchenette, '3+1' a kitchen of its own.
_LAYOUT = rf"(?<![\p{{L}}\p{{Nd}}])([1-9]){_SPACE}*\+{_SPACE}*([kK]{{2}}|1)(?![\p{{L}}\p{{Nd}}])"
# Digits, perhaps in threes, perhaps with a fraction, right before the unit.
_AREA = (
    rf"(?<![\p{{Nd}}.,])([0-9]{{1,3}}(?:{_SPACE}[0-9]{{3}})+|[0-9]+)(?:[.,]([0-9]+))?{_SPACE}*m[²2]"
)


def room_layout(title: Column) -> Column:
    """The first room layout of a title, written like '3+kk'; NULL without one."""
    rooms, kitchen = (F.regexp_extract(title, _LAYOUT, k) for k in (1, 2))
    return F.when(rooms != "", F.concat(rooms, F.lit("+"), F.lower(kitchen)))


def stated_area(title: Column) -> Column:
    """The first area in m2 that a title states, rounded half away from zero; NULL without one."""
    # The layout goes first: the last digit of '3+1 120 m²' is no thousand.
    rest = F.array_join(F.split(title, _LAYOUT, 2), "|")
    whole, fraction = (F.regexp_extract(rest, _AREA, k) for k in (1, 2))
    return number(F.concat(F.regexp_replace(whole, _SPACE, ""), F.lit("."), F.concat(fraction, F.lit("0"))))
