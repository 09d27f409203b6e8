"""Exact rounding of ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_2dp(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half away from zero to two decimals, as a
    double.  Computed in integer arithmetic, so no binary rounding creeps in.
    NULL when ``whole`` is 0 or either side is NULL.  Both sides must be whole
    numbers (counts, or prices read by ``number``)."""
    p = part.cast("decimal(38,0)")
    w = whole.cast("decimal(38,0)")
    size = F.when(w != 0, F.abs(w))
    ten = F.lit(10).cast("decimal(2,0)")
    # Long division, digit by digit: no product exceeds 38 digits.  What is
    # divided as doubles is a whole multiple, so rounding makes it exact.
    rest = F.abs(p) % size
    scaled = F.round((F.abs(p) - rest).cast("double") / size.cast("double"))
    for _ in range(4):
        tenfold = rest * ten
        rest = tenfold % size
        scaled = scaled * 10 + F.round((tenfold - rest).cast("double") / size.cast("double"))
    scaled = scaled + F.when(rest >= size - rest, 1).otherwise(0)
    sign = F.when((p < 0) != (w < 0), F.lit(-1)).otherwise(F.lit(1))
    return (sign * scaled / F.lit(100)).cast("double")
