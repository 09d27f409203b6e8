"""Text parsing and district normalisation as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcela.rules import DEFAULT_RULES, Rules

# White space as the cleaning rules define it: space, tab, LF, VT, FF, CR.
# A no-break space is deliberately not white space.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

# A decimal numeral: optional sign, digits, optional point and fraction,
# optional exponent, surrounded by optional white space.  ASCII digits only.
_NUMERAL = (
    f"\\A{WHITESPACE}*([+-]?[0-9]+(?:\\.[0-9]+)?(?:[eE][+-]?[0-9]+)?){WHITESPACE}*\\z"
)
# A floating-point reading for coordinates (also accepts '.5' and '5.').
_FLOAT = (
    f"\\A{WHITESPACE}*([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?){WHITESPACE}*\\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """NULL or one of the placeholder tokens, compared exactly (no trimming).

    Never NULL itself, so it can be summed or used in a CASE safely."""
    col = _col(c)
    return F.coalesce(col.isNull() | col.isin(*rules.missing_tokens), F.lit(True))


def number(c: str | Column, scale: int = 0) -> Column:
    """Read text as a decimal numeral rounded half away from zero.

    Text that is not a numeral (words, digit groups split by spaces, unit
    suffixes, comma decimals, non-ASCII digits) and NULL give NULL.  A column
    that is already numeric is cast to the same decimal type."""
    col = _col(c)
    core = F.regexp_extract(col.cast("string"), _NUMERAL, 1)
    return core.try_cast(f"decimal(38,{scale})")


def read_float(c: str | Column) -> Column:
    """Read a coordinate as a double; malformed text gives NULL."""
    col = _col(c)
    return F.regexp_extract(col.cast("string"), _FLOAT, 1).try_cast("double")


def all_digits(c: str | Column) -> Column:
    """True when the whole value is one or more ASCII digits."""
    return _col(c).rlike("\\A[0-9]+\\z")


def apply_aliases(c: str | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Whole-value, case-insensitive rewrite of known district spellings.

    Runs on the raw text, so a padded spelling such as ' Ostrava ' is left as is."""
    col = _col(c)
    out = None
    lowered = F.lower(col)
    for spelling, replacement in rules.district_aliases:
        cond = lowered == F.lit(spelling.lower())
        out = F.when(cond, F.lit(replacement)) if out is None else out.when(cond, F.lit(replacement))
    return col if out is None else out.otherwise(col)


def register_district_key(c: str | Column) -> Column:
    """Join key of a district name: strip U+0020 at both ends, drop white space
    around hyphens, collapse white-space runs to one space, lower-case."""
    col = F.trim(_col(c), F.lit(" "))
    col = F.regexp_replace(col, f"{WHITESPACE}*-{WHITESPACE}*", "-")
    col = F.regexp_replace(col, f"{WHITESPACE}+", " ")
    return F.lower(col)


def listing_district_key(c: str | Column) -> Column:
    """Join key of a listing's (already aliased) district: the register key,
    then U+0020 trimmed again, so a leading tab turned space is removed."""
    return F.trim(register_district_key(c), F.lit(" "))
