"""One row per key.

The survivor of a listing id is its first-loaded row: earliest ``ingested_at``,
ties broken by the text columns of ``Rules.tie_break_columns`` compared by code
point with NULL after any text.  The choice is deterministic and does not
depend on input order or partitioning.

``row_number() == 1`` over a key window lets Catalyst insert a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most one
row per key: a key holding a large share of all rows is cut down map-side and
never lands whole in one reduce task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcela.rules import DEFAULT_RULES, Rules

_RN = "__survivor_rank"


def order_columns(rules: Rules = DEFAULT_RULES, whole_rows: bool = False) -> list[str]:
    """Text tie-break columns in order; ``whole_rows`` adds the open columns."""
    extra = list(rules.open_tie_break_columns) if whole_rows else []
    return [*rules.tie_break_columns, *extra]


def survivor_order(rules: Rules = DEFAULT_RULES, latest: bool = False, time_col: str = "ingested_at",
                   whole_rows: bool = False) -> list[Column]:
    """Sort keys that put an id's survivor first.

    ``latest`` picks the newest load instead of the first one; the text
    tie-break stays ascending either way.  ``whole_rows`` also orders by the
    columns the rules leave open, for jobs that return entire rows."""
    first = F.col(time_col).desc_nulls_last() if latest else F.col(time_col).asc_nulls_last()
    return [first] + [F.col(c).asc_nulls_last() for c in order_columns(rules, whole_rows)]


def first_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``; NULL keys form one group."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def dedupe_listings(df: DataFrame, rules: Rules = DEFAULT_RULES, key: str = "id",
                    whole_rows: bool = False) -> DataFrame:
    """One survivor row per listing id, columns unchanged.  Pass ``whole_rows``
    when the caller returns entire rows; a caller that keeps only decided
    columns leaves it off, so the open columns are pruned from the scan."""
    return first_per_key(df, key, survivor_order(rules, whole_rows=whole_rows))


def survivor_struct(columns: list[str], rules: Rules = DEFAULT_RULES, latest: bool = False,
                    whole_rows: bool = True) -> Column:
    """``columns`` as one struct whose minimum is the survivor; each value is in it once.

    For aggregates that must keep the row they pick; ``struct_columns`` reads
    it back.  ``columns`` include those that decide the order."""
    fields = []
    for c in dict.fromkeys(["ingested_at", *order_columns(rules, whole_rows), *columns]):
        value = -F.unix_micros(c) if latest and c == "ingested_at" else F.col(c)
        fields += [F.col(c).isNull().alias(f"no_{c}"), value.alias(c)]
    return F.struct(*fields)


def struct_columns(struct: str, columns: list[str], latest: bool = False) -> list[Column]:
    """The columns of a row kept by ``survivor_struct``."""
    read = lambda c: F.timestamp_micros(-F.col(f"{struct}.{c}")) if latest and c == "ingested_at" else F.col(f"{struct}.{c}")
    return [read(c).alias(c) for c in columns]
