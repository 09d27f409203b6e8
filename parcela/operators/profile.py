"""Data-quality profiles: bucket counts, missing-value report, column inventory.

Each profile is one aggregate over its input (partial aggregation map-side,
then a tiny final stage), never a per-column scan.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.functions import in_box, is_missing, number, percent_2dp, read_float
from parcela.rules import DEFAULT_RULES, Rules

MISSING_REPORT_COLUMNS = (
    "data_priceTotal",
    "data_livingArea",
    "data_district",
    "data_gpsCoord_lat",
    "data_gpsCoord_lon",
)


@dataclass(frozen=True)
class Buckets:
    """Conditions that sort rows into named buckets; the first that holds wins."""

    conditions: dict[str, Column]
    otherwise: str

    def label(self) -> Column:
        out = F.lit(self.otherwise)
        for name, condition in reversed(self.conditions.items()):
            out = F.when(condition, F.lit(name)).otherwise(out)
        return out

    def counts(self, df: DataFrame) -> DataFrame:
        """Row count per bucket.  Empty buckets give no row.  Largest count first, ties by label."""
        return (
            df.groupBy(self.label().alias("category"))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("category").asc())
        )


def quality_buckets(rules: Rules = DEFAULT_RULES) -> dict[str, Buckets]:
    """The buckets of each quality check.  A coordinate is 'missing' only when
    it is NULL; blank text is out of range."""
    area = number("data_livingArea")
    lat, lon = F.col("data_gpsCoord_lat"), F.col("data_gpsCoord_lon")
    return {
        "area": Buckets({
            "missing": is_missing("data_livingArea", rules),
            "suspiciously_small": area <= rules.area_low,
            "suspiciously_large": area > rules.area_high,
        }, "ok"),
        "price": Buckets({
            "missing": is_missing("data_priceTotal", rules),
            "invalid_zero_or_neg": number("data_priceTotal") <= 0,
        }, "ok"),
        "district": Buckets({"missing": is_missing("data_district", rules)}, "ok"),
        "gps": Buckets({
            "missing": lat.isNull() | lon.isNull(),
            "valid_cz_range": in_box(read_float(lat), read_float(lon), rules),
        }, "out_of_range"),
    }


def area_profile(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quality_buckets(rules)["area"].counts(df)


def price_profile(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quality_buckets(rules)["price"].counts(df)


def district_profile(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quality_buckets(rules)["district"].counts(df)


def gps_profile(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return quality_buckets(rules)["gps"].counts(df)


def missing_report(df: DataFrame, columns: tuple[str, ...] = MISSING_REPORT_COLUMNS,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Missing count, row total and two-decimal share per column, worst first.

    Exactly one row per column, even on empty input (then total is 0 and the
    count and share are NULL)."""
    wide = df.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.sum(F.when(is_missing(c, rules), 1).otherwise(0)).alias(f"m{i}") for i, c in enumerate(columns)],
    )
    rows = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").cast("bigint").alias("nulls"))
            for i, c in enumerate(columns)
        ])
    )
    return (
        wide.select("total", rows.alias("r"))
        .select(
            "r.column_name",
            "r.nulls",
            "total",
            percent_2dp(F.col("r.nulls"), F.col("total")).alias("null_pct"),
        )
        .orderBy(F.col("null_pct").desc_nulls_last(), F.col("column_name").asc())
    )


def quality_audit(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Missing counts and the four bucket profiles in one long table, with the
    input row count and each count's share of it.

    All counts come from one aggregate over the input.  Empty buckets give no
    row; each column has its missing row even on empty input, with a NULL count."""
    checks = quality_buckets(rules)
    labelled = df.select(
        *[is_missing(c, rules).cast("int").alias(f"missing_{c}") for c in MISSING_REPORT_COLUMNS],
        *[buckets.label().alias(check) for check, buckets in checks.items()],
    )
    counts = [("missing", c, F.sum(F.coalesce(f"missing_{c}", F.lit(0)))) for c in MISSING_REPORT_COLUMNS]
    for check, buckets in checks.items():
        counts += [(check, name, F.count_if(F.col(check) == name)) for name in (*buckets.conditions, buckets.otherwise)]
    wide = labelled.agg(F.count(F.lit(1)).alias("total"), *[n.alias(f"n{i}") for i, (_, _, n) in enumerate(counts)])
    rows = F.array(*[
        F.struct(F.lit(check).alias("check"), F.lit(category).alias("category"), F.col(f"n{i}").alias("n"))
        for i, (check, category, _) in enumerate(counts)
    ])
    long = wide.select("total", F.explode(rows).alias("r")).where((F.col("r.check") == "missing") | (F.col("r.n") > 0))
    return long.select(
        "r.check", "r.category", "r.n", "total",
        F.when(F.col("total") > 0, F.col("r.n") / F.col("total")).alias("share"),
    )


def column_inventory(df: DataFrame) -> DataFrame:
    """Position (from 1), name, Spark SQL type and non-NULL count per column."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.explode(
        F.array(*[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"c{i}").alias("non_null_rows"),
            )
            for i, f in enumerate(fields)
        ])
    )
    return counts.select(rows.alias("r")).select("r.*")


def value_counts(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Rows per distinct value, NULL as one value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def duplicate_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Keys held by two or more rows, with their row counts; NULL keys form one group."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("count_duplicate"))
        .where(F.col("count_duplicate") > 1)
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The domain of a column, NULL included as one value."""
    return df.select(column).distinct()


def row_count(df: DataFrame) -> DataFrame:
    """The size of a stage as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"))


def key_audit(df: DataFrame, key: str = "id") -> DataFrame:
    """Rows against distinct non-NULL keys; equal counts mean one row per key."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct(key).alias("unique_ids"))


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows under ``order_by`` (a top-n, so a look at the data
    is repeatable); without an order, any ``n`` rows."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def sample_percent(df: DataFrame, percent: float, seed: int | None = None, key: str = "id") -> DataFrame:
    """Each key's rows kept with probability ``percent`` / 100.

    The choice follows from a hash of key and seed, so the same seed gives the
    same rows however the input is partitioned; without a seed it is random."""
    seed = random.getrandbits(62) if seed is None else seed
    draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed).cast("long")), 11) / F.lit(float(1 << 53))
    return df.where(draw < percent / 100)


def suspicious_district_values(df: DataFrame, column: str = "data_district", limit: int = 20,
                               prefix: bool = False, tokens: tuple[str, ...] = ("", ".", " ")) -> DataFrame:
    """Up to ``limit`` distinct district texts that are blank placeholders or
    a single digit as a whole; with ``prefix`` any text starting with a digit."""
    d = F.col(column)
    digit = d.rlike("\\A[0-9]") if prefix else d.rlike("\\A[0-9]\\z")
    return df.where(d.isin(*tokens) | digit).select(column).distinct().limit(limit)
