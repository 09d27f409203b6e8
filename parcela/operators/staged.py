"""The staged cleaning: raw rows -> residential -> unique -> geoarea -> reduced
-> logical -> priced -> offer summary.  Each stage is a lazy DataFrame function
of the previous one, so a caller can stop, persist or publish at any stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.operators import clean
from parcela.operators.dedupe import dedupe_listings
from parcela.rules import DEFAULT_RULES, Rules

STAGES = ("residential", "unique", "geoarea", "reduced", "logical", "priced", "summary")


def residential(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return clean.keep_property_types(raw, rules=rules)


def unique(residential_rows: DataFrame, rules: Rules = DEFAULT_RULES, whole_rows: bool = True) -> DataFrame:
    """One first-loaded row per id.  ``whole_rows`` also orders ties by the
    open columns; callers that keep only decided columns turn it off so the
    large text columns are pruned from the scan."""
    return dedupe_listings(residential_rows, rules, whole_rows=whole_rows)


def geoarea(unique_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return unique_rows.where(clean.geoarea_pred(rules))


def reduced(geoarea_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return clean.select_core(geoarea_rows)


def logical(reduced_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reduced_rows.where(clean.logical_pred(rules))


def priced(logical_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return clean.keep_price_bands(clean.with_price_per_m2(logical_rows), rules)


def summary(priced_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean price per m2 and row count per offer type."""
    return priced_rows.groupBy(F.col("data_offerType").alias("offer_type")).agg(
        F.avg("price_per_m2").cast("double").alias("avg_price_per_m2"),
        F.count(F.lit(1)).alias("count_rows"),
    )


STAGE_FUNCTIONS = {
    "residential": residential,
    "unique": unique,
    "geoarea": geoarea,
    "reduced": reduced,
    "logical": logical,
    "priced": priced,
    "summary": summary,
}


# Stages whose output still holds the columns the survivor rule leaves open.
WHOLE_ROW_STAGES = ("residential", "unique", "geoarea")


def run_stages(raw: DataFrame, rules: Rules = DEFAULT_RULES, until: str = "summary",
               whole_rows: bool | None = None) -> dict[str, DataFrame]:
    """All stages up to ``until`` as lazy DataFrames, keyed by stage name.

    By default open-column ties are ordered only when ``until`` returns whole
    rows; a report over decided columns passes ``whole_rows=False``."""
    if whole_rows is None:
        whole_rows = until in WHOLE_ROW_STAGES
    out: dict[str, DataFrame] = {"raw": raw}
    prev = raw
    for name in STAGES:
        prev = unique(prev, rules, whole_rows) if name == "unique" else STAGE_FUNCTIONS[name](prev, rules)
        out[name] = prev
        if name == until:
            break
    return out
