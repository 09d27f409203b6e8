"""Typed listings completed by what their titles state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.functions.titles import room_layout, stated_area
from parcela.operators.dedupe import first_per_key, survivor_order
from parcela.operators.report import typed_listings
from parcela.rules import DEFAULT_RULES, Rules


def titled_listings(listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One typed row per listing id with layout, title_area and best_area.

    ``best_area`` is the listing's own area where that is plausible, else the
    title's where that is, else NULL."""
    unique = first_per_key(listings, "id", [*survivor_order(rules), F.col("data_title").asc_nulls_last()])
    typed = typed_listings(unique, rules, carry=("data_title",)).select(
        "*", room_layout(F.col("data_title")).alias("layout"), stated_area(F.col("data_title")).alias("title_area")
    )
    plausible = lambda area: F.when(F.col(area).between(rules.area_low, rules.area_high), F.col(area))
    return typed.drop("data_title").withColumn("best_area", F.coalesce(plausible("area"), plausible("title_area")))
