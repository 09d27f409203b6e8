"""Square tiles of zoomable web maps (Web Mercator, numbered from the north-west corner)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _tile(lat: Column, lon: Column, zoom: int) -> tuple[Column, Column]:
    phi = F.radians(lat)
    across = (lon + 180) / 360
    down = (1 - F.ln(F.tan(phi) + 1 / F.cos(phi)) / math.pi) / 2
    return tuple(F.floor(share * (1 << zoom)).cast("int") for share in (across, down))


def on_tiles(points: DataFrame, lat: str, lon: str, zooms: range) -> DataFrame:
    """Each row once per zoom, with zoom, x and y of its tile instead of ``lat`` and ``lon``.

    The tile is computed at the deepest zoom; halving its numbers gives those above."""
    deepest = max(zooms)
    x, y = _tile(F.col(lat), F.col(lon), deepest)
    rows = points.withColumns({"__x": x, "__y": y}).drop(lat, lon)
    rows = rows.withColumn("zoom", F.explode(F.array(*(F.lit(z) for z in zooms))))
    above = lambda c: F.floor(F.col(c) / F.pow(F.lit(2), F.lit(deepest) - F.col("zoom"))).cast("int")
    return rows.withColumns({"x": above("__x"), "y": above("__y")}).drop("__x", "__y")
