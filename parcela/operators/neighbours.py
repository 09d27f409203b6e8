"""Exact nearest listings without comparing all pairs.

Offers are put in order along a curve through the country that keeps close
places close, and are cut into cells of equal number, so cells are small in
towns and wide in the country.  A seeker first looks in the cell at its own
place on the curve.  What it finds there bounds how far its neighbours can be,
and it looks again only in those other cells that reach into that distance.
Pairs are compared inside the tasks; only the nearest offers leave them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcela.rules import DEFAULT_RULES, Rules

#: Most offers in one cell.
FULL_CELL = 1000
#: Most seekers that one group compares with a cell; more are split up.
CROWD = 100_000
#: The curve runs through 2^17 x 2^17 squares, about 7 m wide; above its bits come those of the size and the kind.
CURVE_BITS, SIZE_BITS = 17, 11
KIND_SHIFT = 2 * CURVE_BITS + SIZE_BITS
#: Farther than any two places, in metres.
ANYWHERE = 1 << 40


@dataclass
class Cells:
    """Number, kind and extent of each cell; one for about ``FULL_CELL`` offers."""

    cell: np.ndarray
    kind: np.ndarray
    low: dict[str, np.ndarray]
    high: dict[str, np.ndarray]


def _size_class(area: Column, tolerance: float) -> Column:
    """Areas in one class are within the tolerance of each other."""
    return F.least(F.floor(F.log(area.cast("double")) / math.log(1 + tolerance)), F.lit((1 << SIZE_BITS) - 1))


def _curve(rules: Rules):
    """Place of a point on a Hilbert curve through the country box."""
    side = max(rules.lat_high - rules.lat_low, rules.lon_high - rules.lon_low) / (1 << CURVE_BITS)

    @F.pandas_udf("long")
    def place(lat: pd.Series, lon: pd.Series) -> pd.Series:
        y, x = (np.clip((v.to_numpy() - low) / side, 0, (1 << CURVE_BITS) - 1).astype(np.int64)
                for v, low in ((lat, rules.lat_low), (lon, rules.lon_low)))
        out = np.zeros(len(x), np.int64)
        for bit in reversed(range(CURVE_BITS)):
            right, up = (x >> bit) & 1, (y >> bit) & 1
            out = out << 2 | (3 * right) ^ up
            turned = (up == 0) & (right == 1)
            x, y = np.where(turned, ~x, x), np.where(turned, ~y, y)
            x, y = np.where(up == 0, y, x), np.where(up == 0, x, y)
        return pd.Series(out)

    return place("lat", "lon")


def nearest_similar(seekers: DataFrame, offers: DataFrame, kind: list[str], count: int,
                    tolerance: float | None = None, carry: tuple[str, ...] = (), rules: Rules = DEFAULT_RULES) -> DataFrame:
    """seeker, rank, id, distance_m and the columns ``carry``: the lists of ``nearest_lists``, one row per offer."""
    near = nearest_lists(seekers, offers, kind, count, tolerance, carry, rules)
    return near.select("seeker", F.posexplode("near").alias("rank", "offer")).select(
        "seeker", (F.col("rank") + 1).alias("rank"), "offer.id", "offer.distance_m", *(f"offer.{c}" for c in carry))


def nearest_lists(seekers: DataFrame, offers: DataFrame, kind: list[str], count: int,
                  tolerance: float | None = None, carry: tuple[str, ...] = (), rules: Rules = DEFAULT_RULES) -> DataFrame:
    """seeker and near: distance_m, id and the columns ``carry`` of the ``count`` offers nearest to each seeker, itself left out.

    Both tables have id, lat, lon and the columns ``kind``, which must be equal;
    with ``tolerance``, an offer's ``area`` may differ from the seeker's by that
    share of the seeker's; areas are whole numbers.  Distances are whole metres, ties go to the smaller
    id.  Coordinates lie in the country box.  Seekers that find nothing have an empty list or no row."""
    measures = ["lat", "lon", *(["area"] if tolerance else [])]
    kinds = offers.select(*kind).distinct().collect()
    numbers = offers.sparkSession.createDataFrame(
        [(*k, n) for n, k in enumerate(kinds)], T.StructType([*(offers.schema[c] for c in kind), T.StructField("kind_no", T.LongType())]))

    def placed(rows: DataFrame) -> DataFrame:
        size = _size_class(F.col("area"), tolerance) if tolerance else F.lit(0)
        rows = rows.where(F.col("area") > 0) if tolerance else rows
        rows = rows.dropna(subset=measures).join(F.broadcast(numbers), kind)
        place = F.shiftleft("kind_no", KIND_SHIFT) + F.shiftleft(size.cast("long"), 2 * CURVE_BITS) + _curve(rules)
        return rows.withColumn("place", place)

    # Of offers at one point only the smallest ids can be among the nearest: as many as are asked for, and the seeker.
    spot = Window.partitionBy(*kind, *measures).orderBy("id")
    offers = offers.withColumn("nth", F.row_number().over(spot)).where(F.col("nth") <= count + 1)
    offers = placed(offers).select("id", "kind_no", "place", *measures, *carry)
    # Rows of a partition are numbered in their order; a cell holds one kind.
    cell = F.expr(f"monotonically_increasing_id() div {FULL_CELL}") * max(len(kinds), 1) + F.col("kind_no")
    offers = offers.repartitionByRange("place").sortWithinPartitions("place").withColumn("cell", cell).checkpoint()

    extent = [f(c).alias(f"{name}_{c}") for c in measures for name, f in (("low", F.min), ("high", F.max))]
    table = offers.groupBy("kind_no", "cell").agg(F.count("*").alias("n"), F.min("place").alias("start"), *extent).toPandas()
    table = table.sort_values("start", kind="stable")
    cells = Cells(table["cell"].to_numpy(), table["kind_no"].to_numpy(),
                  *({c: table[f"{name}_{c}"].to_numpy() for c in measures} for name in ("low", "high")))

    # A cell with too few offers sets no bound, so none starts there if its kind has fuller ones.
    homes = table[(table["n"] > count) | (table.groupby("kind_no")["n"].transform("max") <= count)]
    starts, numbered = homes["start"].to_numpy(), homes["cell"].to_numpy()

    @F.pandas_udf("long")
    def home(place: pd.Series) -> pd.Series:
        p = place.to_numpy()
        first = np.searchsorted(starts, p >> KIND_SHIFT << KIND_SHIFT)
        return pd.Series(numbered[np.maximum(np.searchsorted(starts, p, "right") - 1, first)])

    asked = placed(seekers).select("id", "kind_no", *measures, F.lit(ANYWHERE).alias("far"), home("place").alias("cell"))
    found = _look(asked, offers, measures, count, tolerance, carry, rules, cells).checkpoint()
    again = found.where(F.size("more") > 0)
    asked = again.select("id", "kind_no", *measures, "far", F.explode("more").alias("cell"))
    others = _look(asked, offers, measures, count, tolerance, carry, rules, None).where(F.size("near") > 0)
    merged = again.select("id", "near").unionByName(others.select("id", "near")).groupBy("id").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, count).alias("near"))
    return found.where(F.size("more") == 0).select("id", "near").unionByName(merged).withColumnRenamed("id", "seeker")


def _look(asked: DataFrame, offers: DataFrame, measures: list[str], count: int, tolerance: float | None,
          carry: tuple[str, ...], rules: Rules, cells: Cells | None) -> DataFrame:
    """``asked`` with the nearest offers of the cell that each row names; with ``cells``, also which others may hold nearer ones."""
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(1 << 20)))
    crowds = asked.groupBy("cell").count().where(F.col("count") > CROWD)
    crowds = crowds.select("cell", F.ceil(F.col("count") / CROWD).alias("parts")).collect()
    if crowds:
        parts = F.broadcast(asked.sparkSession.createDataFrame(crowds, "cell long, parts long"))
        asked, offers = (rows.join(parts, "cell", "left").withColumn("parts", F.coalesce("parts", F.lit(1))) for rows in (asked, offers))
        asked = asked.withColumn("part", F.col("part") % F.col("parts")).drop("parts")
        offers = offers.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    else:
        asked, offers = asked.withColumn("part", F.lit(0)), offers.withColumn("part", F.lit(0))
    # Both tables can stem from one; new names keep their columns apart.
    offers = offers.withColumn("part", F.col("part").cast("long")).select(
        *(F.col(c).alias(c) for c in ("cell", "part", "id", *measures, *carry)))
    asked = asked.withColumn("part", F.col("part").cast("long"))

    offer = T.StructType([T.StructField("distance_m", T.LongType()), *(T.StructField(c, offers.schema[c].dataType) for c in ("id", *carry))])
    kept = ["id", "kind_no", *measures]
    schema = T.StructType([*(T.StructField(c, asked.schema[c].dataType) for c in kept), T.StructField("far", T.LongType()),
                           T.StructField("near", T.ArrayType(offer)), T.StructField("more", T.ArrayType(T.LongType()))])

    def compare(own: pa.Table, others: pa.Table) -> pa.Table:
        own, others = own.combine_chunks(), others.combine_chunks()
        picked, metres, sizes, far, more, more_sizes = _nearest(own, others, count, tolerance, rules.earth_radius_km, cells)
        columns = [pa.array(metres), *(_whole(others[c]).take(pa.array(picked)) for c in ("id", *carry))]
        near = pa.StructArray.from_arrays(columns, names=["distance_m", "id", *carry])
        lists = [pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), values)
                 for n, values in ((sizes, near), (more_sizes, pa.array(more)))]
        return pa.table([*(own[c] for c in kept), pa.array(far), *lists], names=[*kept, "far", "near", "more"])

    return asked.groupBy("cell", "part").cogroup(offers.groupBy("cell", "part")).applyInArrow(compare, schema)


def _whole(column: pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)


def _nearest(own: pa.Table, others: pa.Table, count: int, tolerance: float | None, radius_km: float, cells: Cells | None):
    """For each row of ``own``: positions and distances of the nearest of ``others``, how many they are, the distance
    within which all its nearest lie, and the further cells within that distance, with their number."""
    found = [], [], [], [], [], []
    ranks = pc.rank(_whole(others["id"]), tiebreaker="dense").to_numpy().astype(np.int64) if len(others) else np.zeros(0, np.int64)
    same = pc.fill_null(pc.index_in(own["id"], value_set=_whole(others["id"])), -1).to_numpy()
    same = np.append(ranks, -1)[same]
    a, b = ({c: t[c].to_numpy() for c in t.column_names if c in ("lat", "lon", "area", "far", "kind_no", "cell")} for t in (own, others))
    phi, lam, phi_b, lam_b = (np.radians(v) for v in (a["lat"], a["lon"], b["lat"], b["lon"]))
    unit = lambda p, l: np.stack([np.cos(p) * np.cos(l), np.cos(p) * np.sin(l), np.sin(p)], axis=1)
    points, points_b = unit(phi, lam), unit(phi_b, lam_b).T
    step = max(1, (1 << 20) // max(FULL_CELL, len(others)))
    for at in range(0, len(own), step):
        s = slice(at, at + step)
        cosine = points[s] @ points_b
        apart = same[s, None] == ranks
        if tolerance:
            apart |= 100 * np.abs(b["area"].astype(np.int64) - a["area"][s, None]) > round(100 * tolerance) * a["area"][s, None].astype(np.int64)
        cosine[apart] = -2
        # Cosines are good to 0.2 m; whole metres are compared among all that could round to the same.
        last = np.partition(cosine, -count, axis=1)[:, -count] if len(others) >= count else np.full(len(cosine), -2.0)
        angle = np.arccos(np.clip(last, -1, 1)) + 1.5 / (1000 * radius_km)
        row, col = np.nonzero(cosine >= np.where(last < -1.5, -1.5, np.cos(np.minimum(angle, np.pi)))[:, None])
        h = np.sin((phi_b[col] - phi[s][row]) / 2) ** 2 + np.cos(phi[s][row]) * np.cos(phi_b[col]) * np.sin((lam_b[col] - lam[s][row]) / 2) ** 2
        metres = np.floor(2 * radius_km * np.arcsin(np.minimum(1, np.sqrt(h))) * 1000 + 0.5).astype(np.int64)
        order = np.lexsort((ranks[col], metres, row))
        row, col, metres = row[order], col[order], metres[order]
        nth = np.arange(len(row)) - np.searchsorted(row, row)
        keep = (nth < count) & (metres <= a["far"][s][row])
        far = a["far"][s].copy()
        far[row[nth == count - 1]] = np.minimum(far[row[nth == count - 1]], metres[nth == count - 1])
        more, more_sizes = _within(cells, {c: v[s] for c, v in a.items()}, far, tolerance, radius_km)
        for to, values in zip(found, (col[keep], metres[keep], np.bincount(row[keep], minlength=len(far)), far, more, more_sizes)):
            to.append(values)
    return [np.concatenate([np.zeros(0, np.int64), *values]) for values in found]


def _within(cells: Cells | None, own: dict[str, np.ndarray], far: np.ndarray, tolerance: float | None, radius_km: float):
    """Cells other than its own that reach into each row's distance and hold its kind and size, and their number for each row."""
    if cells is None:
        return np.zeros(0, np.int64), np.zeros(len(far), np.int64)

    def gap(c: str, low: np.ndarray, high: np.ndarray, some) -> np.ndarray:
        return np.maximum(0, np.maximum(cells.low[c][some] - high, low - cells.high[c][some]))

    def near(lat, lon, reach, some) -> np.ndarray:
        """Whether a cell is within reach of a box, by the shortest way that its edges allow."""
        narrow = np.minimum(np.cos(np.radians(cells.low["lat"][some])), np.cos(np.radians(cells.high["lat"][some])))
        narrowest = np.minimum(np.cos(np.radians(lat[0])), np.cos(np.radians(lat[1])))
        h = (np.sin(np.radians(gap("lat", *lat, some)) / 2) ** 2
             + narrow * narrowest * np.sin(np.radians(gap("lon", *lon, some)) / 2) ** 2)
        return 2000 * radius_km * np.arcsin(np.minimum(1, np.sqrt(h))) < reach + 1

    # All rows together first, so that only close cells are held against each of them.
    some = np.flatnonzero(cells.kind == own["kind_no"][0])
    some = some[near(*((own[c].min(), own[c].max()) for c in ("lat", "lon")), far.max(), some)]
    if len(far) > 1 and len(far) * len(some) > 1 << 20:
        halves = slice(len(far) // 2), slice(len(far) // 2, None)
        parts = [_within(cells, {c: v[half] for c, v in own.items()}, far[half], tolerance, radius_km) for half in halves]
        return tuple(np.concatenate(values) for values in zip(*parts))
    lat, lon = own["lat"][:, None], own["lon"][:, None]
    hit = near((lat, lat), (lon, lon), far[:, None], some) & (cells.cell[some] != own["cell"][:, None])
    if tolerance:
        area = own["area"][:, None].astype(np.int64)
        share = round(100 * tolerance)
        hit &= (100 * cells.high["area"][some].astype(np.int64) >= (100 - share) * area) & (100 * cells.low["area"][some].astype(np.int64) <= (100 + share) * area)
    return cells.cell[some][np.nonzero(hit)[1]], hit.sum(axis=1)
