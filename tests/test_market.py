"""Market reports against SQL, nearest listings also in dense, sparse and crowded places."""

import math
import random

import pytest

from pyspark.sql import functions as F

from parcela.functions.titles import room_layout, stated_area
from parcela.operators import neighbours
from parcela.operators.survival import survival_table
from parcela.plans import market, market_sql
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_comparables_match_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same(market.comparable_listings(spark, data), market_sql.COMPARABLE_LISTINGS_SQL, data)


def test_rental_yield_matches_sql(spark, sf0001):
    assert_same(market.rental_yield(spark, sf0001), market_sql.RENTAL_YIELD_SQL, sf0001)


def test_search_in_crowded_and_empty_places(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "FULL_CELL", 12)
    rng = random.Random(5)
    # Many listings at one point, a dense town, a thin country, and one far corner.
    points = [(50.1, 14.4)] * 60 + [(50.1 + rng.gauss(0, 0.002), 14.4 + rng.gauss(0, 0.003)) for _ in range(150)]
    points += [(rng.uniform(48.6, 51), rng.uniform(12.1, 18.8)) for _ in range(40)] + [(51.1, 18.9), (48.5, 12.0)]
    rows = [(f"{k:03d}", "a" if k % 7 else "b", rng.choice([40, 48, 50, 60, 100, 125]), lat, lon) for k, (lat, lon) in enumerate(points)]
    table = spark.createDataFrame(rows, "id string, kind string, area int, lat double, lon double")

    def metres(a, b):
        (p, l), (q, m) = (map(math.radians, r[3:]) for r in (a, b))
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
        return math.floor(2 * 6371008.8 * math.asin(min(1, math.sqrt(h))) + 0.5)

    expected = set()
    for a in rows:
        near = sorted((metres(a, b), b[0]) for b in rows if b[0] != a[0] and b[1] == a[1] and 5 * abs(a[2] - b[2]) <= a[2])
        expected.update((a[0], k, i, m) for k, (m, i) in enumerate(near[:5], 1))
    found = neighbours.nearest_similar(table, table, ["kind"], 5, 0.2).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_few_cells_are_searched_where_density_varies(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "FULL_CELL", 100)
    rng = random.Random(3)
    # A dense town in a thin country; every point is made up.
    points = [(50.1 + rng.gauss(0, 0.003), 14.4 + rng.gauss(0, 0.004)) for _ in range(3000)]
    points += [(rng.uniform(48.6, 51), rng.uniform(12.1, 18.8)) for _ in range(1000)]
    table = spark.createDataFrame([(f"{k:04d}", "a", *p) for k, p in enumerate(points)], "id string, kind string, lat double, lon double")
    looks, look = [], neighbours._look

    def counted(asked, offers, *args):
        looks.append((asked.count(), offers.groupBy("cell").count().agg(F.max("count")).first()[0]))
        return look(asked, offers, *args)

    monkeypatch.setattr(neighbours, "_look", counted)
    assert neighbours.nearest_similar(table, table, ["kind"], 5).count() == 5 * len(points)
    # Of some 40 cells, a seeker is held against 7 at most on average.
    assert sum(asked for asked, _ in looks) < 7 * len(points) and all(fullest <= 100 for _, fullest in looks)


def test_few_cells_are_searched_for_similar_areas(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "FULL_CELL", 50)
    rng = random.Random(6)
    rows = [(f"{k:04d}", "a", rng.randrange(30, 120), rng.uniform(48.6, 51), rng.uniform(12.1, 18.8)) for k in range(5000)]
    table = spark.createDataFrame(rows, "id string, kind string, area int, lat double, lon double")
    looks, look = [], neighbours._look
    monkeypatch.setattr(neighbours, "_look", lambda asked, *args: looks.append(asked.count()) or look(asked, *args))
    assert neighbours.nearest_similar(table, table, ["kind"], 5, 0.2).count() == 5 * len(rows)
    # Of some 100 cells, a seeker is held against 12 at most on average.
    assert sum(looks) < 12 * len(rows)


def test_crowds_of_seekers_are_split_without_changing_their_neighbours(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(f"{k:03d}", rng.choice("abc"), 50 + rng.randrange(9) / 1000, 14 + rng.randrange(9) / 1000, k) for k in range(300)]
    table = spark.createDataFrame(rows, "id string, kind string, lat double, lon double, price int")
    # Kind b has fewer offers than are asked for, kind c none.
    offers = table.where("kind = 'a' AND price % 2 = 0 OR kind = 'b' AND price < 12")
    found = lambda: {tuple(r) for r in neighbours.nearest_similar(table, offers, ["kind"], 7, carry=("price",)).collect()}
    whole = found()
    monkeypatch.setattr(neighbours, "CROWD", 20)
    kinds = {r[0]: r[1] for r in rows}
    few = sum(k == "b" for k in (r[1] for r in rows[:12]))
    assert found() == whole and all(int(r[2]) == r[4] and r[0] != r[2] for r in whole)
    assert sum(kinds[r[0]] == "a" for r in whole) == 7 * sum(r[1] == "a" for r in rows)
    assert sum(kinds[r[0]] == "b" for r in whole) == few * sum(r[1] == "b" for r in rows) - few and 0 < few < 7


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("name", ["title_details", "layout_price_report", "price_map_tiles", "time_on_market"])
def test_reports_match_sql(spark, name, folder, request):
    data = request.getfixturevalue(folder)
    assert_same(getattr(market, name)(spark, data), getattr(market_sql, f"{name.upper()}_SQL"), data)


def test_what_titles_state(spark):
    # Invented titles.
    titles = {
        "Prodej bytu 3+1 120 m², Praha": ("3+1", 120),
        "Byt 2 + KK, 1\u00a0250,5\u00a0m2": ("2+kk", 1251),
        "Byt 12+1 a 4+kk5, 0.5 m²": (None, 1),
        "3+kk 1.234,5 m² 70m²": ("3+kk", 70),
        "Dům 1234 567 m² ": (None, 567),
        "bez udání": (None, None),
        "": (None, None),
        None: (None, None),
    }
    rows = spark.createDataFrame([(t,) for t in titles], "t string")
    found = rows.select("t", room_layout(F.col("t")).alias("l"), stated_area(F.col("t")).alias("a")).collect()
    assert {r.t: (r.l, None if r.a is None else int(r.a)) for r in found} == titles


def test_map_tiles_add_up_to_those_above(spark, sf0001):
    tiles = market.price_map_tiles(spark, sf0001).collect()
    below = {}
    for t in tiles:
        key = (t.zoom - 1, t.x // 2, t.y // 2, t.offer_type, t.property_type)
        below[key] = below.get(key, 0) + t.listings
    assert tiles and all(below[tuple(t[:5])] == t.listings for t in tiles if t.zoom < 14)


def test_survival_counts_open_spells_up_to_their_length(spark):
    spells = [("a", 2, True), ("a", 3, False), ("a", 5, True), ("a", 5, True), (None, 1, False), ("b", 0, True), ("b", 4, False)]
    table = survival_table(spark.createDataFrame(spells, "g string, days int, gone boolean"), ["g"], "days", "gone", "left")
    assert {tuple(r) for r in table.collect()} == {("a", 2, 4, 1, 0.75), ("a", 5, 2, 2, 0.0), ("b", 0, 2, 1, 0.5)}
