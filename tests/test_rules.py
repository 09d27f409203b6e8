"""Edge cases of the reading and cleaning rules, on rows built in the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcela.functions import created_year, listing_district_key, apply_aliases, number, read_float
from parcela.operators import clean, profile, regions
from parcela.operators.dedupe import dedupe_listings, struct_columns, survivor_struct
from parcela.plans import inputs
from parcela.sources import LISTINGS_SCHEMA


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_area_reading_buckets_and_filter(spark):
    cases = {
        None: (None, "missing", False), "": (None, "missing", False), ".": (None, "missing", False),
        "n/a": (None, "ok", False), "1,5": (None, "ok", False), " ": (None, "ok", False),
        "15.49": (15, "suspiciously_small", False), "15.5": (16, "suspiciously_small", True),
        "16": (16, "suspiciously_small", True), "16.4": (16, "suspiciously_small", True),
        "500.4": (500, "ok", True), "500.5": (501, "suspiciously_large", False),
        "74 m2": (None, "ok", False), "١٢": (None, "ok", False), " 42 ": (42, "ok", True),
    }
    df = one_col(spark, list(cases), "data_livingArea")
    got = {r.data_livingArea: (None if r.n is None else int(r.n), r.keep)
           for r in df.select("data_livingArea", number("data_livingArea").alias("n"),
                              clean.area_pred().alias("keep")).collect()}
    for text, (n, _, keep) in cases.items():
        assert got[text] == (n, keep), text
    buckets = {r.category: r.n for r in profile.area_profile(df).collect()}
    expect = {}
    for _, b, _ in cases.values():
        expect[b] = expect.get(b, 0) + 1
    assert buckets == expect


def test_price_reading_and_positive_rule(spark):
    cases = {None: "missing", "": "missing", ".": "missing", "on request": "ok", "1 000": "ok",
             "0": "invalid_zero_or_neg", "0.4": "invalid_zero_or_neg", "-100": "invalid_zero_or_neg",
             "0.5": "ok", "1e3": "ok"}
    df = one_col(spark, list(cases), "data_priceTotal")
    buckets = dict((r.category, r.n) for r in profile.price_profile(df).collect())
    assert buckets == {"missing": 3, "ok": 4, "invalid_zero_or_neg": 3}
    kept_l1 = {r.data_priceTotal for r in clean.keep_priced(df).collect()}
    kept_l2 = {r.data_priceTotal for r in clean.keep_priced(df, positive=False).collect()}
    assert kept_l1 == {"0.5", "1e3"}
    assert kept_l2 == {"0", "0.4", "-100", "0.5", "1e3"}


def test_coordinates_profile_locatable_and_box(spark):
    rows = [(None, "14.4"), ("", "14.4"), ("abc", "14.4"), ("51.2", "14.4"), ("48.5", "12.0"), ("51.1", "18.9")]
    df = spark.createDataFrame([(a, b, None) for a, b in rows],
                               "data_gpsCoord_lat string, data_gpsCoord_lon string, data_district string")
    cats = [r.c for r in df.select(F.when(F.col("data_gpsCoord_lat").isNull(), "missing").otherwise("x").alias("c")).collect()]
    assert cats.count("missing") == 1
    prof = {r.category: r.n for r in profile.gps_profile(df).collect()}
    assert prof == {"missing": 1, "out_of_range": 3, "valid_cz_range": 2}
    locatable = {r.data_gpsCoord_lat for r in clean.keep_locatable(df).collect()}
    assert locatable == {"abc", "51.2", "48.5", "51.1"}
    boxed = {r.data_gpsCoord_lat for r in clean.keep_in_box(df).collect()}
    assert boxed == {"48.5", "51.1"}
    assert df.select(read_float(F.lit("49,5"))).first()[0] is None


def test_district_keys_and_numeric_filter(spark):
    cases = {
        "HLAVNÍ MĚSTO PRAHA": "praha", "ostrava": "ostrava-město", " Ostrava ": "ostrava",
        "Brno  -  venkov": "brno-venkov", "\tPraha": "praha", "12345": "12345", "3 Hills": "3 hills",
        None: None, "Duovice -\u00a0město": "duovice-\u00a0město",
    }
    df = one_col(spark, list(cases), "data_district")
    got = {r.data_district: r.k for r in df.select(
        "data_district", listing_district_key(apply_aliases("data_district")).alias("k")).collect()}
    assert got == cases
    kept = {r.data_district for r in clean.drop_numeric_districts(df).collect()}
    assert "12345" not in kept and None in kept and "3 Hills" in kept
    sus = {r.data_district for r in profile.suspicious_district_values(
        one_col(spark, ["", ".", " ", "3 Hills", "7", "1. máje"], "data_district")).collect()}
    assert sus == {"", ".", " ", "7"}
    sus_prefix = {r.data_district for r in profile.suspicious_district_values(
        one_col(spark, ["3 Hills", "Praha 5", "1. máje"], "data_district"), prefix=True).collect()}
    assert sus_prefix == {"3 Hills", "1. máje"}


@pytest.mark.parametrize("offer,price,keep", [
    ("rent", "5000", True), ("rent", "150000", True), ("rent", "4999", False), ("rent", "150001", False),
    ("sale", "500000", True), ("sale", "30000000", True), ("sale", "499999", False), ("sale", "30000001", False),
    ("auction", "500000", False), (None, "500000", False),
])
def test_price_bands_at_area_100(spark, offer, price, keep):
    df = spark.createDataFrame([(offer, price, "100")], "data_offerType string, data_priceTotal string, data_livingArea string")
    assert (clean.keep_price_bands(clean.with_price_per_m2(df)).count() == 1) == keep


def _listing(**kw):
    vals = {f.name: None for f in LISTINGS_SCHEMA.fields}
    vals.update(run_id="r1", data_url="u", ingested_at=dt.datetime(2025, 6, 1))
    vals.update(kw)
    return tuple(vals[f.name] for f in LISTINGS_SCHEMA.fields)


def test_two_null_ids_leave_one_row(spark):
    df = spark.createDataFrame([_listing(id=None, data_title="a"), _listing(id=None, data_title="b")], LISTINGS_SCHEMA)
    out = dedupe_listings(df)
    assert out.count() == 1
    audit = profile.key_audit(out).first()
    assert (audit.total_rows, audit.unique_ids) == (1, 0)
    assert profile.row_count(df).first().total_rows == 2


def test_survivor_is_first_loaded_then_text_order(spark):
    t = dt.datetime(2025, 6, 1)
    rows = [
        _listing(id="x", ingested_at=t + dt.timedelta(hours=1), data_priceTotal="1"),
        _listing(id="x", ingested_at=t, data_priceTotal="9"),
        _listing(id="x", ingested_at=t, data_priceTotal="5"),
        _listing(id="x", ingested_at=t, data_priceTotal=None),
    ]
    df = spark.createDataFrame(rows, LISTINGS_SCHEMA)
    assert dedupe_listings(df).first().data_priceTotal == "5"
    assert dedupe_listings(df.repartition(3)).first().data_priceTotal == "5"


def test_creation_year(spark):
    df = one_col(spark, ["2023-12-31T23:30:00-02:00", "2024-01-01T00:00:00.5Z", None], "c")
    assert [r.y for r in df.select(created_year("c").alias("y")).collect()] == [2023, 2024, None]
    bad = one_col(spark, ["junk"], "c")
    assert bad.select(created_year("c", strict=False).alias("y")).first().y is None
    with pytest.raises(Exception, match="unreadable creation time"):
        bad.select(created_year("c")).collect()


def test_lookup_fan_out_and_case_variant_regions(spark):
    from parcela.operators.report import regional_stats, with_region, typed_listings
    terr = spark.createDataFrame([("A-B", "x"), ("A - B", "x"), ("C", "r"), ("C", "R")], "okres_text string, kraj_text string")
    lookup = regions.region_lookup(terr)
    assert lookup.count() == 4
    rows = [
        _listing(id="1", createdAt="2024-01-01T00:00:00Z", data_offerType="sale", data_type="house",
                 data_priceTotal="1000000", data_livingArea="100", data_district="a-b",
                 data_gpsCoord_lat="50.0", data_gpsCoord_lon="14.4"),
        _listing(id="2", createdAt="2024-01-01T00:00:00Z", data_offerType="sale", data_type="house",
                 data_priceTotal="2000000", data_livingArea="100", data_district="C",
                 data_gpsCoord_lat="50.0", data_gpsCoord_lon="14.4"),
    ]
    typed = typed_listings(spark.createDataFrame(rows, LISTINGS_SCHEMA))
    joined = with_region(typed, lookup)
    assert joined.where(F.col("listing_id") == "1").count() == 2
    out = regional_stats(joined).collect()
    labels = [(r.region, r.avg_price_per_m2) for r in out]
    assert labels == [("R", 20000.0), ("R", 20000.0), ("X", 10000.0)]


def test_missing_report_and_profiles_on_empty_input(spark):
    empty = spark.createDataFrame([], LISTINGS_SCHEMA)
    rows = profile.missing_report(empty).collect()
    assert len(rows) == 5 and all(r.total == 0 and r.nulls is None and r.null_pct is None for r in rows)
    assert profile.area_profile(empty).count() == 0
    assert profile.preview(empty, 5).count() == 0


def test_stage_table_and_preview(spark):
    from parcela.sources.staging import drop_stage, stage_table
    df = spark.range(10).withColumnRenamed("id", "n")
    staged = stage_table(df, "numbers")
    assert spark.sql("SELECT count(*) AS c FROM numbers").first().c == 10
    assert [r.n for r in profile.preview(staged, 3, ["n"]).collect()] == [0, 1, 2]
    assert profile.distinct_values(staged, "n").count() == 10
    assert 0 <= profile.sample_percent(staged, 50, seed=1).count() <= 10
    drop_stage(staged, "numbers")


@pytest.mark.parametrize("latest", [False, True])
def test_a_kept_survivor_holds_each_value_once(spark, odd, latest):
    listings = inputs.listings(spark, odd)
    kept = [c for c in listings.columns if c != "id"]
    rows = listings.select("id", survivor_struct(kept, latest=latest).alias("s"))
    values = [name for name in rows.schema["s"].dataType.names if not name.startswith("no_")]
    assert sorted(values) == sorted(kept)
    back = rows.select("id", *struct_columns("s", kept, latest))
    assert back.exceptAll(listings).isEmpty() and listings.exceptAll(back).isEmpty()
