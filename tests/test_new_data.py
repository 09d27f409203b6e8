"""Later runs of a job see new data, and rounding and sampling hold at any size."""

import decimal

from pyspark.sql import functions as F

from parcela.functions import percent_2dp
from parcela.functions.time import is_iso_datetime
from parcela.operators.bands import sigma_clip_bands
from parcela.operators.profile import sample_percent
from parcela.plans import ingest, inputs, staged
from parcela.sources import catalog


def _rows(df):
    return sorted(map(str, df.collect()))


def test_late_rows_of_a_merged_run_are_folded(spark, odd, scratch):
    listings, runs = inputs.listings(spark, odd), inputs.scrape_runs(spark, odd)
    early = listings.where(F.pmod(F.xxhash64("data_url"), F.lit(3)) != 0)
    for fold, name in ((ingest.merge_runs_first_loaded, "merge"), (ingest.upsert_runs_latest, "upsert")):
        fold(spark, early, runs, f"{scratch}/{name}")
        late = fold(spark, listings, runs, f"{scratch}/{name}")
        assert _rows(late) == _rows(fold(spark, listings, runs, f"{scratch}/{name}-once"))


def test_staged_job_sees_added_files(spark, sf0001, scratch):
    listings = inputs.listings(spark, sf0001)
    folder = f"{scratch}/data"
    half = F.pmod(F.xxhash64("id"), F.lit(2)) == 0
    listings.where(half).write.parquet(f"{folder}/listings.parquet")
    database = catalog.new_database(spark)
    staged.run_staged_cleaning(spark, folder, database)
    before = spark.table(f"{database}.unique_listings").count()
    listings.where(~half).write.mode("append").parquet(f"{folder}/listings.parquet")
    staged.run_staged_cleaning(spark, folder, database)
    after = spark.table(f"{database}.unique_listings").count()
    assert before < after == staged.unique_listings(spark, folder).count()


def test_percentages_round_exactly(spark):
    big = decimal.Decimal(10) ** 35
    cases = [(25121, 3008503, 0.83), (1, 8, 12.5), (1, 800, 0.13), (-1, 800, -0.13), (3, 0, None), (big, 3 * big, 33.33), (big, 8, None)]
    rows = spark.createDataFrame([(decimal.Decimal(a), decimal.Decimal(b)) for a, b, _ in cases], "a decimal(38,0), b decimal(38,0)")
    got = [r[0] for r in rows.select(percent_2dp(F.col("a"), F.col("b"))).collect()]
    assert got[:-1] == [c for *_, c in cases[:-1]]
    assert abs(got[-1] / 1.25e36 - 1) < 1e-12


def test_sample_does_not_depend_on_partitions(spark):
    ids = spark.range(2000).select(F.col("id").cast("string").alias("id"))
    one, other = (sample_percent(ids.repartition(n), 5, seed=7) for n in (4, 16))
    assert _rows(one) == _rows(other) and 50 < one.count() < 160


def test_edge_cases(spark):
    texts = spark.createDataFrame([("2024-01-02T03:04:05Z",), ("2024-01-02T03:04:05Z\n",)], "t string")
    assert [r[0] for r in texts.select(is_iso_datetime("t")).collect()] == [True, False]
    equal = spark.range(10).select(F.lit("rent").alias("offer_type"), F.lit(0.1 + 0.2).alias("ratio"))
    assert sigma_clip_bands(equal).first().kept_rows == 10
