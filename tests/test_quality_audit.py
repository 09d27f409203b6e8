"""All quality checks in one pass over the listings."""

from parcela.operators import profile
from parcela.operators.fuzzy import closest_keys
from parcela.plans import audit, inputs


def test_audit_reads_the_listings_once(spark, sf0001):
    plan = audit.listing_quality_audit(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_audit_agrees_with_the_single_reports(spark, odd):
    rows = inputs.listings(spark, odd)
    got = {(r.check, r.category): (r.n, r.total) for r in profile.quality_audit(rows).collect()}
    total = rows.count()
    want = {("missing", r.column_name): (r.nulls, total) for r in profile.missing_report(rows).collect()}
    for check, buckets in profile.quality_buckets().items():
        want |= {(check, r.category): (r.n, total) for r in buckets.counts(rows).collect()}
    assert got == want


def test_audit_of_no_rows(spark, odd):
    got = profile.quality_audit(inputs.listings(spark, odd).limit(0)).collect()
    assert [(r.category, r.n, r.total, r.share) for r in got] == [(c, None, 0, None) for c in profile.MISSING_REPORT_COLUMNS]


def test_very_long_district_texts_are_not_expanded(spark):
    keys = lambda *k: spark.createDataFrame([(x,) for x in k], "key string")
    unknown = keys("brn", "pragha", "x" * 20000, "", None)
    got = sorted(map(tuple, closest_keys(unknown, keys("brno", "praha", "as")).collect()))
    assert got == [("", "as", 2), ("brn", "brno", 1), ("pragha", "praha", 1)]
