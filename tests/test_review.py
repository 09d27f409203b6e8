"""Gaps, ranks, samples and coverage against SQL, and ranks over many partitions."""

import random

import pytest

from parcela.operators.ranking import rank_in_groups
from parcela.plans import review, review_sql
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("name", ["missing_field_combinations", "listing_price_rank", "regional_review_sample", "district_coverage"])
def test_matches_sql(spark, name, folder, request):
    data = request.getfixturevalue(folder)
    assert_same(getattr(review, name)(spark, data), getattr(review_sql, f"{name.upper()}_SQL"), data)


def test_one_large_group_is_ranked_over_all_partitions(spark):
    rng = random.Random(2)
    rows = [("large" if k % 10 else None, rng.choice([rng.randint(0, 300), 7, None])) for k in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = rank_in_groups(spark.createDataFrame(rows, "g string, v int"), ["g"], "v", "rank", "total").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    order = lambda v: -1 if v is None else v
    for g in ("large", None):
        values = sorted(order(v) for h, v in rows if h == g)
        own = [r for r in ranked if r.g == g]
        assert len(own) == len(values) and all(r.total == len(values) and r.rank == values.index(order(r.v)) + 1 for r in own)
