"""The distributed exact median against numpy, on skewed, tied and NULL-laden groups."""

import random
import statistics

from parcela.operators.stats import group_price_stats


def test_exact_median_matches_numpy(spark):
    rng = random.Random(4)
    rows = []
    # One hot group with most of the rows, many ties and a long tail.
    for _ in range(30000):
        rows.append(("hot", None, round(rng.lognormvariate(10, 1), 2) if rng.random() > 0.3 else 500.0))
    for g in range(40):
        for _ in range(rng.randint(1, 60)):
            rows.append((f"g{g}", "x" if g % 2 else None, float(rng.randint(-5, 50))))
    rows.append(("nulls", None, None))
    rows.append(("nulls", None, None))
    rows.append(("one", "y", 7.25))
    df = spark.createDataFrame(rows, "k string, k2 string, v double").repartition(7)
    got = {(r.k, r.k2): (r.n, r.avg_price_per_m2, r.median_price_per_m2)
           for r in group_price_stats(df, ["k", "k2"], "v", count="n").collect()}
    expect = {}
    for k, k2, v in rows:
        expect.setdefault((k, k2), []).append(v)
    assert set(got) == set(expect)
    for key, vals in expect.items():
        present = [v for v in vals if v is not None]
        n, mean, median = got[key]
        assert n == len(vals)
        if not present:
            assert mean is None and median is None
            continue
        assert abs(median - statistics.median(present)) <= 1e-9 * max(1.0, abs(median)), key
        assert abs(mean - statistics.fmean(present)) <= 1e-6 * max(1.0, abs(mean)), key
