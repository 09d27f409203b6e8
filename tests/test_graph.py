"""Connected components of chains, stars, loops and single nodes."""

import random

from parcela.operators.graph import connected_components


def test_components_of_mixed_shapes_in_few_stages(spark):
    rng = random.Random(3)
    names = rng.sample(range(10_000), 900)
    chain, star, rest = names[:300], names[300:600], names[600:]
    edges = list(zip(chain, chain[1:])) + [(star[0], x) for x in star[1:]] + [(star[0], star[0])]
    edges += [(rest[0], rest[0])] + [(rng.choice(rest[1:]), rng.choice(rest[1:])) for _ in range(250)]
    parent = {x: x for e in edges for x in e}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low

    context = spark.sparkContext
    context.setJobGroup("components", "connected components")
    found = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    tracker = context.statusTracker()
    stages = {s for j in tracker.getJobIdsForGroup("components") for s in tracker.getJobInfo(j).stageIds}
    context.setJobGroup("", "")
    assert sorted(map(tuple, found.collect())) == sorted((x, root(x)) for x in parent)
    assert len(stages) <= 60
