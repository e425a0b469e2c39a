"""Connected components against union-find."""

import random

from fleetlens.llm.components import components


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, rng.randrange(200, 400)) for _ in range(80)] + [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)]
    links += links[:20] + [(5, 5), (None, 3)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and a != b:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    df = spark.createDataFrame(links, "a bigint, b bigint")
    assert sorted(map(tuple, components(df).collect())) == sorted((x, find(x)) for x in root)
    assert components(df.limit(0)).count() == 0
