"""Components equal those of a union-find over the same links."""

import random

from marketdq.llm.components import connected_components


def union_find(links):
    up = {}

    def top(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            x, y = top(a), top(b)
            up[max(x, y)] = min(x, y)
    return {x: top(x) for x in up}


def test_random_paths_stars_and_odd_links(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links += [(1000 + i, 1001 + i) for i in range(60)] + [(5000, 5001 + i) for i in range(80)]
    links += [(None, 3), (7, None), (9, 9), (1000, 1001), (1001, 1000)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == union_find(links) and len(got) == len({r.node for r in got})


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
