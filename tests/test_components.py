import random

from panelforge.operators.graph import connected_components


def test_long_chain_random_graph_and_lone_vertices(spark):
    rng = random.Random(2)
    chain = list(range(1000))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(5000, 5000), (None, 3), (1, 1)]
    edges += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)]
    root = {v: v for e in edges if None not in e for v in e}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in edges:
        if None not in (a, b):
            root[max(find(a), find(b))] = min(find(a), find(b))
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert sorted(map(tuple, got)) == sorted((v, find(v)) for v in root)
