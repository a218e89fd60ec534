"""Connected components against a search, and how many pairs they need."""

import random

from codeloom.operators.components import connected_components, spanning_pairs


def test_components_match_a_search_and_need_few_pairs(spark):
    rng = random.Random(4)
    # Chains, a group whose members share several centres, and random pairs; also a pair of one node with itself.
    pairs = [(i, i + 1) for i in range(100, 140)] + [(rng.randrange(200, 210), i) for i in range(210, 500) for _ in range(8)]
    pairs += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)] + [(3, 2), (2, 3)]
    near = {}
    for a, b in pairs:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want = {}
    for node in sorted(near):
        front = [node] if node not in want else []
        while front:
            new = front.pop()
            if new not in want:
                want[new] = node
                front += near[new]
    edges = spark.createDataFrame(pairs, "a long, b long")
    forest = spanning_pairs(edges).collect()
    assert all(r["a"] > r["b"] for r in forest)
    assert len({r["a"] for r in forest}) == len(forest) == len(want) - len(set(want.values()))
    assert {r["node"]: r["component"] for r in connected_components(edges).collect()} == want
    assert connected_components(edges.limit(0)).count() == 0
