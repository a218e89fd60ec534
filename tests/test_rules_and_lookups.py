"""Answers for a few packages against the full jobs, and set rules and similar sets against brute force."""

from itertools import combinations

import pytest

from codeloom.operators import itemsets, similar_sets
from codeloom.plans import graph
from row_compare import normalise


def test_lookup_equals_the_full_job(spark, sf_medium):
    path = graph.save_graph(spark, sf_medium)
    full = graph.package_recommendations(spark, sf_medium).collect()
    some = sorted({r["seed"] for r in full})[::7]
    got = graph.lookup_recommendations(spark, path, [*some, some[0], "it's \"no\" package"])
    assert normalise(got.drop("connections").collect()) == normalise([r for r in full if r["seed"] in some])
    _, edges = graph.stores.load_graph(spark, path)
    ends = [p for e in edges.collect() for p in (e["package1"], e["package2"])]
    assert {(r["seed"], r["connections"]) for r in got.collect()} == {(s, ends.count(s)) for s in some}
    assert graph.lookup_recommendations(spark, path, []).count() == 0


def test_set_rules_equal_brute_force(spark):
    files = [["a", "b", "c", "d"]] * 7 + [["a", "b", "c"]] * 3 + [["a", "B"]] * 8 + [["a"]] * 5 + [[]] * 4
    got = itemsets.package_set_rules(spark.createDataFrame([(f,) for f in files], "packages array<string>"), min_share=0.3)
    n = sum(bool(f) for f in files)
    counts = {
        s: c for k in range(1, 5) for s in combinations("Babcd", k)
        if (c := sum(set(s) <= set(f) for f in files)) >= max(6, 0.3 * n)
    }
    want = []
    for s, c in counts.items():
        for y in s if len(s) > 2 else ():
            rest = tuple(x for x in s if x != y)
            want.append((rest, y, c, c / counts[rest], c / counts[rest] * n / counts[(y,)]))
    assert want and normalise(got.collect()) == normalise(want)


@pytest.mark.parametrize("levels", [similar_sets.LEVELS, (0.9, 0.3, 0.0), (0.0,)])
def test_most_similar_sets_equal_brute_force(spark, levels):
    """Many owners of one frequent item, equal sets, ties, and an owner that shares nothing."""
    sets = {f"o{i:02}": {"hub"} | {f"i{i % m}" for m in (2, 3, 7) if i % 5 < m} for i in range(40)}
    sets |= {f"p{i}": {"hub"} for i in range(6)} | {"alone": {"x"}}
    owned = spark.createDataFrame([(o, i) for o, s in sets.items() for i in s], "owner string, item string")
    want = []
    for o, s in sets.items():
        scored = sorted((-len(s & t) / len(s | t), p, len(s & t)) for p, t in sets.items() if p != o and s & t)
        want += [(o, r, p, c, -x) for r, (x, p, c) in enumerate(scored[:4], 1)]
    assert normalise(similar_sets.most_similar(owned, 4, levels).collect()) == normalise(want)
