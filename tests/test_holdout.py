"""Held-out accuracy of the recommenders against a brute-force ranking."""

from collections import defaultdict

from codeloom.operators import recommend
from codeloom.plans import graph

# Small made-up baskets; f5 imports one package and so cannot hide one, f6 repeats a row.
BASKETS = {
    "f1": ["a", "b", "c"],
    "f2": ["a", "b"],
    "f3": ["b", "c", "d"],
    "f4": ["a", "d", "e"],
    "f5": ["a"],
    "f6": ["c", "e", "e"],
}

# Made-up scored edges (package1 < package2) with ties in count to exercise the name order.
EDGES = [
    ("a", "b", 9, 0.5, 7.0, 9),
    ("a", "c", 4, 0.1, 2.0, 3),
    ("a", "d", 4, 0.2, 3.0, 4),
    ("b", "c", 6, 0.3, 5.0, 6),
    ("c", "d", 2, -0.1, 0.0, 1),
    ("d", "e", 5, 0.4, 6.0, 8),
]


def rows(spark):
    fp = spark.createDataFrame([(f, p) for f, ps in BASKETS.items() for p in ps], "file_id string, package string")
    edges = spark.createDataFrame(EDGES, "package1 string, package2 string, count bigint, npmi double, weight double, decile int")
    return fp, edges


def test_one_package_hidden_per_multi_package_file(spark):
    fp, _ = rows(spark)
    held = {r.file_id: r.hidden for r in recommend.hold_out_one(fp).collect()}
    assert set(held) == {f for f, ps in BASKETS.items() if len(set(ps)) >= 2}
    assert all(held[f] in BASKETS[f] for f in held)


def brute_top(n, key):
    adj = defaultdict(list)
    for u, v, cnt, _, w, _ in EDGES:
        s = cnt if key == "count" else w
        adj[u].append((v, s))
        adj[v].append((u, s))
    return {seed: {p for p, _ in sorted(nbrs, key=lambda t: (-t[1], t[0]))[:n]} for seed, nbrs in adj.items()}


def test_hits_match_brute_force(spark):
    fp, edges = rows(spark)
    held = {"f1": "c", "f2": "b", "f3": "d", "f4": "e", "f6": "c"}
    held_df = spark.createDataFrame(list(held.items()), "file_id string, hidden string")
    remaining = fp.join(held_df.withColumnRenamed("hidden", "package"), ["file_id", "package"], "left_anti")
    for n in (1, 2):
        got = {r.method: (r.files, r.hits) for r in recommend.holdout_accuracy(remaining, held_df, edges, n).collect()}
        for method in ("count", "npmi"):
            tops = brute_top(n, method)
            hits = sum(
                any(hidden in tops.get(seed, set()) for seed in set(BASKETS[f]) - {hidden}) for f, hidden in held.items()
            )
            assert got[method] == (len(held), hits), (method, n)
        assert got["jaccard"][0] == len(held)


def test_holdout_on_tables(spark, sf_small):
    out = {r.method: r for r in graph.recommendation_holdout(spark, sf_small).collect()}
    assert set(out) == {"jaccard", "npmi", "count"}
    files = {r.files for r in out.values()}
    assert len(files) == 1 and files.pop() > 0
    assert all(0 <= r.hits <= r.files and abs(r.hit_rate - r.hits / r.files) < 1e-12 for r in out.values())
