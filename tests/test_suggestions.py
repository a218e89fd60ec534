"""Suggestions find what was taken from made-up owners with a common taste, better than popularity does."""

import random

from codeloom.operators import suggestions


def test_learned_suggestions_beat_popularity(spark):
    rng = random.Random(5)
    tastes = [[f"t{g}-{i}" for i in range(15)] for g in range(6)]
    sets = {f"o{i:03}": set(rng.sample(tastes[i % 6], 7)) | {"everywhere"} for i in range(120)} | {"single": {"everywhere"}}
    owned = spark.createDataFrame([(o, i) for o, own in sorted(sets.items()) for i in sorted(own)], "owner string, item string")
    hits = {r["method"]: (r["owners"], r["hits"]) for r in suggestions.held_out_hits(owned, 8).collect()}
    assert hits["learned"][0] == hits["popular"][0] == 120
    assert hits["learned"][1] > 1.5 * hits["popular"][1]
    for method in (suggestions.suggest, suggestions.suggest_popular):
        best = method(owned, 8).collect()
        assert not [r for r in best if r["item"] in sets[r["owner"]]]
        assert sorted((r["owner"], r["rank"]) for r in best) == [(o, k) for o in sorted(sets) for k in range(1, 9)]


def test_few_candidates_and_no_owners(spark):
    owned = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), ("B", "X")], "owner string, item string")
    best = {(r["owner"], r["item"]) for r in suggestions.suggest(owned, 10).collect()}
    assert best == {("a", "X"), ("b", "y"), ("b", "X"), ("B", "x"), ("B", "y")}
    assert suggestions.suggest(owned.limit(0)).count() == 0
