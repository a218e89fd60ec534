"""Best matches by blocks equal those of a comparison of all pairs, and no candidate pairs are shuffled for them."""

import random

import pytest

from codeloom.operators import best_matches, recommend, similar_sets
from row_compare import normalise


@pytest.mark.parametrize("weighted", [True, False])
def test_best_matches_over_several_blocks(spark, monkeypatch, weighted):
    monkeypatch.setattr(best_matches, "BLOCK_SETS", 70)
    rng = random.Random(4)
    sets = {f"s{i}": rng.sample(range(40), rng.choice([1, 2, 5, 12])) for i in range(300)}
    weights = {name: {item: rng.choice([0.0, 0.5, 1.25]) for item in items} for name, items in sets.items()}
    left = spark.createDataFrame([(name, [str(i) for i in items], [name]) for name, items in sets.items()], "id string, items array<string>, skip array<string>")
    rows = [(name, [str(i) for i in items], [weights[name][i] for i in items]) for name, items in sets.items()]
    right = spark.createDataFrame(rows, "match string, items array<string>, weights array<double>")
    got = {}
    for r in best_matches.best_matches(left, right if weighted else right.drop("weights"), 5).collect():
        got.setdefault(r["id"], []).append((-r["score"], r["match"], r["common"]))
    for name, items in sets.items():
        want = []
        for other, others in sets.items():
            if other != name and (common := set(items) & set(others)):
                score = sum(weights[other][i] for i in common) if weighted else len(common) / len({*items, *others})
                want.append((-score, other, len(common)))
        assert sorted(got.get(name, []))[:5] == sorted(want)[:5]


def test_file_suggestions_write_no_row_per_candidate(spark):
    edges = spark.createDataFrame([("hub", f"p{i:03}", float(i % 7), 1) for i in range(300)], "package1 string, package2 string, weight double, count long")
    baskets = spark.createDataFrame([("f1", ["hub"]), ("f2", ["hub", "p006"]), ("f3", ["unknown"])], "file_id string, packages array<string>")
    found = recommend.recommend_for_files(baskets, edges, 2)
    assert normalise(found.collect()) == normalise([("f1", 1, "p006", 6.0), ("f1", 2, "p013", 6.0), ("f2", 1, "p013", 6.0), ("f2", 2, "p020", 6.0)])
    assert "sum(" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_sets_with_only_common_items_are_compared_without_pairs(spark, monkeypatch):
    """Small sets that share one common item have no near match; their pairs grow with the square of their number."""
    pairs = []
    search = similar_sets._pairs_from
    monkeypatch.setattr(similar_sets, "_pairs_from", lambda *a: pairs.append(search(*a)) or pairs[-1])
    owned = spark.createDataFrame([(f"o{i:03}", item) for i in range(200) for item in ("common", f"own{i}")], "owner string, item string")
    found = similar_sets.most_similar(owned, 3).collect()
    assert {r["similar"] for r in found if r["owner"] == "o100"} == {"o000", "o001", "o002"} and len(found) == 600
    assert sum(p.count() for p in pairs) < 200
