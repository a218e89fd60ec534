"""The most similar sets equal those of a search over all pairs, and few pairs are measured for it."""

import random
from itertools import permutations

from codeloom.operators import similar_sets
from codeloom.workspace import cut_lineage
from row_compare import normalise


def brute_force(sets, n):
    rows = []
    for owner, own in sets.items():
        scored = [(-len(own & other) / len(own | other), name, len(own & other)) for name, other in sets.items() if name != owner and own & other]
        rows += [(owner, rank, name, common, -score) for rank, (score, name, common) in enumerate(sorted(scored)[:n], start=1)]
    return rows


def test_most_similar_matches_all_pairs(spark):
    rng = random.Random(9)
    items = [f"i{i}" for i in range(60)]
    sets = {f"o{i}": set(rng.choices(items, weights=[60 / (1 + j) for j in range(60)], k=rng.choice([1, 2, 3, 8, 20]))) for i in range(150)}
    owned = spark.createDataFrame([(o, i) for o, own in sets.items() for i in own], "owner string, item string")
    for n in (1, 10):
        assert normalise(similar_sets.most_similar(owned, n).collect()) == normalise(brute_force(sets, n))


def test_small_sets_with_only_common_items_in_common_are_not_paired(spark):
    """All sets hold one common item and rare ones in small groups; only groups must be compared at a high level."""
    rows = [(f"s{g}-{k}", 4, item, place) for g in range(40) for k in range(3) for place, item in enumerate([f"a{g}", f"b{g}", f"c{k}", "common"], start=1)]
    items = cut_lineage(spark.createDataFrame(rows, "set_id string, size int, item string, place int"))
    found = {tuple(r) for r in similar_sets._pairs_from(items, items.select("set_id").distinct(), 0.4).collect()}
    assert {(f"s{g}-{a}", f"s{g}-{b}") for g in range(40) for a, b in permutations(range(3), 2)} <= found
    assert len(found) < 1000 < 120 * 119
