"""Adoption orders, graph cores and trend lookups against brute force, and lines and names that readers get wrong."""

import datetime as dt
import random
from itertools import combinations, permutations

from pyspark.sql import functions as F

from codeloom.operators import cooccurrence, network, sequences, trends
from codeloom.plans import trends as jobs
from codeloom.sources import stores
from codeloom.workspace import new_run_dir
from row_compare import normalise


def test_adoption_orders_match_every_permutation(spark):
    rng = random.Random(2)
    owned = {f"r{i}": {p: dt.date(2010, 1, rng.randint(1, 12)) for p in rng.sample("abcdeF", rng.choice([0, 3, 6, 6]))} for i in range(60)}
    rows = [(o, p, d) for o, own in owned.items() for p, d in own.items()]

    def followers(order):
        return sum(all(p in own for p in order) and all(own[a] < own[b] for a, b in zip(order, order[1:], strict=False)) for own in owned.values())

    total = sum(bool(own) for own in owned.values())
    want = []
    for size in range(2, 7):
        for order in permutations("abcdeF", size):
            n = followers(order)
            if n >= 6 and 100 * n >= 10 * total:
                want.append((list(order), n, n / followers(order[:-1])))
    assert max(len(w[0]) for w in want) > 2
    got = sequences.adoption_orders(spark.createDataFrame(rows, "owner string, item string, date date"), min_percent=10)
    assert normalise(got.collect()) == normalise(want)
    assert sequences.adoption_orders(spark.createDataFrame([], "owner string, item string, date date")).count() == 0


def test_cores_match_peeling(spark):
    rng = random.Random(6)
    names = [f"p{i}" for i in range(40)]
    edges = {tuple(sorted(rng.sample(names[: rng.choice([12, 40])], 2))) for _ in range(130)} | set(combinations(["q1", "q2", "q3", "q4"], 2))
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    want, left = {}, set(near)
    for k in range(1, 50):
        while out := {v for v in left if len(near[v] & left) < k}:
            want.update(dict.fromkeys(out, k - 1))
            left -= out
    got = network.core_numbers(spark.createDataFrame(sorted(edges), "package1 string, package2 string")).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == {v: (len(near[v]), want[v]) for v in near}
    assert len(set(want.values())) > 2


def test_trend_lookup_reads_only_the_saved_counts(spark, sf_small):
    store = jobs.save_daily_counts(spark, sf_small)
    daily = stores.load_daily_counts(spark, store)
    names = [r[0] for r in trends.top_adopted(daily, 3).select("package").collect()]
    found = jobs.lookup_trend(spark, store, [f" {names[1]}\t", names[0], names[0], "it's", "no such"])
    assert all(f.startswith(f"file:{store}") or store in f for f in found.inputFiles())
    assert normalise(found.collect()) == normalise(jobs.usage_trend(spark, sf_small, names[:2]).collect())
    assert jobs.lookup_trend(spark, store, []).count() == 0
    assert normalise(jobs.trend_lookup(spark, sf_small, names).collect()) == normalise(jobs.usage_trend(spark, sf_small, names).collect())


def test_a_line_with_text_after_its_object_is_bad(spark):
    good = '{"file_id":"a","packages":["b"]}'
    lines = [good, f" {good}\r", f'{good},"x":1', f"{good},{good}", f"{good}],[", f'{good},"row":{good}', f"{good}}}"]
    parsed = cooccurrence.parse_basket_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert sorted(r["raw"] for r in parsed.where("not good").collect()) == sorted(lines[2:])


def test_empty_names_survive_graph_files(spark):
    edges = spark.createDataFrame([("", "a", 1.5), ("a", "null", None)], "package1 string, package2 string, weight double")
    path = new_run_dir(spark, "names")
    stores.export_graph_csv(cooccurrence.graph_vertices(edges), edges, path)
    vertices, back = stores.read_graph_csv(spark, path)
    assert {r[0] for r in vertices.collect()} == {"", "a", "null"}
    assert normalise(back.collect()) == normalise(edges.collect())


def test_month_gaps_can_stay_open(spark):
    days = [("a", dt.date(2010, 1, 5), 2), ("a", dt.date(2010, 1, 9), 1), ("a", dt.date(2010, 4, 1), 4)]
    daily = spark.createDataFrame(days, "package string, date date, file_count bigint")
    assert sorted(r["file_count"] for r in trends.monthly_counts(daily, "null").collect()) == [3, 4]
    assert sorted(r["file_count"] for r in trends.monthly_counts(daily, "zero").select(F.col("file_count")).collect()) == [0, 0, 3, 4]
