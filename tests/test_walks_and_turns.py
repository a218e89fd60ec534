"""Random walks against a dense solution, and turning points against a search over all splits."""

import datetime as dt
import random
from itertools import combinations
from math import log

import numpy as np

from codeloom.operators import network, recommend, turning_points


def test_walk_shares_match_a_dense_solution(spark):
    rng = random.Random(12)
    names = [f"p{i:02}" for i in range(25)] + ["idle", "mute"]
    edges = {tuple(sorted(rng.sample(names[:25], 2))): rng.choice([None, 0.0, 1.5, 4.0, 10.0]) for _ in range(60)} | {("idle", "mute"): None}
    vertices = sorted({v for e in edges for v in e})
    starts = {"maths": {"p00", "p03"} & set(vertices), "web": {"p07", "idle"} & set(vertices), None: set(vertices)}
    step = np.zeros((len(vertices), len(vertices)))
    for (a, b), w in edges.items():
        step[vertices.index(a), vertices.index(b)] = step[vertices.index(b), vertices.index(a)] = w or 0
    want = {}
    for walk, own in starts.items():
        back = np.array([v in own for v in vertices]) / len(own)
        total = step.sum(axis=1, keepdims=True)
        chain = np.where(total > 0, 0.85 * step / np.where(total > 0, total, 1) + 0.15 * back, back)
        share = np.linalg.lstsq(np.vstack([chain.T - np.eye(len(vertices)), np.ones(len(vertices))]), np.append(np.zeros(len(vertices)), 1), rcond=None)[0]
        want |= {(walk, v): s for v, s in zip(vertices, share, strict=True)}
    table = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "package1 string, package2 string, weight double")
    lists = spark.createDataFrame([(w, v) for w, own in starts.items() for v in own], "walk string, package string")
    shares = network.walk_shares(table, lists).cache()
    got = {(r[0], r[1]): r[2] for r in shares.collect()}
    assert max(abs(got.get(k, 0) - s) for k, s in want.items()) < 5e-7
    best = recommend.next_packages(shares, lists.where("walk is not null").withColumnRenamed("walk", "subject"), 3).collect()
    for subject in ("maths", "web"):
        scores = sorted(((want[None, v] - want[subject, v], v) for v in vertices if v not in starts[subject] and want[subject, v] > want[None, v]))[:3]
        assert [r["package"] for r in sorted(best, key=lambda r: r["rank"]) if r["subject"] == subject] == [v for _, v in scores]


def test_periods_match_a_search_over_all_splits():
    rng = np.random.default_rng(2)
    totals = rng.integers(20, 60, 16).astype(float)
    rates = np.where(np.arange(16) < 7, [[0.1], [0.3], [0.2]], [[0.5], [0.3], [0.0]])
    counts = np.vstack([rng.binomial(totals.astype(int), rates), np.zeros(16), totals])
    for row, got in zip(counts, turning_points.best_periods(counts, totals, shortest=3), strict=True):
        splits = []
        for k in range(5):
            for cuts in combinations(range(3, 14), k):
                starts = [0, *cuts]
                ends = [*cuts, 16]
                if all(b - a >= 3 for a, b in zip(starts, ends, strict=True)):
                    sums = [(row[a:b].sum(), totals[a:b].sum()) for a, b in zip(starts, ends, strict=True)]
                    splits.append((sum(s * log(s / e) for s, e in sums if s) - k * log(16), k, starts))
        best = max(splits)[0]
        assert got == min((k, starts) for value, k, starts in splits if value > best - 1e-6)[1]


def test_planted_turns_are_found(spark):
    months = [dt.date(2005 + i // 12, i % 12 + 1, 1) for i in range(60) if i != 20]  # no package has a count in one month
    rows = [("steady", m, 50) for m in months] + [("risen", m, 5 if i < 30 else 40) for i, m in enumerate(months)]
    got = turning_points.turning_points(spark.createDataFrame(rows, "package string, month date, file_count bigint")).collect()
    assert {(r["package"], r["month"]) for r in got} == {("steady", months[30]), ("risen", months[30])}
    risen = next(r for r in got if r["package"] == "risen")
    assert abs(risen["rate_before"] - 5 / 55) < 1e-12 and abs(risen["rate_after"] - 40 / 90) < 1e-12
    assert turning_points.turning_points(spark.createDataFrame(rows[:20], "package string, month date, file_count bigint")).count() == 0
