"""Graph measures against brute-force computations on small graphs built here."""

from collections import deque
from itertools import combinations

import numpy as np
import pytest

from codeloom.operators import network, recommend, shortest_paths

# Two triangles joined by a bridge, a tail, and a separate pair.
EDGES = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "d"), ("d", "e"), ("d", "f"), ("e", "f"), ("f", "g"), ("x", "y")]


def edge_frame(spark, edges=EDGES):
    rows = [(min(u, v), max(u, v), 10, 0.5, 5.0) for u, v in edges]
    return spark.createDataFrame(rows, "package1 string, package2 string, count bigint, npmi double, weight double")


def neighbours(edges):
    adj = {}
    for u, v in edges:
        adj.setdefault(u, set()).add(v)
        adj.setdefault(v, set()).add(u)
    return adj


def brute_betweenness(edges):
    adj = neighbours(edges)
    score = dict.fromkeys(adj, 0.0)
    for s, t in combinations(sorted(adj), 2):
        dist, count, queue = {s: 0}, {s: 1}, deque([s])
        while queue:
            x = queue.popleft()
            for y in adj[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    count[y] = 0
                    queue.append(y)
                if dist[y] == dist[x] + 1:
                    count[y] += count[x]
        if t not in dist:
            continue
        back, queue = {t: 0}, deque([t])
        while queue:
            x = queue.popleft()
            for y in adj[x]:
                if y not in back:
                    back[y] = back[x] + 1
                    queue.append(y)
        rev = {}
        for v in adj:
            if v in (s, t) or v not in dist or v not in back or dist[v] + back[v] != dist[t]:
                continue
            rev[v] = None
        # paths through v = paths s->v times paths v->t
        paths_to_t = {t: 1}
        for v in sorted(back, key=back.get):
            if v != t:
                paths_to_t[v] = sum(paths_to_t[y] for y in adj[v] if back.get(y) == back[v] - 1)
        for v in rev:
            score[v] += count[v] * paths_to_t[v] / count[t]
    return score


def test_degree(spark):
    got = {r["package"]: (r["degree"], r["normalized"]) for r in network.degree_centrality(edge_frame(spark)).collect()}
    adj = neighbours(EDGES)
    assert got == {v: (len(n), pytest.approx(len(n) / (len(adj) - 1))) for v, n in adj.items()}


def test_betweenness_matches_brute_force(spark):
    got = {r["package"]: r["score"] for r in network.betweenness_centrality(edge_frame(spark)).collect()}
    want = brute_betweenness(EDGES)
    assert got.keys() == want.keys()
    for v in want:
        assert got[v] == pytest.approx(want[v], abs=1e-9), v


def test_betweenness_over_many_small_blocks(spark, monkeypatch):
    for name, size in (("PART_SOURCES", 3), ("BLOCK_VERTICES", 4), ("GROUP_LINKS", 2)):
        monkeypatch.setattr(shortest_paths, name, size)
    got = {r["package"]: r["score"] for r in network.betweenness_centrality(edge_frame(spark)).collect()}
    assert got == pytest.approx(brute_betweenness(EDGES), abs=1e-9)


def test_eigenvector_matches_power_iteration(spark):
    got = {r["package"]: r["score"] for r in network.eigenvector_centrality(edge_frame(spark)).collect()}
    names = sorted(neighbours(EDGES))
    index = {v: i for i, v in enumerate(names)}
    a = np.zeros((len(names), len(names)))
    for u, v in EDGES:
        a[index[u], index[v]] = a[index[v], index[u]] = 1
    x = np.ones(len(names))
    for _ in range(5000):
        x = (x + a @ x) / (x + a @ x).max()
    for v in names:
        assert got[v] == pytest.approx(x[index[v]], abs=1e-6), v


def test_modularity_of_smallest_neighbour_labels(spark):
    edges = edge_frame(spark)
    got = network.modularity(edges, network.smallest_neighbor_labels(edges)).collect()[0]
    adj = neighbours(EDGES)
    label = {v: min(adj[v] | {v}) for v in adj}
    m = len(EDGES)
    q = 0.0
    for c in set(label.values()):
        inside = sum(1 for u, v in EDGES if label[u] == c and label[v] == c)
        degree = sum(len(adj[v]) for v in adj if label[v] == c)
        q += inside / m - (degree / (2 * m)) ** 2
    assert got["groups"] == len(set(label.values()))
    assert got["modularity"] == pytest.approx(q)


def test_common_neighbours_and_jaccard(spark):
    adj = neighbours(EDGES)
    got = {(r["u"], r["v"]): r for r in recommend.common_neighbors(edge_frame(spark)).collect()}
    want = {}
    for u, v in combinations(sorted(adj), 2):
        c = len(adj[u] & adj[v])
        if c or v in adj[u]:
            want[(u, v)] = (c, len(adj[u] | adj[v]), v in adj[u])
    assert {k: (r["common"], r["union"], r["adjacent"]) for k, r in got.items()} == want
    scores = {(r["u"], r["v"]): (r["closed"], r["open"]) for r in recommend.jaccard_similarity(edge_frame(spark)).collect()}
    for (u, v), (c, union, adjacent) in want.items():
        du, dv = len(adj[u]), len(adj[v])
        closed = (c + 2) / (du + dv - c) if adjacent else c / (du + dv + 2 - c)
        assert scores[(u, v)] == (pytest.approx(closed), pytest.approx(c / (du + dv - c)))


def test_communities_split_planted_groups(spark):
    # Two dense groups of five joined by one edge.
    left = [(f"l{i}", f"l{j}") for i, j in combinations(range(5), 2)]
    right = [(f"r{i}", f"r{j}") for i, j in combinations(range(5), 2)]
    edges = edge_frame(spark, left + right + [("l0", "r0")])
    labels = {r["package"]: r["community"] for r in network.detect_communities(edges).collect()}
    assert len({labels[f"l{i}"] for i in range(5)}) == 1
    assert len({labels[f"r{i}"] for i in range(5)}) == 1
    assert labels["l0"] != labels["r0"]


def test_measures_on_the_table_graph(spark, sf_medium):
    from codeloom.plans import graph

    edges = [(r["package1"], r["package2"]) for r in graph.graph_edges(spark, sf_medium).collect()]
    assert edges
    got = {r["package"]: r["score"] for r in graph.betweenness_centrality(spark, sf_medium).collect()}
    want = brute_betweenness(edges)
    assert got.keys() == want.keys()
    for v in want:
        assert got[v] == pytest.approx(want[v], abs=1e-6), v
    names = sorted(neighbours(edges))
    index = {v: i for i, v in enumerate(names)}
    a = np.zeros((len(names), len(names)))
    for u, v in edges:
        a[index[u], index[v]] = a[index[v], index[u]] = 1
    x = np.ones(len(names))
    for _ in range(20000):
        x = (x + a @ x) / (x + a @ x).max()
    eig = {r["package"]: r["score"] for r in graph.eigenvector_centrality(spark, sf_medium).collect()}
    for v in names:
        assert eig[v] == pytest.approx(x[index[v]], abs=1e-6), v


def test_sampled_betweenness_stays_within_its_error(spark):
    """A made-up graph of 90 vertices: three rings with hubs, joined at a few places."""
    ring = [(f"v{g}{i:02}", f"v{g}{(i + 1) % 30:02}") for g in range(3) for i in range(30)]
    hubs = [(f"v{g}00", f"v{g}{i:02}") for g in range(3) for i in range(2, 29, 3)] + [("v000", "v100"), ("v105", "v200")]
    edges = sorted({tuple(sorted(e)) for e in ring + hubs})
    exact = brute_betweenness(edges)
    n = len(exact)
    for error, batches in ((0.2, None), (0.3, 3)):
        assert 5 < network.sources_needed(n, error) < n
        got = {r[0]: r[1] for r in network.betweenness_sampled(edge_frame(spark, edges), error, batches=batches).collect()}
        assert got.keys() == exact.keys() and got != exact
        assert max(abs(got[v] - exact[v]) for v in exact) <= error * n * (n - 2) / 2
    assert network.sources_needed(n, 0.001) == n and network.sources_needed(10**7, 0.1) < 1100
    whole = {r[0]: round(r[1], 6) for r in network.betweenness_centrality(edge_frame(spark, edges), batches=4).collect()}
    assert whole == {v: round(s, 6) for v, s in exact.items()}


def test_community_report_lists_the_most_central_members(spark):
    groups = [(f"{g}{i}", g) for g, size in (("a", 4), ("b", 3), ("c", 3), ("d", 1)) for i in range(size)]
    communities = spark.createDataFrame(groups, "package string, community string")
    centrality = spark.createDataFrame([(p, 1.0 if p == "a2" else 0.5) for p, _ in groups], "package string, score double")
    got = [tuple(r) for r in network.community_report(communities, centrality, groups=2, n=2).orderBy("community_rank", "rank").collect()]
    assert got == [(1, "a", 4, 1, "a2", 1.0), (1, "a", 4, 2, "a0", 0.5), (2, "b", 3, 1, "b0", 0.5), (2, "b", 3, 2, "b1", 0.5)]
