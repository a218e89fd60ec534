"""Approximate queries stay within their stated error bounds of the exact results, on the sf0.01 tables."""

from codeloom.plans import graph


def test_distinct_file_estimates(spark, sf_medium):
    exact = {r["package"]: r["count"] for r in graph.basket_node_counts(spark, sf_medium).collect()}
    estimate = {r["package"]: r["estimate"] for r in graph.approx_distinct_files_per_package(spark, sf_medium).collect()}
    assert estimate.keys() == exact.keys()
    for p, n in exact.items():
        assert abs(estimate[p] - n) <= max(0.05 * n, 2), p


def test_top_pairs_within_bounds(spark, sf_medium):
    exact = {(r["package1"], r["package2"]): r["count"] for r in graph.basket_edge_counts(spark, sf_medium).collect()}
    total = sum(exact.values())
    rows = graph.approx_top_pairs(spark, sf_medium).collect()
    assert [r["rank"] for r in rows] == list(range(1, 31))
    for r in rows:
        assert r["package1"] < r["package2"]
        assert abs(r["count"] - exact[(r["package1"], r["package2"])]) <= 0.001 * total
    thirtieth = sorted(exact.values(), reverse=True)[29]
    listed = {(r["package1"], r["package2"]) for r in rows}
    assert all(p in listed for p, n in exact.items() if n > thirtieth + 0.002 * total)


def test_approximate_deciles_differ_by_at_most_one(spark, sf_medium):
    exact = {(r["package1"], r["package2"]): r["decile"] for r in graph.graph_edges(spark, sf_medium).collect()}
    rows = graph.approx_npmi_deciles(spark, sf_medium).collect()
    assert len(rows) == len(exact)
    assert all(abs(r["decile"] - exact[(r["package1"], r["package2"])]) <= 1 for r in rows)
