import pytest
from codeloom.operators import network


@pytest.fixture(scope="module")
def edges(spark):
    """Two dense groups of packages joined by one edge."""
    pairs = [(a, b) for group in ("abcde", "vwxyz") for a in group for b in group if a < b] + [("e", "v")]
    return spark.createDataFrame(pairs, "package1 string, package2 string")


def test_communities_follow_dense_groups(edges):
    found = {r["package"]: r["community"] for r in network.detect_communities(edges).collect()}
    assert found == {**dict.fromkeys("abcde", "a"), **dict.fromkeys("vwxyz", "v")}


def test_centrality_raises_when_stopped_early(edges):
    with pytest.raises(RuntimeError, match="did not converge"):
        network.eigenvector_centrality(edges, max_rounds=2)
