"""The hot-key join returns the plain join, however small the per-task output bound."""

from codeloom.operators.skew import hot_keys, spread_join
from row_compare import normalise


def test_spread_join_equals_plain_join(spark):
    # A made-up star: hub h with 40 neighbours plus a few ordinary edges.
    left = spark.createDataFrame([("h", f"u{i}") for i in range(40)] + [("a", "u1"), ("b", "u2")], "w string, u string")
    right = spark.createDataFrame([("h", f"v{i}") for i in range(40)] + [("a", "v1"), ("c", "v3")], "w string, v string")
    plain = left.join(right, "w").collect()
    for bound in (10, 100, 10_000):
        assert normalise(spread_join(left, right, "w", ["u"], max_output=bound).collect()) == normalise(plain)
    hot = {r["w"]: r["_buckets"] for r in hot_keys(left, right, "w", max_output=100).collect()}
    assert hot == {"h": 16}
