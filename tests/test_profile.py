"""The table profile counts rows and values of every column."""

from codeloom.operators import transforms


def test_profile_counts_values(spark):
    table = spark.createDataFrame([(1, None, ["x"]), (2, "", None), (None, None, [])], "`a.b` int, B string, c array<string>")
    got = {tuple(r) for r in transforms.table_profile(table, "t").collect()}
    assert got == {("t", "a.b", "int", 3, 2), ("t", "B", "string", 3, 1), ("t", "c", "array<string>", 3, 2)}
    assert {r["rows"] for r in transforms.table_profile(table.limit(0), "t").collect()} == {0}
