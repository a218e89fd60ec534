import pytest
from codeloom.operators.trends import trend_unpivot
from codeloom.sources import jsonl, stores
from codeloom.workspace import new_run_dir


def test_counting_strict_lines_fails_on_a_bad_one(spark):
    # Deliberately cut-off JSON, made up for the test.
    lines = spark.createDataFrame([('{"file_id": "a"}',), ("\t",), ("",)], "line string")
    assert jsonl.strict_lines(lines).count() == 1
    with pytest.raises(Exception, match="FAILFAST"):
        jsonl.strict_lines(lines.unionByName(spark.createDataFrame([('{"file_id": ',)], "line string"))).count()


def test_graph_files_keep_spaces_around_names(spark):
    path = new_run_dir(spark, "csv")
    stores.export_graph_csv(spark.createDataFrame([(" a",), ("b ",)], "package string"), spark.createDataFrame([(" a", "b ", 1.0)], "package1 string, package2 string, weight double"), path)
    vertices, edges = stores.read_graph_csv(spark, path)
    assert sorted(r[0] for r in vertices.collect()) == [" a", "b "] and tuple(edges.first()) == (" a", "b ", 1.0)


def test_unpivot_takes_names_that_differ_in_case(spark):
    wide = spark.createDataFrame([("2015-01", 1, None, 3)], "month string, Queue int, other int, queue int")
    assert sorted(tuple(r) for r in trend_unpivot(wide).collect()) == [("2015-01", "Queue", 1.0), ("2015-01", "queue", 3.0)]
