"""Physical plans: filters and columns reach the Parquet scans, and the hot paths stay in the JVM."""

from codeloom.operators import cooccurrence as co
from codeloom.operators import versions
from codeloom.plans import graph, text, trends
from codeloom.sources import tables


def formatted(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_baskets_push_the_null_filter_and_stay_in_the_jvm(spark, sf_small, capsys):
    plan = formatted(trends.baskets(spark, sf_small), capsys)
    assert "PushedFilters: [IsNotNull(content)]" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_first_seen_reads_only_the_needed_nested_fields(spark, sf_small, capsys):
    plan = formatted(trends.first_seen(spark, sf_small), capsys)
    assert "ReadSchema: struct<author:struct<date:timestamp>,difference:array<struct<" in plan
    assert "committer" not in plan and "message" not in plan


def test_pair_counts_shuffle_twice(spark, sf_small, capsys):
    pairs = co.edge_counts(co.line_baskets(graph.parsed_baskets(spark, sf_small)))
    plan = formatted(pairs, capsys)
    tree = plan.split("\n\n")[0]
    assert tree.count("Exchange") == 2
    assert "Python" not in tree


def test_file_text_is_scanned_once_and_never_shuffled(spark, sf_small, capsys):
    commits = tables.commit_log(spark, sf_small)
    assert formatted(trends.baskets(spark, sf_small), capsys).count("regexp_extract_all") == 1
    assert formatted(versions.dated_versions(tables.file_versions(spark, sf_small), commits), capsys).count("regexp_extract_all") == 1
    kinds = formatted(text.imports_by_kind(spark, sf_small), capsys)
    assert kinds.count("regexp_extract_all") == 2
    shuffled = [line for line in kinds.split("Exchange\n")[1:]]
    assert shuffled and not any("content" in part.split("\n")[0] for part in shuffled)
