"""Import extraction and basket parsing on odd rows built here, with brute-force pair counts."""

import json
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from codeloom.operators import cooccurrence as co
from codeloom.operators import extract
from codeloom.operators.ranking import exact_quantiles, numbered
from codeloom.sources import count_files
from row_compare import normalise

# Made-up source files covering the import forms the extractor must handle.
CONTENT = "\n".join(
    [
        "import alpha",
        "import beta.sub as b",
        "from gamma.deep import thing",
        "from .delta import x",
        "from . import local",
        "import one, two",
        "\timport tabbed",
        "# import commented",
        "x = 1; import after_semicolon",
        "    import indented",
        "import  doubled",
        "from epsilon import (",
        "    a,",
        ")",
        "s = 'import quoted'",
        "import Alpha",
        "import zeta\r",
    ]
)


def code_frame(spark, rows):
    return spark.createDataFrame(rows, "id string, sample_repo_name string, sample_path string, content string")


def test_anchored_baskets(spark):
    rows = [
        ("f1", "o/r", "p/a.py", CONTENT),
        ("f1", "o/r", "p/a.py", CONTENT),
        ("f2", "o/r", "p/b.py", "x = 1\n"),
        ("f3", "o/r", "p/c.py", None),
        ("f4", "o/r", "p/d.py", ""),
    ]
    got = extract.file_packages(code_frame(spark, rows)).collect()
    assert [(r["file_id"], r["packages"]) for r in got] == [
        ("f1", sorted(["alpha", "beta", "gamma", "delta", "one", "indented", "epsilon", "Alpha", "zeta"]))
    ]


BAD_LINES = [
    '{"repo_name": "o/r", "file_path": "a.py", "file_id": "1", "packages": ["b", "a", "a"]}',
    '{"file_id": "1", "packages": ["c"], "size": 3, "repo_name": "o/r", "file_path": "a.py"}',
    '  {"file_id":"2","packages":["a","caf\\u00e9"]}\r',
    '{"file_id": "3", "packages": []}',
    '{"file_id": "4", "packages": null}',
    '{"file_id": "5"}',
    '{"file_id": "6", "packages": ["a", "b"',
    "INFO export finished",
    "",
]


def test_tolerant_parse_and_counts(spark):
    lines = spark.createDataFrame([(x,) for x in BAD_LINES], "line string")
    parsed = co.parse_basket_lines(lines)
    assert [r["good"] for r in parsed.collect()] == [True, True, True, True, False, False, False, False, False]
    rows = co.file_package_rows(parsed)
    nodes = {r["package"]: r["count"] for r in co.node_counts(rows).collect()}
    assert nodes == {"a": 2, "b": 1, "c": 1, "café": 1}
    pairs = {(r["package1"], r["package2"]): r["count"] for r in co.edge_counts(co.merged_baskets(rows)).collect()}
    assert pairs == {("a", "b"): 1, ("a", "c"): 1, ("b", "c"): 1, ("a", "café"): 1}


def test_count_lines_round_trip(spark):
    nodes = spark.createDataFrame([("café", 3), ('we"ird', 2)], "package string, count bigint")
    lines = count_files.count_lines(nodes, ["package"]).collect()
    assert sorted(r["value"] for r in lines) == sorted(json.dumps(p, ensure_ascii=False) + "\t" + str(c) for p, c in [("café", 3), ('we"ird', 2)])
    doubled = spark.createDataFrame([(r["value"],) for r in lines + lines], "value string")
    back = count_files.parse_count_lines(doubled).collect()
    assert normalise(back) == normalise([("café", None, 6), ('we"ird', None, 4)])


baskets = st.lists(
    st.tuples(st.sampled_from(["f1", "f2", "f3", "f4"]), st.lists(st.sampled_from("abcdef"), max_size=5)),
    max_size=12,
)


@settings(max_examples=15, deadline=None)
@given(baskets)
def test_pair_counts_equal_brute_force(spark, data):
    lines = [(json.dumps({"file_id": f, "packages": p}),) for f, p in data]
    parsed = co.parse_basket_lines(spark.createDataFrame(lines, "line string"))
    merged = {}
    for f, p in data:
        merged.setdefault(f, set()).update(p)
    want = {}
    for pkgs in merged.values():
        for pair in combinations(sorted(pkgs), 2):
            want[pair] = want.get(pair, 0) + 1
    got = co.edge_counts(co.merged_baskets(co.file_package_rows(parsed))).collect()
    assert {(r["package1"], r["package2"]): r["count"] for r in got} == want
    assert sum(want.values()) == sum(len(p) * (len(p) - 1) // 2 for p in merged.values())


@pytest.mark.parametrize("line,good", [
    ('{"file_id": "a", "packages": ["x"]}', True),
    (' \t{"packages": [], "file_id": "a", "size": 3}\r', True),
    ('{"file_id": 5, "packages": ["x"]}', False),
    ('{"file_id": {"a": 1}, "packages": ["x"]}', False),
    ('{"file_id": null, "packages": ["x"]}', False),
    ('{"file_id": "a", "packages": "x"}', False),
    ('{"file_id": "a", "packages": null}', False),
    ("{'file_id': 'a', 'packages': ['x']}", False),
    ('{"file_id": "a", "packages": ["x"]} more', False),
    ('{"file_id": "a", "packages": ["x"]}}', False),
    ('[{"file_id": "a", "packages": ["x"]}]', False),
    ('{"file_id": "a", "packages": ["x"', False),
    ('"a"', False),
    ("", False),
])
def test_basket_lines_are_one_strict_json_object(spark, line, good):
    row = co.parse_basket_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert (row["good"], row["raw"], row["file_id"]) == (good, None if good else line, "a" if good else None)


def test_numbering_and_quantiles(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 101).alias("v"), "id").repartition(5)
    got = {r["id"]: r["rank"] for r in numbered(rows, F.desc("v"), F.asc("id")).collect()}
    want = sorted(range(1000), key=lambda i: (-(i * 7 % 101), i))
    assert got == {i: n for n, i in enumerate(want, 1)}
    probs = [j / 10 for j in range(1, 10)]
    exact = rows.select(F.percentile("v", F.array(*[F.lit(p) for p in probs]))).first()[0]
    assert exact_quantiles(rows, F.col("v").cast("double"), probs) == pytest.approx(exact)
    assert exact_quantiles(rows.limit(0), F.col("v"), probs) is None
