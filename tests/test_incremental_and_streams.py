"""Snapshot merge, batch-wise pair counts and the two streams, including a stop in the middle."""

import datetime as dt
import json
import tempfile

from codeloom.operators import cooccurrence as co
from codeloom.operators import incremental, trends
from codeloom.sources import tables
from codeloom.sources.snapshots import VersionedStore
from codeloom.streaming import basket_counts, daily_counts
from row_compare import normalise

BASKET = "repo_name string, file_path string, file_id string, packages array<string>"


def fresh_dir():
    return tempfile.mkdtemp(prefix="codeloom-store-", dir="/tmp")


def test_snapshot_merge_inserts_replaces_deletes(spark):
    store = VersionedStore(spark, fresh_dir())
    a = spark.createDataFrame([("r", "x.py", "1", ["a"]), ("r", "y.py", "2", ["b"]), ("r", "z.py", "3", ["c"])], BASKET)
    b = spark.createDataFrame([("r", "x.py", "1", ["a"]), ("r", "y.py", "2", ["b", "d"]), ("r", "w.py", "4", ["e"])], BASKET)
    incremental.merge_file_snapshot(store, a)
    merged = incremental.merge_file_snapshot(store, b)
    assert normalise(merged.collect()) == normalise(b.collect())
    versions = store.versions()
    again = incremental.merge_file_snapshot(store, b)
    assert store.versions() == versions
    assert normalise(again.collect()) == normalise(b.collect())


def test_pair_counts_by_batch_survive_a_stop(spark):
    path = fresh_dir()
    store = VersionedStore(spark, path)
    first = [json.dumps({"file_id": "1", "packages": ["a", "b"]}), json.dumps({"file_id": "2", "packages": ["a", "c"]})]
    second = [json.dumps({"file_id": "1", "packages": ["c"]}), json.dumps({"file_id": "3", "packages": ["b", "c"]}), "junk"]
    frame = lambda lines: co.parse_basket_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert incremental.add_basket_batch(store, "one", frame(first))
    # A stopped run leaves an unmarked version behind; it must be ignored and rewritten.
    spark.createDataFrame([("a", "b", 99)], "package1 string, package2 string, count bigint").write.parquet(
        f"{path}/version-1/pair_deltas"
    )
    assert incremental.add_basket_batch(store, "two", frame(second))
    assert not incremental.add_basket_batch(store, "two", frame(second))
    got = {(r["package1"], r["package2"]): r["count"] for r in incremental.pair_counts(store).collect()}
    assert got == {("a", "b"): 1, ("a", "c"): 2, ("b", "c"): 2}


def commit_row(commit, repo, path, when):
    person = {"name": "n", "email": "e", "time_sec": None, "tz_offset": 0, "date": when}
    return (commit, person, person, "s", "m", [{"old_path": None, "new_path": path}], [repo])


def test_daily_stream_moves_first_seen_earlier(spark):
    root = fresh_dir()
    baskets = spark.createDataFrame([("r", "a.py", "f1", ["p", "q"]), ("r", "b.py", "f2", ["p"])], BASKET)
    batches = [
        [commit_row("c1", "r", "a.py", dt.datetime(2010, 5, 1, 12)), commit_row("c2", "r", "b.py", dt.datetime(2010, 5, 1, 13))],
        [commit_row("c1", "r", "a.py", dt.datetime(2010, 5, 1, 12)), commit_row("c3", "r", "a.py", dt.datetime(2009, 1, 2, 23, 59))],
        [commit_row("c4", "r", "b.py", dt.datetime(2011, 1, 1)), commit_row("c5", "r", "a.py", None)],
    ]
    store = VersionedStore(spark, f"{root}/daily")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, tables.COMMIT_LOG).coalesce(1).write.mode("append").parquet(f"{root}/inbox")
        stream = spark.readStream.schema(tables.COMMIT_LOG).option("maxFilesPerTrigger", 1).parquet(f"{root}/inbox")
        daily_counts.start_daily_counts(stream, baskets, store, f"{root}/checkpoint").awaitTermination()
    got = daily_counts.current_daily_counts(store).collect()
    all_commits = spark.read.parquet(f"{root}/inbox")
    want = trends.daily_file_counts(trends.file_first_seen(all_commits, baskets)).collect()
    assert normalise(got) == normalise(want)
    assert normalise(got) == normalise([("p", dt.date(2009, 1, 2), 1), ("q", dt.date(2009, 1, 2), 1), ("p", dt.date(2010, 5, 1), 1)])


def test_basket_stream_counts_and_quarantine(spark):
    root = fresh_dir()
    store = VersionedStore(spark, f"{root}/nodes")
    batches = [
        [json.dumps({"file_id": "1", "packages": ["a"]}), "not json"],
        [json.dumps({"file_id": "1", "packages": ["a", "b"]}), json.dumps({"file_id": "2", "packages": ["a"]}), "{\"file_id\": \"3\""],
    ]
    for rows in batches:
        spark.createDataFrame([(x,) for x in rows], "line string").coalesce(1).write.mode("append").parquet(f"{root}/inbox")
        lines = spark.readStream.schema(tables.TEXT_LINES).parquet(f"{root}/inbox")
        q1 = basket_counts.start_quarantine(lines, f"{root}/quarantine", f"{root}/ck-q")
        q2 = basket_counts.start_node_counts(lines, store, f"{root}/ck-n")
        q1.awaitTermination()
        q2.awaitTermination()
    got = {r["package"]: r["count"] for r in basket_counts.current_node_counts(store).collect()}
    assert got == {"a": 2, "b": 1}
    assert sorted(r["line"] for r in spark.read.parquet(f"{root}/quarantine").collect()) == sorted(["not json", "{\"file_id\": \"3\""])


def test_only_files_whose_first_day_moves_are_changes(spark):
    days = spark.createDataFrame([("f1", dt.date(2010, 1, 2)), ("f1", dt.date(2010, 1, 5)), ("f2", dt.date(2012, 1, 1)), ("f3", dt.date(2011, 1, 1))], "file_id string, date date")
    earlier = spark.createDataFrame(
        [("f1", None, dt.date(2013, 1, 1)), ("f1", dt.date(2013, 1, 1), dt.date(2011, 1, 1)), ("f2", None, dt.date(2012, 1, 1))], daily_counts.CHANGE_SCHEMA
    )
    got = sorted(tuple(r) for r in daily_counts.first_day_changes(days, earlier).collect())
    assert got == [("f1", dt.date(2011, 1, 1), dt.date(2010, 1, 2)), ("f3", None, dt.date(2011, 1, 1))]


def test_basket_batches_log_only_new_packages_of_a_file(spark):
    store = VersionedStore(spark, f"{fresh_dir()}/nodes")
    sink = basket_counts.node_counts_sink(store)
    for batch, baskets in enumerate([{"1": ["a"], "2": ["a", "b"]}, {"1": ["a", "b"]}, {}]):
        lines = [(json.dumps({"file_id": f, "packages": p}),) for f, p in baskets.items()]
        for _ in range(2):  # a batch handed over again changes nothing
            sink(spark.createDataFrame(lines, "line string"), batch)
    logged = store.read_log("file_packages", incremental.FILE_PACKAGE_SCHEMA).collect()
    assert sorted(tuple(r) for r in logged) == [("1", "a"), ("1", "b"), ("2", "a"), ("2", "b")]
    assert sorted(tuple(r) for r in basket_counts.current_node_counts(store).collect()) == [("a", 2), ("b", 2)]
