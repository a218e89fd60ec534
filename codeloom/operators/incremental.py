"""Incremental maintenance of saved tables: snapshot merge of file baskets and batch-wise pair counts.

Both keep their state in a :class:`~codeloom.sources.snapshots.VersionedStore`, so a stopped run
is redone from the last committed version and a rerun of an applied input changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.operators import cooccurrence as co
from codeloom.sources.snapshots import VersionedStore

log = logging.getLogger(__name__)

BASKET_COLUMNS = ["repo_name", "file_path", "file_id", "packages"]


def merge_file_snapshot(store: VersionedStore, snapshot: DataFrame) -> DataFrame:
    """Merge a complete snapshot of file baskets (one row per ``file_id``) into the saved table.

    Files of the snapshot are inserted or replaced, files missing from it are deleted; the merged
    table is committed as a new version and returned. When nothing changes no version is written,
    so merging the same snapshot twice is a no-op.
    """
    snapshot = snapshot.select(*BASKET_COLUMNS)
    current = store.read("table")
    if current is None:
        store.commit(0, {"table": snapshot}, note="insert all")
        return store.read("table")
    old = current.select(*[F.col(c).alias(f"old_{c}") for c in BASKET_COLUMNS])
    both = old.join(snapshot, old["old_file_id"] == snapshot["file_id"], "full_outer")
    same = F.col("file_id").isNotNull() & F.col("old_file_id").isNotNull() & F.expr(
        "old_repo_name <=> repo_name AND old_file_path <=> file_path AND old_packages <=> packages"
    )
    action = (
        F.when(F.col("old_file_id").isNull(), "insert")
        .when(F.col("file_id").isNull(), "delete")
        .when(same, "keep")
        .otherwise("update")
    )
    changes = {r["action"]: r["n"] for r in both.groupBy(action.alias("action")).agg(F.count(F.lit(1)).alias("n")).collect()}
    log.info("file snapshot merge: %s", changes)
    if not any(changes.get(k) for k in ("insert", "update", "delete")):
        return current
    merged = both.where(F.col("file_id").isNotNull()).select(*BASKET_COLUMNS)
    store.commit(store.latest() + 1, {"table": merged}, note=str(changes))
    return store.read("table")


FILE_PACKAGE_SCHEMA = "file_id string, package string"
PAIR_DELTA_SCHEMA = "package1 string, package2 string, count bigint"
BATCH_SCHEMA = "batch string"


def _new_pairs(old_rows: DataFrame, fresh: DataFrame) -> DataFrame:
    """Pairs of each touched file that include at least one package new to that file."""
    touched = fresh.select("file_id").distinct()
    rows = old_rows.join(touched, "file_id", "left_semi").withColumn("new", F.lit(False)).unionByName(
        fresh.withColumn("new", F.lit(True))
    )
    baskets = rows.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("package", "new"))).alias("items"))
    first = baskets.select("items", F.posexplode("items").alias("pos", "a"))
    pairs = first.select("a", F.explode(F.slice("items", F.col("pos") + 2, F.size("items"))).alias("b"))
    return pairs.where(F.col("a.new") | F.col("b.new")).select(
        F.col("a.package").alias("package1"), F.col("b.package").alias("package2")
    )


def add_basket_batch(store: VersionedStore, batch_id: str, parsed: DataFrame) -> bool:
    """Add one batch of parsed export lines to the saved pair counts; returns whether it was applied.

    The store logs, per committed version, the batch id, the ``(file_id, package)`` rows it added
    and the pair count deltas. A batch already logged is skipped; only ``(file_id, package)`` rows
    not yet counted contribute, so a file seen again adds only the pairs it did not have.
    """
    applied = store.read_log("batches", BATCH_SCHEMA)
    if applied.where(F.col("batch") == batch_id).limit(1).count():
        log.info("basket batch %s already applied", batch_id)
        return False
    old_rows = store.read_log("file_packages", FILE_PACKAGE_SCHEMA)
    fresh = co.file_package_rows(parsed).join(old_rows, ["file_id", "package"], "left_anti")
    fresh = fresh.persist()
    delta = _new_pairs(old_rows, fresh).groupBy("package1", "package2").agg(F.count(F.lit(1)).alias("count"))
    latest = store.latest()
    version = 0 if latest is None else latest + 1
    store.commit(
        version,
        {
            "file_packages": fresh,
            "pair_deltas": delta,
            "batches": parsed.sparkSession.createDataFrame([(batch_id,)], BATCH_SCHEMA),
        },
    )
    fresh.unpersist()
    return True


def pair_counts(store: VersionedStore) -> DataFrame:
    """Current pair counts: the sum of the committed deltas."""
    deltas = store.read_log("pair_deltas", PAIR_DELTA_SCHEMA)
    return deltas.groupBy("package1", "package2").agg(F.sum("count").cast("bigint").alias("count"))
