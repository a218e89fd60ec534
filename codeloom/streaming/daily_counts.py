"""Daily first-seen counts maintained from a stream of commits.

Commits arrive in any order, late and repeated rows included. Each changed ``.py`` path is matched
to the static file baskets (a stream-static join). The store logs, per micro-batch, the files whose
earliest author day is new or moved earlier, with the old and the new day; the sink adds one file to
every package of the file on the new day and takes one away on the old day. It commits one store version
per micro-batch id, so a stop at any point neither loses nor double-counts a commit. Each batch reads
the log of all earlier ones: a few large batches cost less than many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from codeloom.operators import trends
from codeloom.sources.snapshots import VersionedStore

CHANGE_SCHEMA = "file_id string, old_date date, new_date date"
DAILY_SCHEMA = "package string, date date, file_count bigint"


def file_days(commits: DataFrame, baskets: DataFrame, suffix: str = ".py") -> DataFrame:
    """``file_id, date`` of every change to a file of ``baskets``; ``commits`` may be a stream."""
    return (
        trends.changed_py_files(commits, suffix)
        .where(F.col("author_date").isNotNull())
        .join(baskets.select("repo_name", "file_path", "file_id"), ["repo_name", "file_path"], "inner")
        .select("file_id", trends.utc_date("author_date").alias("date"))
    )


def first_day_changes(days: DataFrame, earlier: DataFrame) -> DataFrame:
    """``(file_id, old_date, new_date)`` of files whose first day in ``days`` is before all of the ``earlier`` changes."""
    found = days.groupBy("file_id").agg(F.min("date").alias("new_date"))
    known = earlier.groupBy("file_id").agg(F.min("new_date").alias("old_date"))
    moved = F.col("old_date").isNull() | (F.col("new_date") < F.col("old_date"))
    return found.join(known, "file_id", "left").where(moved).select("file_id", "old_date", "new_date")


def count_deltas(changes: DataFrame, baskets: DataFrame) -> DataFrame:
    """``(package, date, file_count)`` increments of a batch of first-day changes."""
    per_package = changes.join(baskets.select("file_id", "packages"), "file_id", "inner").select(
        F.explode("packages").alias("package"), "old_date", "new_date"
    )
    moves = per_package.select(
        "package",
        F.explode(
            F.array(
                F.struct(F.col("new_date").alias("date"), F.lit(1).alias("d")),
                F.struct(F.col("old_date").alias("date"), F.lit(-1).alias("d")),
            )
        ).alias("m"),
    ).where(F.col("m.date").isNotNull())
    return moves.groupBy("package", F.col("m.date").alias("date")).agg(F.sum("m.d").cast("bigint").alias("file_count"))


def apply_deltas(previous: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Add increments to a daily counts table and drop days that no longer hold a first sighting."""
    if previous is None:
        merged = deltas
    else:
        merged = (
            previous.unionByName(deltas)
            .groupBy("package", "date")
            .agg(F.sum("file_count").cast("bigint").alias("file_count"))
        )
    return merged.where(F.col("file_count") > 0)


def daily_counts_sink(store: VersionedStore, baskets: DataFrame):
    """A ``foreachBatch`` function that commits the updated daily table as store version ``batch_id``."""

    def sink(days: DataFrame, batch_id: int) -> None:
        if batch_id in store.versions():
            return
        changes = first_day_changes(days, store.read_log("changes", CHANGE_SCHEMA)).persist()
        table = apply_deltas(store.read("daily"), count_deltas(changes, baskets))
        laid = table.repartitionByRange("package").sortWithinPartitions("package", "date")
        store.commit(batch_id, {"changes": changes, "daily": laid})
        changes.unpersist()

    return sink


def start_daily_counts(
    commits: DataFrame,
    baskets: DataFrame,
    store: VersionedStore,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream: ``commits`` is a streaming commit_log, ``baskets`` the static file baskets."""
    writer = (
        file_days(commits, baskets)
        .writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(daily_counts_sink(store, baskets))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_daily_counts(store: VersionedStore) -> DataFrame:
    """The committed daily counts (empty before the first batch)."""
    table = store.read("daily")
    if table is None:
        return store.spark.createDataFrame([], DAILY_SCHEMA)
    return table
