"""Package file counts maintained from a stream of basket export lines.

Bad lines (not a JSON object, or without ``file_id`` or ``packages``) go to a quarantine folder with
their text through Spark's exactly-once file sink. Good lines become ``(file_id, package)`` rows. The
store logs, per micro-batch, the rows that no earlier batch had, and adds them to the package counts, so
a file id seen again only adds the packages it did not have. What was counted is read from files and
joined, so it need not fit in memory. Each batch reads the log of all earlier ones: a few large batches
cost less than many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from codeloom.operators import cooccurrence as co
from codeloom.operators.incremental import FILE_PACKAGE_SCHEMA
from codeloom.sources.snapshots import VersionedStore

NODE_SCHEMA = "package string, count bigint"


def _trigger(writer, available_now: bool, processing_time: str | None):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")


def start_quarantine(lines: DataFrame, path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Write the text of every bad line of the ``line`` stream to Parquet files under ``path``."""
    bad = co.parse_basket_lines(lines).where(~F.col("good")).select(F.col("raw").alias("line"))
    writer = bad.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", path)
    return _trigger(writer, available_now, processing_time).start()


def node_counts_sink(store: VersionedStore):
    """A ``foreachBatch`` function that adds export lines to the package counts as store version ``batch_id``."""

    def sink(lines: DataFrame, batch_id: int) -> None:
        if batch_id in store.versions():
            return
        counted = store.read_log("file_packages", FILE_PACKAGE_SCHEMA)
        rows = co.file_package_rows(co.parse_basket_lines(lines))
        fresh = rows.join(counted, ["file_id", "package"], "left_anti").persist()
        counts = fresh.groupBy("package").agg(F.count(F.lit(1)).alias("count"))
        previous = store.read("nodes")
        if previous is not None:
            counts = previous.unionByName(counts).groupBy("package").agg(F.sum("count").alias("count"))
        store.commit(batch_id, {"file_packages": fresh, "nodes": counts})
        fresh.unpersist()

    return sink


def start_node_counts(lines: DataFrame, store: VersionedStore, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(node_counts_sink(store))
    return _trigger(writer, available_now, processing_time).start()


def current_node_counts(store: VersionedStore) -> DataFrame:
    table = store.read("nodes")
    if table is None:
        return store.spark.createDataFrame([], NODE_SCHEMA)
    return table
