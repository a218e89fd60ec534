"""How much each text filter removes in every order of application, kept up to date from a stream of files.

Each document gets a mask of the filters it fails. All filters but the last judge its own text. The last fails copies
of a text with a smaller doc_id anywhere in the table, which can still arrive after them. A stream therefore keeps the
smallest doc_id of every text in its state. When a smaller one arrives, the mask counted for the former first document
is taken back and counted again as that of a copy. The sum of all changes is the number of documents per part and
mask, from which the figures of every order follow without another look at the documents.

The state is keyed by buckets of text digests, so one call of Python serves many texts. Before that shuffle, each task
settles the copies among its own rows; a text that a third of all rows share reaches its bucket once per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from codeloom.sources.snapshots import VersionedStore
from codeloom.workspace import new_run_dir

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
_WHOLE = 120  # orders of five filters

KEYED = "bucket int, digest string, doc_id long, part string, mask int, quality int, toxic int, n long"
CHANGES = "part string, mask int, quality int, toxic int, n long"
STATE = "digest array<string>, doc_id array<long>, part array<string>, mask array<int>, quality array<int>, toxic array<int>, n array<long>"
_TEXT = ["digest", "doc_id", "part", "mask", "quality", "toxic"]
_GROUP = _TEXT[2:]


def text_mask(text: Column) -> Column:
    """A bit for each filter that a non-null text fails by itself: too short, repetitive, upper-case, or with signs."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def judged(w: Column) -> Column:
        fails = [
            F.size(w) < 200,
            100 * F.size(F.array_distinct(w)) < 50 * F.size(w),
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
            text.rlike("[#$%&*|]"),
        ]
        return sum(F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails))

    # As an element of an array, the words are split once for all filters.
    return F.transform(F.array(words), judged)[0].cast("int")


def _settle(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The rows with the smallest doc_id of their text, and the copies."""
    first = rows["doc_id"] == rows.groupby("digest")["doc_id"].transform("min")
    return rows[first], rows[~first]


def _summed(rows: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    return rows.groupby(by, as_index=False)["n"].sum()


def _settle_tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count the copies among the rows of a task; they need no state and go to buckets of their own."""
    for rows in batches:
        first, copies = _settle(rows)
        yield _summed(first, ["bucket", *_TEXT])
        if len(copies):
            copies = _summed(copies.assign(mask=copies["mask"] | COPY), ["bucket", *_GROUP])
            yield copies.assign(digest=None, doc_id=0)[list(rows.columns)]


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counts by new rows of a bucket of texts."""
    rows = pd.concat(list(batches), ignore_index=True)
    settled, new = rows[rows["digest"].isna()], rows[rows["digest"].notna()]
    known = pd.DataFrame(dict(zip([*_TEXT, "n"], state.get, strict=True))) if state.exists else new[[*_TEXT, "n"]].iloc[:0]
    first, copies = _settle(pd.concat([known.assign(known=True), new[[*_TEXT, "n"]].assign(known=False)], ignore_index=True))
    late = copies[copies["known"].astype(bool)]
    changes = [
        settled,
        first[~first["known"].astype(bool)],
        copies.assign(mask=copies["mask"] | COPY),
        late.assign(n=-late["n"]),
    ]
    if len(new):
        first = _summed(first, _TEXT)
        state.update(tuple(first[c].tolist() for c in [*_TEXT, "n"]))
    yield _summed(pd.concat([c[[*_GROUP, "n"]] for c in changes]), _GROUP)


def mask_changes(docs: DataFrame, labels: DataFrame, buckets: int) -> DataFrame:
    """``part, mask, quality, toxic, n``: what a stream of documents adds to or takes from the counts.

    ``docs`` has ``doc_id, text, source``. A null text is empty, a null source is part ``''``, and a null doc_id is
    larger than any other. Rows that share the smallest doc_id of a text are no copies of each other. Documents
    without a label count as neither good nor toxic.
    """
    text, digest = F.coalesce("text", F.lit("")), F.sha2(F.coalesce("text", F.lit("")), 256)
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).cast("int").alias(c) for c in ("quality", "toxic")]
    )
    judged = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        text_mask(text).alias("mask"), digest.alias("digest"),
    )
    keyed = judged.join(known, "doc_id", "left").select(
        F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket"), "digest",
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), "part", "mask",
        F.coalesce("quality", F.lit(0)).alias("quality"), F.coalesce("toxic", F.lit(0)).alias("toxic"), F.lit(1).cast("long").alias("n"),
    )
    return keyed.mapInPandas(_settle_tasks, KEYED).groupBy("bucket").applyInPandasWithState(
        _update, CHANGES, STATE, "update", GroupStateTimeout.NoTimeout
    )


def count_masks(
    spark: SparkSession, path: str, labels: DataFrame, store: VersionedStore, checkpoint: str, rounds: int = 4, texts_per_bucket: int = 1000
) -> DataFrame:
    """Documents per ``part, mask, quality, toxic`` of all Parquet files at ``path``, read in ``rounds`` micro-batches.

    A later call with the same ``store`` and ``checkpoint`` reads only files that are new since. Every micro-batch
    commits its changes once, so a repeated one changes nothing. The number of buckets is set by the first call.
    """
    table = spark.read.parquet(path)
    files = -(-len(table.inputFiles()) // rounds)
    first = store.read("buckets", 0) if 0 in store.versions() else None
    if first is None:
        store.commit(0, {"buckets": spark.range(1).select(F.lit(table.count() // texts_per_bucket + 1).alias("buckets"))})
        first = store.read("buckets", 0)

    def commit(changes: DataFrame, batch: int) -> None:
        if batch + 1 not in store.versions():
            store.commit(batch + 1, {"changes": changes.groupBy(*_GROUP).agg(F.sum("n").alias("n"))})

    # A stream reads a table that is a single file only by a pattern, so the last letter of the path becomes one.
    path = path.rstrip("/")
    docs = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max(1, files)).parquet(f"{path[:-1]}[{path[-1]}]")
    changes = mask_changes(docs, labels, first.first()["buckets"])
    query = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query.foreachBatch(commit).start().awaitTermination()
    counts = [store.read("changes", v) for v in store.versions() if v]
    if not counts:
        return spark.createDataFrame([], CHANGES)
    together = counts[0]
    for other in counts[1:]:
        together = together.unionByName(other)
    return together.groupBy(*_GROUP).agg(F.sum("n").alias("n")).filter("n != 0")


def order_figures(masks: DataFrame) -> DataFrame:
    """``part, filter_order, step`` and the figures of that step, for all orders of the filters.

    ``kept`` counts documents left after the step, ``removed`` those that it takes out, ``redundant`` those that fail
    its filter but were gone, ``unique_fails`` those that fail no other. ``good_lost`` and ``toxic_lost`` are labelled
    documents among the removed. ``shapley`` is the filter's ``removed`` summed over all orders.
    """
    parts = masks.groupBy("part").agg(F.collect_list(F.struct("mask", "quality", "toxic", "n")).alias("masks"))  # at most 128 each
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = parts.select("part", "masks", F.explode(orders).alias("filter_order")).select(
        "part", "masks", "filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")
    )
    bit = F.expr(f"shiftleft(1, locate(substr(filter_order, step, 1), '{FILTERS}') - 1)")
    before = F.expr(f"aggregate(sequence(0, step - 1), 0, (m, i) -> m | if(i = 0, 0, shiftleft(1, locate(substr(filter_order, i, 1), '{FILTERS}') - 1)))")
    steps = steps.withColumns({"bit": bit, "before": before})

    def total(which, n=lambda m: m["n"]) -> Column:
        return F.aggregate(F.filter("masks", which), F.lit(0).cast("long"), lambda acc, m: acc + n(m))

    def fails(m: Column) -> Column:
        return m["mask"].bitwiseAND(F.col("bit")) != 0

    def gone(m: Column) -> Column:
        return m["mask"].bitwiseAND(F.col("before")) != 0

    # Of the filters that a document fails, each comes first in an equal share of all orders.
    return steps.select(
        "part", "filter_order", "step",
        total(lambda m: ~gone(m) & ~fails(m)).alias("kept"),
        total(lambda m: ~gone(m) & fails(m)).alias("removed"),
        total(lambda m: gone(m) & fails(m)).alias("redundant"),
        total(lambda m: m["mask"] == F.col("bit")).alias("unique_fails"),
        total(lambda m: ~gone(m) & fails(m) & (m["quality"] == 1)).alias("good_lost"),
        total(lambda m: ~gone(m) & fails(m) & (m["toxic"] == 1)).alias("toxic_lost"),
        total(fails, lambda m: (m["n"] * _WHOLE / F.bit_count(m["mask"])).cast("long")).alias("shapley"),
    )


def audit_filters(spark: SparkSession, path: str, labels: DataFrame) -> DataFrame:
    """The figures of every filter order for the documents at ``path``; see :func:`order_figures`."""
    run = new_run_dir(spark, "filter-audit")
    return order_figures(count_masks(spark, path, labels, VersionedStore(spark, f"{run}/counts"), f"{run}/stream"))
