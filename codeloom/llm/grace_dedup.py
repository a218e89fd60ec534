"""Exact duplicates by Grace hash partitioning and comparison of whole texts.

Texts are dealt to buckets by a hash. The size of each bucket is known before any text moves: one whose
distinct texts don't fit a table in memory is dealt again by another hash, until all fit. One task then streams a bucket through a table keyed by the text
itself. That table is a Python dict: open addressing, and keys with equal hashes are compared in full.
Spark's shuffle files take the part of the spill files, so a lost executor only repeats its own buckets.

Before the first shuffle, each scan task merges the copies among its own rows. A text that a third of all
rows share then reaches its bucket once per task instead of once per row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codeloom.workspace import cut_lineage

_HELD_BYTES = 16 << 20
_NULL = "text is null"


def _length(row: dict | None) -> int:
    return sum(len(v) for v in row.values() if isinstance(v, str | bytes)) if row else 0


def _merge(batches: Iterator[pa.RecordBatch], held_bytes: int | None) -> Iterator[pa.RecordBatch]:
    """Merge rows of equal text; hand on what was gathered whenever it passes ``held_bytes``.

    The columns are ``text, keep_id, group_size`` and, where rows are carried along, ``row``.
    """
    table: dict[str, tuple[int | None, int, dict | None]] = {}
    held = 0

    def drain(schema: pa.Schema) -> pa.RecordBatch:
        columns = [table, *zip(*table.values(), strict=True)][: len(schema)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    schema = None
    for batch in batches:
        schema = batch.schema
        columns = [c.to_pylist() for c in batch.columns]
        for text, doc_id, size, row in zip(*columns, *[[None] * len(batch)] * (4 - len(columns)), strict=True):
            if text in table:
                other, others, kept = table[text]
                if doc_id is None or (other is not None and other >= doc_id):
                    doc_id, row = other, kept
                table[text] = (doc_id, others + size, row)
            else:
                table[text] = (doc_id, size, row)
                held += len(text) + _length(row)
        if held_bytes is not None and held > held_bytes:
            yield drain(schema)
            table, held = {}, 0
    if table:
        yield drain(schema)


def _merge_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merge(batches, _HELD_BYTES)


def _merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merge(batches, None)


def _deal(sizes: DataFrame, bucket_bytes: int, least: int = 1, level: int = 0, first: int = 0) -> tuple[Column, int]:
    """The bucket of a text by its hash ``h``, and the end of the bucket numbers.

    ``sizes`` has ``h, bytes`` once per distinct text. Buckets that are too large and hold more than one text
    are dealt again with the next level's hash.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    n = max(least, 2 * total // bucket_bytes + 1)
    bucket = F.pmod(F.xxhash64("h", F.lit(level)), F.lit(n)) + first
    held = sizes.groupBy(bucket.alias("bucket")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("texts"))
    large = [r["bucket"] for r in held.filter((F.col("bytes") > bucket_bytes) & (F.col("texts") > 1)).collect()]
    if not large:
        return bucket, first + n
    deeper, end = _deal(sizes.filter(bucket.isin(large)), bucket_bytes, 2, level + 1, first + n)
    return F.when(bucket.isin(large), deeper).otherwise(bucket), end


def distinct_texts(docs: DataFrame, bucket_bytes: int = 64 << 20, carried: Sequence[str] = ()) -> DataFrame:
    """``text, keep_id, group_size``: each distinct text once, its largest doc_id and its number of rows.

    The columns named in ``carried`` come along from the row with that doc_id, as the struct ``row``. Its field
    ``f0`` is the first of them, and so on.
    """
    text = F.coalesce("text", F.lit(""))
    row = [F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(carried)]).alias("row")] if carried else []
    rows = docs.select(text.alias("text"), F.col("doc_id").cast("long").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), *row)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
    long = [c for c in carried if c != "text" and isinstance(docs.schema[c].dataType, T.StringType | T.BinaryType)]
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in long), F.octet_length(text)).cast("long")
    sizes = cut_lineage(docs.select(F.xxhash64(text).alias("h"), size.alias("bytes")).groupBy("h").agg(F.max("bytes").alias("bytes")))
    bucket, n = _deal(sizes, bucket_bytes, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    merged = rows.mapInArrow(_merge_scan, schema).withColumn("h", F.xxhash64("text"))
    dealt = merged.withColumn("bucket", bucket.cast("int")).repartitionById(n, "bucket")
    return dealt.select(*rows.columns).mapInArrow(_merge_bucket, schema)


def copy_groups(docs: DataFrame, bucket_bytes: int = 64 << 20) -> DataFrame:
    """The group of equal texts of every document: ``doc_id, text_sha256, keep_id, group_size``.

    The row with the largest doc_id of a group is the one to keep. A null text counts as empty. A null
    doc_id is smaller than any other; rows that repeat a doc_id and its text share one fate. The digest
    only names the group when its members look up the result.
    """
    digest = F.sha2(F.col("text"), 256).alias("text_sha256")
    groups = distinct_texts(docs, bucket_bytes).select(digest, "keep_id", "group_size")
    members = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("doc_id", digest)
    return members.join(groups, "text_sha256").select("doc_id", "text_sha256", "keep_id", "group_size")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct text, that with the largest doc_id, with the same columns.

    Of rows that repeat both doc_id and text, any one stays. Null and empty texts are equal. The other columns
    travel with their text, so each text moves once.
    """
    others = [c for c in docs.columns if c != "text"]
    kept = distinct_texts(docs.withColumn(_NULL, F.col("text").isNull()), carried=[*others, _NULL])
    text = F.when(~F.col("row")[f"f{len(others)}"], F.col("text")).alias("text")
    return kept.select(*[text if c == "text" else F.col("row")[f"f{others.index(c)}"].alias(c) for c in docs.columns])
