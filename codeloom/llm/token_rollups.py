"""Token totals by source, language and tokenizer version, kept up to date by batches of changes.

A batch says which documents came, went or were counted anew. It is summed to signed differences per group
and committed once under its number, so the cost of a batch follows its own size and a repeated batch changes
nothing. The totals are the sum of all committed differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.llm.tokens import encoder
from codeloom.llm.words import slices
from codeloom.sources.snapshots import VersionedStore

GROUP = ("source", "lang", "tokenizer")
DELTA = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer_file: str, tokenizer: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens`` for every row of ``docs``; a null text has no tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(3).to_pylist()
            sizes = [len(ids) // 4 for a, b in slices([len(t or "") for t in texts]) for ids in encoder(tokenizer_file).encode(texts[a:b])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sizes, pa.int64())], ["doc_id", "source", "lang", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"), "text")
    counted = rows.mapInArrow(count, "doc_id long, source string, lang string, tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), "tokens")


def commit_changes(store: VersionedStore, batch: int, changes: DataFrame) -> bool:
    """Add one batch to the totals; False if it was committed before.

    ``changes`` has ``source, lang, tokenizer, change, tokens, old_tokens``. ``change`` is ``insert``,
    ``delete`` (of a document that had ``tokens``) or ``revise`` (from ``old_tokens`` to ``tokens``). Null
    counts are 0 and null groups are groups of their own. Any other ``change`` raises an error.
    """
    if batch in store.versions():
        return False
    wrong = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null"))))
    sign = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).when(F.col("change") == "revise", 0).otherwise(wrong.cast("int"))
    tokens, old = F.coalesce("tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    signed = changes.select(*GROUP, sign.alias("documents"), F.when(F.col("change") == "revise", tokens - old).otherwise(tokens * sign).alias("tokens"))
    delta = signed.groupBy(*GROUP).agg(F.sum("documents").cast("long").alias("documents"), F.sum("tokens").cast("long").alias("tokens"))
    store.commit(batch, {"delta": delta})
    return True


def token_totals(store: VersionedStore) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches, without groups that have emptied."""
    return (
        store.read_log("delta", DELTA).groupBy(*GROUP)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .filter("documents != 0 or tokens != 0")
    )
