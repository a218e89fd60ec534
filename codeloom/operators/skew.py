"""Joins whose output explodes on a few keys, with every hot key split over several tasks.

A graph hub joined with its own neighbour list (or with every search that reaches it) emits
``left rows x right rows`` for one key. The inputs of that key are small, so adaptive execution does
not see a skewed partition, yet one task would emit all of the output. Here the left rows of such a key
are dealt into buckets by a hash, and the right rows are copied into every bucket, so each task emits at
most about ``max_output`` rows for the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_OUTPUT = 10_000_000


def hot_keys(left: DataFrame, right: DataFrame, key: str, max_output: int = MAX_OUTPUT) -> DataFrame:
    """``(key, buckets)`` for keys whose join output exceeds ``max_output`` rows.

    Such a key has more than ``sqrt(max_output)`` rows on one side, so there are at most
    ``(|left| + |right|) / sqrt(max_output)`` of them: a small table, safe to broadcast.
    """
    nl = left.groupBy(key).agg(F.count(F.lit(1)).alias("_nl"))
    nr = right.groupBy(key).agg(F.count(F.lit(1)).alias("_nr"))
    both = nl.join(nr, key)
    return both.where(F.col("_nl") * F.col("_nr") > max_output).select(
        key, F.ceil(F.col("_nl") * F.col("_nr") / F.lit(max_output)).cast("int").alias("_buckets")
    )


def spread_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: Sequence[str],
    max_output: int = MAX_OUTPUT,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Inner join on ``key``; the left rows of a hot key are split by a hash of ``spread_by``.

    ``hot`` may pass a precomputed ``(key, _buckets)`` table, such as one from :func:`hot_keys`.
    """
    hot = F.broadcast(hot_keys(left, right, key, max_output) if hot is None else hot)
    bucket = F.when(F.col("_buckets").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*spread_by), F.col("_buckets")).cast("int")
    )
    dealt = left.join(hot, key, "left").withColumn("_bucket", bucket).drop("_buckets")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1))
    copied = right.join(hot, key, "left").withColumn("_bucket", copies).drop("_buckets")
    return dealt.join(copied, [key, "_bucket"]).drop("_bucket")
