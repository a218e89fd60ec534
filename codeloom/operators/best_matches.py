"""The best matches of each set of items among many others, without a row for every pair.

Both sides are dealt to blocks, and one task compares one block with another. It keeps the scores of one set at a time
and hands on only the best, so memory and disk hold sets and results, never pairs. Every pair that shares an item is
scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most items and most sets of a block, on average.
BLOCK_ITEMS = 500_000
BLOCK_SETS = 30_000

_FOUND = pa.schema([("id", pa.string()), ("match", pa.string()), ("common", pa.int64()), ("score", pa.float64())])


def _highest(score: np.ndarray, floor: float, n: int) -> np.ndarray:
    """The places of the ``n`` highest scores above ``floor``; of equal ones the first."""
    bound = floor
    if len(score) > 100 * n:
        bound = np.partition(score[:: len(score) // (20 * n)], -n)[-n]  # n scores are at least as high, so no lower one is needed
    places = np.flatnonzero(score >= bound if bound > floor else score > floor)
    return places[np.argsort(-score[places], kind="stable")[:n]]


def _compare(left: pa.Table, right: pa.Table, n: int, weighted: bool) -> pa.Table:
    """The ``n`` best rows of ``right`` for each row of ``left``."""
    right = right.sort_by("match").combine_chunks()
    left = left.combine_chunks()
    size = pc.list_value_length(right["items"]).to_numpy().astype(np.int64)
    held = pc.list_flatten(right["items"]).combine_chunks().dictionary_encode()
    codes = held.indices.to_numpy(zero_copy_only=False)
    by_item = np.argsort(codes, kind="stable")
    holders = np.repeat(np.arange(len(size)), size)[by_item]
    weights = pc.list_flatten(right["weights"]).to_numpy()[by_item] if weighted else None
    ends = np.searchsorted(codes[by_item], np.arange(len(held.dictionary) + 1))
    everywhere = {}  # items of many sets: adding a whole row is faster than adding at places
    for item in np.flatnonzero(np.diff(ends) * 20 > len(size)):
        everywhere[item] = np.zeros(len(size), np.int32)
        everywhere[item][holders[ends[item] : ends[item + 1]]] = 1

    def indexed(column: str, values: pa.Array) -> list[np.ndarray]:
        """For each row of ``left``, where its elements are in ``values``; others are left out."""
        at = pc.index_in(pc.list_flatten(left[column]), values).to_numpy()
        rows = np.split(at, np.cumsum(pc.list_value_length(left[column]).to_numpy())[:-1])
        return [r[~np.isnan(r)].astype(np.int64) for r in rows]

    own_size = pc.list_value_length(left["items"]).to_numpy()
    ids, found, shared, scores = [], [], [], []
    for row, (items, skipped) in enumerate(zip(indexed("items", held.dictionary), indexed("skip", right["match"].combine_chunks()), strict=True)):
        common = np.zeros(len(size), np.int32)
        total = np.zeros(len(size)) if weighted else None
        for item in items:
            at = slice(ends[item], ends[item + 1])
            if item in everywhere:
                common += everywhere[item]
            else:
                common[holders[at]] += 1
            if weighted:
                total[holders[at]] += weights[at]
        common[skipped] = 0
        if weighted:
            score = total
            best = _highest(np.where(common > 0, np.round(score, 9), -np.inf), -np.inf, n)
        else:
            score = common / (own_size[row] + size - common)
            best = _highest(score, 0.0, n)
        ids.append(np.full(len(best), row))
        found.append(best)
        shared.append(common[best])
        scores.append(score[best])
    return pa.table({
        "id": left["id"].take(pa.array(np.concatenate(ids))), "match": right["match"].take(pa.array(np.concatenate(found))),
        "common": np.concatenate(shared).astype(np.int64), "score": np.concatenate(scores),
    })


def _blocks(sets: DataFrame) -> int:
    held = sets.agg(F.count(F.lit(1)).alias("sets"), F.coalesce(F.sum(F.size("items")), F.lit(0)).alias("items")).first()
    return 1 + max(held["sets"] // BLOCK_SETS, held["items"] // BLOCK_ITEMS)


def best_matches(left: DataFrame, right: DataFrame, n: int) -> DataFrame:
    """``id, match, common, score``: for each set of ``left`` the ``n`` best of every block of ``right``.

    ``left`` has ``id, items, skip``, where ``skip`` lists matches that don't count. ``right`` has ``match, items`` and
    perhaps ``weights``, one for each item. Items are distinct within a set. The score is the sum of the weights of
    shared items, compared to nine places, or without weights the Jaccard similarity. Of equal scores, the first match
    by name comes first. The ``n`` best of all blocks together are among the rows returned.
    """
    weighted = "weights" in right.columns
    lefts, rights = max(_blocks(left), left.sparkSession.sparkContext.defaultParallelism), _blocks(right)
    tasks = lefts * rights

    def dealt(sets: DataFrame, key: str, own: int, others: int, task: str) -> DataFrame:
        copies = sets.select(*[F.col(c).alias(c) for c in sets.columns], F.pmod(F.xxhash64(key), F.lit(own)).alias("own"), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other"))
        return copies.withColumn("task", F.expr(task)).drop("own", "other").repartition(tasks, "task")

    a = dealt(left, "id", lefts, rights, f"own * {rights} + other")
    b = dealt(right, "match", rights, lefts, f"other * {rights} + own")

    def compare(a: pa.Table, b: pa.Table) -> pa.Table:
        return _compare(a, b, n, weighted) if len(a) and len(b) else _FOUND.empty_table()

    return a.groupBy("task").cogroup(b.groupBy("task")).applyInArrow(compare, "id string, match string, common long, score double")
