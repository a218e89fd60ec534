"""The most similar sets of other owners, by Jaccard similarity, without a row for every pair.

Owners with equal sets are measured once. Sets are compared block by block, and only the best matches are written. Where
most sets have many close matches, levels of high similarity can be searched first: few shared items can rule a pair out
there, and a set drops out once it has enough matches, since all others score less. No match is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeloom.operators.best_matches import best_matches
from codeloom.operators.skew import spread_join
from codeloom.workspace import cut_lineage

#: Least similarities of the search, from the first level to the last, which compares all blocks.
LEVELS = (0.0,)


def _ranked(rows: DataFrame, key: str, n: int, *order: Column) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= n)


def _scored(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, common, score`` for distinct pairs of set ids."""
    left = sets.select(F.col("set_id").alias("a"), F.col("items").alias("items_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("items").alias("items_b"))
    common = F.size(F.array_intersect("items_a", "items_b"))
    both = pairs.join(left, "a").join(right, "b").withColumn("common", common.cast("long"))
    return both.select("a", "b", "common", (F.col("common") / (F.size("items_a") + F.size("items_b") - F.col("common"))).alias("score"))


def _pairs_from(items: DataFrame, pending: DataFrame, least: float) -> DataFrame:
    """``a, b``: every pair of a pending set and another that can reach a score of ``least``, and few others.

    Items are in an order common to all sets, rare ones first. The first item that two sets share must leave enough
    places behind it in both for all that they have to share. The most frequent items come last, so they bring
    together only sets that hold little else.
    """
    prefix = items.where(F.col("place") <= F.col("size") - F.ceil(F.lit(least - 1e-9) * F.col("size")) + 1)
    a, b = (prefix.select("item", F.col("set_id").alias(x), F.col("place").alias(f"place_{x}"), F.col("size").alias(f"size_{x}")) for x in "ab")
    shared = F.lit(least / (1 + least) - 1e-9) * (F.col("size_a") + F.col("size_b"))
    left = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b")) + 1
    mine = a.join(pending.select(F.col("set_id").alias("a")), "a", "left_semi")
    return spread_join(mine, b, "item", ["a"]).where((F.col("a") != F.col("b")) & (left >= shared)).select("a", "b").distinct()


def most_similar(owned: DataFrame, n: int = 10, levels: Sequence[float] = LEVELS) -> DataFrame:
    """``owner, rank, similar, common, score`` from distinct ``owner, item`` rows.

    Matches share at least one item and are ordered by score, then name. Owners without a match have no rows. The
    last of ``levels`` must be 0.
    """
    owners = cut_lineage(owned.where("owner is not null").groupBy("owner").agg(F.sort_array(F.collect_list("item")).alias("items")).withColumn(
        "digest", F.sha2(F.to_json("items"), 256)
    ))
    # A set is called after its first owner, so sets in order of name have their owners' names in order, too.
    sets = cut_lineage(owners.groupBy("digest").agg(F.first("items").alias("items"), F.min("owner").alias("set_id")))
    owners = owners.select("owner", "digest").join(sets.select("digest", "set_id"), "digest").select("owner", "set_id")
    items = sets.select("set_id", F.size("items").alias("size"), F.explode("items").alias("item"))
    held = items.groupBy("item").agg(F.count(F.lit(1)).alias("held"))
    rare_first = Window.partitionBy("set_id").orderBy("held", "item")
    items = cut_lineage(items.join(held, "item").select("set_id", "size", "item", F.row_number().over(rare_first).alias("place")))

    best_first = [F.desc("score"), F.col("b")]
    pending, found = sets.select("set_id"), []
    for least in levels[:-1]:
        near = _scored(_pairs_from(items, pending, least), sets).where(F.col("score") >= least)
        near = cut_lineage(near.withColumn("matches", F.row_number().over(Window.partitionBy("a").orderBy(*best_first))).where(F.col("matches") <= n))
        done = near.where(F.col("matches") == n).select(F.col("a").alias("set_id"))
        found.append(near.drop("matches").join(done.select(F.col("set_id").alias("a")), "a", "left_semi"))
        pending = cut_lineage(pending.join(done, "set_id", "left_anti"))
    left = sets.join(pending, "set_id").select(F.col("set_id").alias("id"), "items", F.array("set_id").alias("skip"))
    rest = best_matches(left, sets.select(F.col("set_id").alias("match"), "items"), n).toDF("a", "b", "common", "score")
    near = reduce(DataFrame.unionByName, [*found, _ranked(rest, "a", n, *best_first).drop("rank")])

    # Only the first names of a set can be among anybody's n best; one more, as an owner isn't its own match.
    names = cut_lineage(_ranked(owners.withColumnRenamed("owner", "similar"), "set_id", n + 1, F.col("similar")))
    order = [F.desc("score"), F.col("similar")]
    others = near.join(names.select(F.col("set_id").alias("b"), "similar"), "b").select("a", "similar", "common", "score")
    best = _ranked(others, "a", n, *order).drop("rank")
    same = names.join(sets, "set_id").select(F.col("set_id").alias("a"), "similar", F.size("items").cast("long").alias("common"), F.lit(1.0).alias("score"))
    matches = owners.withColumnRenamed("set_id", "a").join(best.unionByName(same), "a").where("owner != similar")
    return _ranked(matches, "owner", n, *order).select("owner", F.col("rank").cast("int").alias("rank"), "similar", "common", "score")
