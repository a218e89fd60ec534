"""Items that an owner lacks but would likely take up, learned from what all owners hold together."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codeloom.operators.ranking import numbered
from codeloom.workspace import cut_lineage


def _best(scored: DataFrame, owned: DataFrame, n: int) -> DataFrame:
    """The first ``n`` items by score that an owner does not hold yet."""
    order = Window.partitionBy("owner").orderBy(F.desc("score"), "item")
    new = scored.join(owned, ["owner", "item"], "left_anti").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return new.select("owner", F.col("rank").cast("int").alias("rank"), "item", "score")


def suggest(owned: DataFrame, n: int = 10, factors: int = 16, weight: float = 10.0, seed: int = 1) -> DataFrame:
    """``owner, rank, item, score``: up to ``n`` items for each owner, by implicit matrix factorisation (Hu et al., 2008).

    ``owned`` has distinct ``owner, item``. An owner of ``s`` items needs its ``n + s`` best to be sure of ``n`` new
    ones, so owners are asked for in classes of like size and the answers grow with the input.
    """
    owned = cut_lineage(owned)
    sizes = owned.groupBy("owner").agg(F.count(F.lit(1)).alias("size"))
    owners = cut_lineage(numbered(sizes, F.col("owner")).select("owner", "size", F.col("rank").cast("int").alias("o")))
    items = cut_lineage(numbered(owned.select("item").distinct(), F.col("item")).select("item", F.col("rank").cast("int").alias("i")))
    known = cut_lineage(owned.join(owners, "owner").join(items, "item").select("o", "i", F.lit(1.0).alias("held")))
    als = ALS(rank=factors, maxIter=12, regParam=0.05, alpha=weight, implicitPrefs=True, userCol="o", itemCol="i", ratingCol="held", seed=seed)
    classes = [r["c"] for r in owners.select(F.ceil(F.log2("size")).cast("int").alias("c")).distinct().collect()]  # a few dozen at most
    if not classes:
        return owned.select("owner", F.lit(1).alias("rank"), "item", F.lit(0.0).alias("score"))
    model = als.fit(known)
    found = [
        model.recommendForUserSubset(owners.where(F.ceil(F.log2("size")) == c).select("o"), n + 2**c).select("o", F.inline("recommendations"))
        for c in sorted(classes)
    ]
    scored = reduce(DataFrame.unionByName, found).join(owners, "o").join(items, "i")
    return _best(scored.select("owner", "item", F.col("rating").cast("double").alias("score")), owned, n)


def suggest_popular(owned: DataFrame, n: int = 10) -> DataFrame:
    """As :func:`suggest`, but the items that most owners hold."""
    ranked = numbered(owned.groupBy("item").agg(F.count(F.lit(1)).alias("score")), F.desc("score"), F.col("item"))
    wanted = owned.groupBy("owner").agg(F.count(F.lit(1)).alias("size")).select("owner", F.explode(F.sequence(F.lit(1), F.col("size") + n)).alias("place"))
    return _best(wanted.join(ranked, F.col("place") == F.col("rank")).select("owner", "item", "score"), owned, n)


def held_out_hits(owned: DataFrame, n: int = 10, seed: int = 1) -> DataFrame:
    """``method, owners, hits``: how often each method finds an item that was taken from its owner.

    One item, drawn by a seeded hash, is taken from every owner of two or more; both methods see only what is left.
    """
    drawn = Window.partitionBy("owner").orderBy(F.xxhash64("owner", "item", F.lit(seed)), "item")
    marked = cut_lineage(owned.select("owner", "item", F.row_number().over(drawn).alias("r"), F.count(F.lit(1)).over(Window.partitionBy("owner")).alias("n")))
    taken, left = marked.where("r = 1 and n > 1").select("owner", "item"), marked.where("r > 1 or n = 1").select("owner", "item")
    both = suggest(left, n).withColumn("method", F.lit("learned")).unionByName(suggest_popular(left, n).withColumn("method", F.lit("popular")))
    found = both.join(taken, ["owner", "item"], "left_semi").groupBy("method").agg(F.count(F.lit(1)).alias("hits"))
    methods = F.explode(F.array(F.lit("learned"), F.lit("popular"))).alias("method")
    return taken.agg(F.count(F.lit(1)).alias("owners")).select(methods, "owners").join(found, "method", "left").select("method", "owners", F.coalesce("hits", F.lit(0)).alias("hits"))
