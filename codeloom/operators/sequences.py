"""Sequences in which owners take up items, found level by level from the frequent ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.operators.skew import spread_join
from codeloom.workspace import cut_lineage


def adoption_orders(adopted: DataFrame, min_owners: int = 6, min_percent: int = 1) -> DataFrame:
    """``sequence, owners, confidence`` for every order of two or more items that enough owners follow.

    ``adopted`` has ``owner, item, date`` once per owner and item. An owner follows a sequence if each item comes on a
    later date than the one before, whatever else comes between. Enough are ``min_owners`` and ``min_percent`` % of
    all owners. ``confidence`` is the share of those following the sequence without its last item.

    A sequence can't have more followers than its beginning. So only frequent ones are carried on, each with its
    followers and the date they reached it, and joined with what these took up afterwards.
    """
    adopted = cut_lineage(adopted)
    total = adopted.select("owner").distinct().count()
    enough = (F.col("owners") >= min_owners) & (100 * F.col("owners") >= min_percent * total)
    frequent = adopted.groupBy("item").agg(F.count(F.lit(1)).alias("owners")).where(enough)
    items = cut_lineage(adopted.join(frequent, "item"))
    followed = items.select("owner", F.array("item").alias("sequence"), "date", "owners")
    later = items.select("owner", "item", F.col("date").alias("next"))
    found = items.sparkSession.createDataFrame([], f"sequence array<{items.schema['item'].dataType.simpleString()}>, owners bigint, confidence double")
    while True:
        steps = spread_join(followed.withColumnRenamed("owners", "before"), later, "owner", ["sequence"]).where("next > date").select(
            "owner", F.concat("sequence", F.array("item")).alias("sequence"), F.col("next").alias("date"), "before"
        )
        steps = cut_lineage(steps)
        counts = steps.groupBy("sequence").agg(F.count(F.lit(1)).alias("owners"), F.first("before").alias("before")).where(enough)
        level = cut_lineage(counts.select("sequence", "owners", (F.col("owners") / F.col("before")).alias("confidence")))
        if level.isEmpty():
            return found
        found = found.unionByName(level)
        followed = cut_lineage(steps.select("owner", "sequence", "date").join(level.select("sequence", "owners"), "sequence"))
