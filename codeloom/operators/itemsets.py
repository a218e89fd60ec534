"""Rules between sets of packages that occur together in many files."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.operators.cooccurrence import MIN_PAIR_COUNT
from codeloom.workspace import cut_lineage


def package_set_rules(baskets: DataFrame, min_share: float = 0.005, min_count: int = MIN_PAIR_COUNT) -> DataFrame:
    """Which package completes which set: ``antecedent, consequent, count, confidence, lift``.

    A set of three or more packages counts when at least ``min_count`` baskets and ``min_share`` of all non-empty
    baskets hold it. Every part of such a set is at least as frequent, so the counts for confidence and lift are
    among the sets found. Spark's parallel FP-growth splits the work by package.
    """
    baskets = cut_lineage(baskets.where(F.size("packages") > 0).select("packages"))
    n = baskets.count()
    # Rounded first, so that a share such as 0.005 of 600 doesn't come out just above 3.
    least = max(min_count, math.ceil(round(min_share * n, 6)))
    support = min(1.0, (least - 0.5) / max(n, 1))  # half a basket below the limit, clear of rounding
    found = FPGrowth(itemsCol="packages", minSupport=support).fit(baskets).freqItemsets
    sets = cut_lineage(found.where(F.col("freq") >= least).select(F.sort_array("items").alias("items"), "freq"))
    rules = sets.where(F.size("items") > 2).select("items", F.col("freq").alias("count"), F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    parts = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("with_antecedent"))
    singles = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("with_consequent"))
    confidence = F.col("count") / F.col("with_antecedent")
    return rules.join(parts, "antecedent").join(singles, "consequent").select(
        "antecedent", "consequent", "count", confidence.alias("confidence"), (confidence * n / F.col("with_consequent")).alias("lift")
    )
