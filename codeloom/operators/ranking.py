"""Positions in a total order over tables of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeloom.workspace import cut_lineage


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``rank`` 1..n in ``order``.

    A distributed sort deals the rows to ranges. Each range is numbered on its own and moved up by the size of those
    before it, so no task sees all rows; only the sizes, one per range, meet in one place.
    """
    ranges = cut_lineage(df.orderBy(*order).withColumn("range", F.spark_partition_id()))
    sizes = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("range")) - F.col("size")
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    numbers = ranges.withColumn("within", within).join(sizes.select("range", before.alias("before")), "range")
    return numbers.withColumn("rank", F.col("within") + F.col("before")).drop("range", "within", "before")


def exact_quantiles(df: DataFrame, value: Column, probs: Sequence[float]) -> list[float] | None:
    """Interpolated quantiles of the non-null values; None if there are none."""
    values = cut_lineage(numbered(df.select(value.alias("v")).where(F.col("v").isNotNull()), F.col("v")))
    n = values.count()
    if not n:
        return None
    places = [p * (n - 1) for p in probs]
    wanted = sorted({f(p) + 1 for p in places for f in (math.floor, math.ceil)})
    at = {r["rank"]: r["v"] for r in values.where(F.col("rank").isin(wanted)).collect()}
    return [
        at[math.floor(p) + 1] if p == math.floor(p)
        else (math.ceil(p) - p) * at[math.floor(p) + 1] + (p - math.floor(p)) * at[math.ceil(p) + 1]
        for p in places
    ]
