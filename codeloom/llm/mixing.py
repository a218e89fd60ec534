"""Mixing sources to target weights by capped water-filling, in DataFrame expressions only.

Every source gets a share of the corpus in proportion to its weight. A source may be repeated at most
``epochs`` times, so its target is clamped there, and what it can't take flows to the others by weight.
Sorting the sources by capacity per weight gives that water level in closed form: those below it are full,
the others share the rest.

A document of a source whose target is ``r`` times its size is taken ``floor(r)`` times, and once more with
probability ``r - floor(r)``. That last choice is a seeded hash of the document's id. Of ``DRAWS`` seeded
draws, each source uses the one whose size comes nearest its target. This needs one sum per draw instead
of a sort, so a source that holds a third of all rows costs no more than its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from codeloom.workspace import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
DRAWS = 64
_UNIT = 1 << 30


def source_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source, weight``: weights dealt in turn to the distinct sources by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    at = (F.row_number().over(order) - 1) % len(cycle)
    return sources.select("source").distinct().select(
        "source", F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), at + 1).alias("weight")
    )


def water_fill(sources: DataFrame, epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``: shares of the total size, none over ``epochs`` times its own.

    Sources with a null or non-positive weight get 0. If all sources are full before the total is reached
    (possible with ``epochs`` below 1 or with zero weights), every weighted source stays at its cap.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0)
    cap = F.when(weight > 0, F.col("source_size") * F.lit(float(epochs))).otherwise(0.0)
    level = F.when(weight > 0, cap / weight)
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("_level").asc_nulls_last(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = (
        sources.withColumns({"_weight": weight, "_cap": cap, "_level": level})
        .withColumn("_total", F.sum("source_size").over(everything))
        .withColumn("_left", F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_share", F.col("_left") / F.nullif(F.sum("_weight").over(onwards), F.lit(0.0)))
        # The first source that its share doesn't fill sets the level; shares only fall after it.
        .withColumn("_water", F.max(F.when(F.col("_share") <= F.col("_level"), F.col("_share"))).over(everything))
    )
    target = F.least(F.col("_cap"), F.col("_weight") * F.coalesce(F.col("_water"), F.col("_level"), F.lit(0.0)))
    return filled.withColumn("target", target).drop("_weight", "_cap", "_level", "_total", "_left", "_share", "_water")


def _drawn(draw: Column | int, seed: int, rate: Column) -> Column:
    """Whether a document's fractional repetition falls within ``rate`` in one seeded draw."""
    spot = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed), F.lit(draw) if isinstance(draw, int) else draw), F.lit(_UNIT))
    return spot < (rate - F.floor(rate)) * _UNIT


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return rows.alias("d").join(sources.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))


def _repeats(seed: int) -> Column:
    return (F.floor("rate") + _drawn(F.col("draw"), seed, F.col("rate")).cast("int")).cast("int")


def _plan(sized: DataFrame, weights: DataFrame | None, epochs: float, seed: int) -> DataFrame:
    """Per source: ``source_size``, ``target``, how often its documents are taken (``rate``) and the best ``draw``."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = source_weights(sizes) if weights is None else weights.select("source", "weight")
    joined = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
    targets = water_fill(joined.select("s.source", "source_size", "weight"), epochs)
    targets = targets.withColumn("rate", F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)))
    rate = F.col("rate")
    drawn = _with_source(sized, targets).groupBy("t.source").agg(
        *[F.sum(F.when(_drawn(i, seed, rate), F.col("size")).otherwise(0)).alias(f"d{i}") for i in range(DRAWS)]
    )
    misses = F.array(*[
        F.struct(F.abs(F.col(f"d{i}") - (rate - F.floor(rate)) * F.col("source_size")).alias("miss"), F.lit(i).alias("draw"))
        for i in range(DRAWS)
    ])
    return (
        targets.alias("t").join(drawn.alias("n"), F.col("t.source").eqNullSafe(F.col("n.source")))
        .select("t.source", "source_size", "target", "rate", F.array_min(misses)["draw"].alias("draw"))
    )


def _sized(docs: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return cut_lineage(docs.select("doc_id", "source", size.alias("size")))  # read by several steps


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` needs ``doc_id, text, source``; ``weights`` has ``source, weight`` and defaults to 1, 2, 3 in
    turn. A document's size is its number of words, 0 for a null text. Returns ``doc_id, size, source_size,
    target, repeats`` with one row per row of ``docs``. Null is a source of its own. Rows that share a
    doc_id share their draw. An empty table gives an empty result; other columns are ignored.
    """
    sized = _sized(docs)
    return _with_source(sized, _plan(sized, weights, epochs, seed)).select(
        "d.doc_id", "size", "source_size", "target", _repeats(seed).alias("repeats")
    )


def take_mix(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`mix_sources` says, with the same columns."""
    plan = cut_lineage(_plan(_sized(docs), weights, epochs, seed))
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"))
    taken = _with_source(rows, plan).select("row", _repeats(seed).alias("repeats")).filter("repeats > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("repeats")))).select("row.*")
