"""Neighbourhoods, neighbour-set similarity and package recommendations on the co-occurrence graph.

The graph is an edge DataFrame with ``package1 < package2``. Most operators first build the two-way
adjacency, one row per direction, so per-vertex work becomes a shuffle on the source vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codeloom.operators.best_matches import best_matches
from codeloom.operators.similar_sets import most_similar
from codeloom.operators.skew import spread_join
from codeloom.workspace import cut_lineage

RANK_PLACES = 9


def adjacency(edges: DataFrame) -> DataFrame:
    """Both directions of every edge: ``src, dst, weight, count``."""
    cols = [c for c in ("weight", "count") if c in edges.columns]
    return edges.select(
        F.inline(
            F.array(
                F.struct(F.col("package1").alias("src"), F.col("package2").alias("dst"), *cols),
                F.struct(F.col("package2").alias("src"), F.col("package1").alias("dst"), *cols),
            )
        )
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Distinct neighbours per vertex."""
    return adjacency(edges.select("package1", "package2")).groupBy(F.col("src").alias("package")).agg(
        F.count(F.lit(1)).alias("degree")
    )


def edge_common_neighbors(edges: DataFrame) -> DataFrame:
    """``(package1, package2, common)`` for every edge, by triangle counting.

    Each edge points from the endpoint of lower (degree, name) to the higher one, so a vertex has at
    most about ``sqrt(2m)`` out-neighbours even when it is a hub; wedges are pairs of out-neighbours of
    one vertex and a wedge closed by an edge is a triangle (Suri and Vassilvitskii, 2011). Every
    triangle adds one common neighbour to each of its three edges. Cost is ``O(m^1.5)``.
    """
    pairs = edges.select("package1", "package2")
    deg = degrees(pairs)
    d1 = deg.select(F.col("package").alias("package1"), F.col("degree").alias("d1"))
    d2 = deg.select(F.col("package").alias("package2"), F.col("degree").alias("d2"))
    ranked = pairs.join(d1, "package1").join(d2, "package2")
    low_first = (F.col("d1") < F.col("d2")) | ((F.col("d1") == F.col("d2")) & (F.col("package1") < F.col("package2")))
    oriented = ranked.select(
        F.when(low_first, F.col("package1")).otherwise(F.col("package2")).alias("a"),
        F.when(low_first, F.col("package2")).otherwise(F.col("package1")).alias("b"),
    )
    left = oriented.select("a", F.col("b").alias("x"))
    right = oriented.select("a", F.col("b").alias("y"))
    wedges = left.join(right, "a").where(F.col("x") < F.col("y"))
    closing = pairs.select(F.col("package1").alias("x"), F.col("package2").alias("y"))
    triangles = wedges.join(closing, ["x", "y"], "left_semi")
    # Endpoints of each triangle edge, sorted by name.
    sides = triangles.select(
        F.inline(
            F.array(
                F.struct(F.least("a", "x").alias("package1"), F.greatest("a", "x").alias("package2")),
                F.struct(F.least("a", "y").alias("package1"), F.greatest("a", "y").alias("package2")),
                F.struct(F.col("x").alias("package1"), F.col("y").alias("package2")),
            )
        )
    )
    common = sides.groupBy("package1", "package2").agg(F.count(F.lit(1)).alias("common"))
    return pairs.join(common, ["package1", "package2"], "left").select(
        "package1", "package2", F.coalesce("common", F.lit(0)).cast("bigint").alias("common")
    )


def two_hop_common(edges: DataFrame) -> DataFrame:
    """``(u, v, common)`` for every unordered pair with at least one common neighbour.

    A sparse product of the adjacency with itself: the join on the middle vertex emits one row per
    wedge, and the count combines map-side before the shuffle on ``(u, v)``. A hub's large neighbour
    list is a skewed join key, which adaptive execution splits across tasks.
    """
    adj = adjacency(edges.select("package1", "package2"))
    left = adj.select(F.col("src").alias("w"), F.col("dst").alias("u"))
    right = adj.select(F.col("src").alias("w"), F.col("dst").alias("v"))
    wedges = spread_join(left, right, "w", ["u"]).where(F.col("u") < F.col("v"))
    return wedges.groupBy("u", "v").agg(F.count(F.lit(1)).alias("common"))


def common_neighbors(edges: DataFrame) -> DataFrame:
    """Pairs ``u < v`` that are adjacent or share a neighbour: ``common``, ``union`` and ``adjacent``."""
    common = two_hop_common(edges)
    linked = edges.select(F.col("package1").alias("u"), F.col("package2").alias("v"), F.lit(True).alias("adjacent"))
    pairs = common.join(linked, ["u", "v"], "full")
    deg = degrees(edges)
    du = deg.select(F.col("package").alias("u"), F.col("degree").alias("du"))
    dv = deg.select(F.col("package").alias("v"), F.col("degree").alias("dv"))
    out = pairs.join(du, "u").join(dv, "v")
    c = F.coalesce("common", F.lit(0)).cast("bigint")
    return out.select(
        "u", "v", c.alias("common"), (F.col("du") + F.col("dv") - c).cast("bigint").alias("union"),
        F.coalesce("adjacent", F.lit(False)).alias("adjacent"), "du", "dv",
    )


def jaccard_scores(pairs: DataFrame) -> DataFrame:
    """Closed and open Jaccard from ``common, adjacent, du, dv``.

    Closed sets count each vertex as its own neighbour: an adjacent pair scores ``(c + 2) / (du + dv - c)``
    and any other ``c / (du + dv + 2 - c)``. Open sets give ``c / (du + dv - c)``.
    """
    c, du, dv = F.col("common"), F.col("du"), F.col("dv")
    closed = F.when(F.col("adjacent"), (c + 2) / (du + dv - c)).otherwise(c / (du + dv + 2 - c))
    return pairs.withColumn("closed", closed.cast("double")).withColumn("open", (c / (du + dv - c)).cast("double"))


def jaccard_similarity(edges: DataFrame) -> DataFrame:
    """Closed and open neighbour-set Jaccard for pairs that are adjacent or share a neighbour."""
    return jaccard_scores(common_neighbors(edges)).select("u", "v", "closed", "open")


def edge_jaccard(edges: DataFrame) -> DataFrame:
    """Closed Jaccard of adjacent pairs only, from triangle counts (no two-hop expansion)."""
    common = edge_common_neighbors(edges)
    deg = degrees(edges)
    d1 = deg.select(F.col("package").alias("package1"), F.col("degree").alias("du"))
    d2 = deg.select(F.col("package").alias("package2"), F.col("degree").alias("dv"))
    scored = jaccard_scores(common.join(d1, "package1").join(d2, "package2").withColumn("adjacent", F.lit(True)))
    return scored.select("package1", "package2", F.col("closed").alias("jaccard"))


def top_n_per_seed(
    scored: DataFrame, n: int = 10, seed: str = "seed", item: str = "package", score: str = "score", round_output: bool = True
) -> DataFrame:
    """Rank items per seed by rounded score descending (nulls last), then name; keep ranks 1..n.

    Ranking on the score rounded to ``RANK_PLACES`` makes near-equal sums tie the same way whatever
    the summation order. ``round_output=False`` returns the unrounded score. The ``row_number`` filter
    lets Spark cut each seed to ``n`` rows before the shuffle.
    """
    rounded = F.round(score, RANK_PLACES)
    w = Window.partitionBy(seed).orderBy(rounded.desc_nulls_last(), F.col(item).asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    out = rounded.alias(score) if round_output else F.col(score)
    return ranked.select(seed, F.col("rank").cast("int").alias("rank"), item, out)


def restrict_seeds(adj: DataFrame, seeds) -> DataFrame:
    """Adjacency rows whose source is one of ``seeds`` (a list or a one-column DataFrame); None keeps all."""
    if seeds is None:
        return adj
    if isinstance(seeds, DataFrame):
        return adj.join(seeds.select(F.col(seeds.columns[0]).alias("src")).distinct(), "src", "left_semi")
    return adj.where(F.col("src").isin(sorted(set(seeds))))


def method_scores(edges: DataFrame, method: str, seeds=None) -> DataFrame:
    """``(seed, package, score)`` for every neighbour of each seed under ``method``."""
    if method in ("npmi", "count"):
        adj = restrict_seeds(adjacency(edges), seeds)
        col = "weight" if method == "npmi" else "count"
        return adj.select(F.col("src").alias("seed"), F.col("dst").alias("package"), F.col(col).cast("double").alias("score"))
    if method == "jaccard":
        jac = edge_jaccard(edges).select("package1", "package2", F.col("jaccard").alias("weight"))
        adj = restrict_seeds(adjacency(jac), seeds)
        return adj.select(F.col("src").alias("seed"), F.col("dst").alias("package"), F.col("weight").alias("score"))
    raise ValueError("method must be 'npmi', 'count' or 'jaccard'")


METHODS = ("jaccard", "npmi", "count")


def recommendation_scores(edges: DataFrame, seeds=None, n: int = 10) -> DataFrame:
    """Top ``n`` neighbours of each seed under every method: ``seed, method, rank, package, score``."""
    parts = [
        top_n_per_seed(method_scores(edges, m, seeds), n).withColumn("method", F.lit(m)) for m in METHODS
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("seed", "method", "rank", "package", "score")


def recommend_compare(edges: DataFrame, seeds=None, n: int = 10) -> DataFrame:
    """The three rankings side by side, aligned by rank: ``seed, rank, by_jaccard, by_npmi, by_count``."""
    scores = recommendation_scores(edges, seeds, n)
    wide = scores.groupBy("seed", "rank").pivot("method", list(METHODS)).agg(F.first("package"))
    return wide.select("seed", "rank", *[F.col(m).alias(f"by_{m}") for m in METHODS])


def lookup_recommendations(edges: DataFrame, seeds, n: int = 10) -> DataFrame:
    """The three rankings of :func:`recommend_compare` for a few requested packages, with their ``connections``.

    Work grows with the neighbours of the seeds, not with the graph: common neighbours are counted only between
    a seed and the packages next to it.
    """
    adj = adjacency(edges)
    own = restrict_seeds(adj, seeds).select(F.col("src").alias("seed"), F.col("dst").alias("package"), "weight", "count")
    reached = own.select("seed", "package").join(adj.select(F.col("src").alias("package"), F.col("dst").alias("via")), "package")
    closing = own.select("seed", F.col("package").alias("via"), F.lit(1).alias("shared"))
    around = reached.join(closing, ["seed", "via"], "left").groupBy("seed", "package").agg(
        F.count("shared").alias("common"), F.count(F.lit(1)).alias("dv")
    )
    connections = own.groupBy("seed").agg(F.count(F.lit(1)).alias("du"))
    scored = jaccard_scores(own.join(around, ["seed", "package"]).join(connections, "seed").withColumn("adjacent", F.lit(True)))
    methods = F.array(*[
        F.struct(F.lit(m).alias("method"), F.col(c).cast("double").alias("score"))
        for m, c in zip(METHODS, ("closed", "weight", "count"), strict=True)
    ])
    long = scored.select("seed", "package", F.col("du").alias("connections"), F.inline(methods))
    best_first = Window.partitionBy("seed", "method").orderBy(F.round("score", RANK_PLACES).desc_nulls_last(), F.col("package"))
    ranked = long.withColumn("rank", F.row_number().over(best_first).cast("int")).where(F.col("rank") <= n)
    wide = ranked.groupBy("seed", "rank", "connections").pivot("method", list(METHODS)).agg(F.first("package"))
    return wide.select("seed", "rank", *[F.col(m).alias(f"by_{m}") for m in METHODS], "connections")


def neighborhood(edges: DataFrame, seeds=None, order: int = 2) -> DataFrame:
    """Every vertex within ``order`` hops of each seed, with its shortest hop distance.

    Breadth-first rounds: the frontier joins the adjacency, and a left anti join against the rows
    already reached keeps only new vertices. Each round is one shuffle on the frontier vertex.
    """
    adj = adjacency(edges.select("package1", "package2")).select("src", "dst")
    reached = restrict_seeds(adj, seeds).select(F.col("src").alias("seed"), F.col("dst").alias("neighbor"), F.lit(1).alias("hops"))
    frontier = reached
    for hop in range(2, order + 1):
        step = (
            spread_join(frontier.select("seed", F.col("neighbor").alias("src")), adj, "src", ["seed"])
            .select("seed", F.col("dst").alias("neighbor"))
            .where(F.col("neighbor") != F.col("seed"))
            .distinct()
        )
        new = step.join(reached.select("seed", "neighbor"), ["seed", "neighbor"], "left_anti").withColumn("hops", F.lit(hop))
        reached = reached.unionByName(new)
        frontier = new
    return reached.select("seed", "neighbor", F.col("hops").cast("int"))


def recommend_by_jaccard_2hop(edges: DataFrame, n: int = 10) -> DataFrame:
    """For every vertex, the ``n`` vertices within two hops with the highest closed Jaccard.

    Two vertices are within two hops exactly if their neighbourhoods, themselves included, share a vertex.
    """
    near = adjacency(edges.select("package1", "package2")).select(F.col("src").alias("owner"), F.col("dst").alias("item"))
    found = most_similar(near.unionByName(near.select("owner", F.col("owner").alias("item")).distinct()), n)
    return found.select(F.col("owner").alias("seed"), "rank", F.col("similar").alias("package"), F.round("score", RANK_PLACES).alias("score"))


def next_packages(shares: DataFrame, owned: DataFrame, n: int = 10) -> DataFrame:
    """For each subject, the ``n`` packages outside its list that are tied to the list more than to packages at large.

    ``shares`` has ``walk, package, share`` for a walk from each subject's list and for one from everywhere, whose
    ``walk`` is null. ``owned`` has ``subject, package``. The score is the difference of the two shares.
    """
    general = shares.where("walk is null").select("package", F.col("share").alias("general"))
    near = shares.where("walk is not null").select(F.col("walk").alias("subject"), "package", "share").join(general, "package")
    new = near.join(owned, ["subject", "package"], "left_anti").select("subject", "package", (F.col("share") - F.col("general")).alias("score"))
    return top_n_per_seed(new.where("score > 0"), n, seed="subject", round_output=False)


def recommend_for_files(baskets: DataFrame, edges: DataFrame, n: int = 5) -> DataFrame:
    """For each file, the ``n`` graph vertices it does not import with the largest summed edge weight
    to the packages it does import (null weights count 0).

    Files with the same packages get the same suggestions, so each distinct basket is scored once. Candidates are
    scored where basket and graph meet, so no row is written for a candidate that isn't suggested.
    """
    keyed = cut_lineage(baskets.select("file_id", "packages", F.sha2(F.to_json("packages"), 256).alias("basket")))
    scored = keyed.groupBy("basket").agg(F.first("packages").alias("items")).select(F.col("basket").alias("id"), "items", F.col("items").alias("skip"))
    near = F.sort_array(F.collect_list(F.struct("dst", F.coalesce("weight", F.lit(0.0)).cast("double").alias("w"))))
    graph = cut_lineage(adjacency(edges).groupBy(F.col("src").alias("match")).agg(near.alias("near")).select(
        "match", F.col("near.dst").alias("items"), F.col("near.w").alias("weights")
    ))
    found = best_matches(scored, graph, n).select(F.col("id").alias("basket"), F.col("match").alias("package"), "score")
    best = top_n_per_seed(found, n, seed="basket", round_output=False)
    return keyed.select("file_id", "basket").join(best, "basket").select("file_id", "rank", "package", "score")


def hold_out_one(file_packages: DataFrame) -> DataFrame:
    """``(file_id, hidden)``: one package hidden from every file that imports at least two.

    The hidden package is the one with the smallest ``xxhash64(file_id, package)``, a fixed
    pseudo-random pick that needs no driver state and repeats across runs. One shuffle on ``file_id``;
    a file holds few packages, so no key is hot.
    """
    keyed = file_packages.select("file_id", "package", F.xxhash64("file_id", "package").alias("h"))
    return (
        keyed.groupBy("file_id")
        .agg(F.min_by("package", F.struct("h", "package")).alias("hidden"), F.count(F.lit(1)).alias("size"))
        .where(F.col("size") >= 2)
        .select("file_id", "hidden")
    )


def holdout_accuracy(remaining: DataFrame, held: DataFrame, edges: DataFrame, n: int = 10) -> DataFrame:
    """Per method, how often a file's hidden package ranks in the top ``n`` of one of its other packages.

    ``remaining`` holds the ``(file_id, package)`` rows left after hiding, ``held`` the hidden
    ``(file_id, hidden)`` and ``edges`` the graph built from ``remaining`` only. The file-side rows are
    one per remaining package, keyed by file; they meet the top-``n`` lists on ``(seed, package)``, a
    semi join whose hot (hub, hub) keys adaptive skew handling splits. Output: ``method, files, hits,
    hit_rate``.
    """
    tops = [top_n_per_seed(method_scores(edges, m), n).select("seed", "package", F.lit(m).alias("method")) for m in METHODS]
    ranked = tops[0].unionByName(tops[1]).unionByName(tops[2])
    probes = remaining.select("file_id", F.col("package").alias("seed")).join(
        held.select("file_id", F.col("hidden").alias("package")), "file_id"
    )
    hits = probes.join(ranked, ["seed", "package"]).select("file_id", "method").distinct().withColumn("hit", F.lit(1))
    per_method = held.select("file_id", F.explode(F.array(*[F.lit(m) for m in METHODS])).alias("method"))
    scored = per_method.join(hits, ["file_id", "method"], "left")
    return scored.groupBy("method").agg(
        F.count(F.lit(1)).alias("files"),
        F.count("hit").alias("hits"),
        (F.count("hit") / F.count(F.lit(1))).alias("hit_rate"),
    )
