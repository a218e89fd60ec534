"""Whole-graph measures: centralities, modularity and communities.

Iterative algorithms run as DataFrame rounds: the driver only schedules rounds and reads small
convergence figures, the vertex state stays distributed, and lineage is cut with ``checkpoint()`` in the
shared checkpoint folder every few rounds so a lost executor replays at most those rounds.
"""

from __future__ import annotations

import logging
import math
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codeloom.operators.recommend import adjacency, degrees
from codeloom.operators.shortest_paths import PathSearch
from codeloom.workspace import cut_lineage

log = logging.getLogger(__name__)


def degree_centrality(edges: DataFrame) -> DataFrame:
    """Neighbours per vertex, raw and divided by ``|V| - 1`` (null for a one-vertex graph)."""
    deg = degrees(edges)
    n = deg.select(F.count(F.lit(1))).scalar()
    return deg.select("package", "degree", F.try_divide(F.col("degree").cast("double"), n - 1).alias("normalized"))


def _links(edges: DataFrame) -> DataFrame:
    return adjacency(edges.select("package1", "package2")).select("src", "dst")


def _multiply(x: DataFrame, links: DataFrame) -> DataFrame:
    """``y = x + A x`` for vertex scores ``x(package, score)``."""
    spread = links.join(x.select(F.col("package").alias("src"), "score"), "src").groupBy(
        F.col("dst").alias("package")
    ).agg(F.sum("score").alias("ax"))
    return x.join(spread, "package", "left").select(
        "package", (F.col("score") + F.coalesce("ax", F.lit(0.0))).alias("score")
    )


def _normalise(y: DataFrame) -> DataFrame:
    top = y.select(F.max("score")).scalar()
    return y.select("package", (F.col("score") / top).alias("score"))


def eigenvector_centrality(edges: DataFrame, tol: float = 1e-8, steps_per_round: int = 4, max_rounds: int = 2000) -> DataFrame:
    """Unweighted eigenvector centrality scaled to a maximum of 1.

    Power iteration on ``I + A`` (so bipartite graphs converge) from all ones. Each round applies
    ``steps_per_round`` products and renormalises; the round-to-round change ``d`` shrinks by a rate
    ``r``, estimated from successive changes, and iteration stops once ``d * r / (1 - r)`` (the remaining
    distance to the limit) is below ``tol``.
    """
    links = cut_lineage(_links(edges))
    x = cut_lineage(links.select(F.col("src").alias("package")).distinct().withColumn("score", F.lit(1.0)))
    prev_change = None
    for _ in range(max_rounds):
        y = x
        for _ in range(steps_per_round):
            y = _multiply(y, links)
        y = cut_lineage(_normalise(y))
        change = (
            y.join(x.select("package", F.col("score").alias("old")), "package")
            .select(F.max(F.abs(F.col("score") - F.col("old"))))
            .first()[0]
        )
        x = y
        log.info("eigenvector round: max change %.3e", change)
        if change == 0.0:
            break
        if prev_change:
            rate = min(change / prev_change, 0.999999)
            if change * rate / (1 - rate) < tol and change < tol * 100:
                break
        prev_change = change
    else:
        raise RuntimeError(f"eigenvector centrality did not converge in {max_rounds} rounds")
    return x


ROWS_PER_BATCH = 50_000_000


def betweenness_centrality(
    edges: DataFrame,
    sources: DataFrame | None = None,
    batches: int | None = None,
    scale: float = 1.0,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Unnormalised betweenness: each unordered pair counts once and endpoints get nothing.

    Brandes (2001) from all chosen sources at once: one step per level of the search forward and one backward; see
    :class:`~codeloom.operators.shortest_paths.PathSearch`. ``batches`` splits the sources by hash so each batch holds
    about ``sources / batches * |V|`` values; by default it is chosen so that a batch stays under ``rows_per_batch``
    (source, vertex) pairs. With a sample of sources, ``scale`` rescales the sum.
    """
    links = cut_lineage(_links(edges))
    vertices = cut_lineage(links.select(F.col("src").alias("package")).distinct())
    chosen = vertices if sources is None else cut_lineage(sources.select("package").distinct())
    n_vertices = vertices.count()
    n_sources = n_vertices if sources is None else chosen.count()
    if not n_vertices or not n_sources:
        return vertices.withColumn("score", F.lit(0.0))
    if batches is None:
        batches = max(1, -(-n_sources * n_vertices // rows_per_batch))
    search = PathSearch(links, n_vertices)
    sums = None
    for b in range(batches):
        batch = chosen.where(F.pmod(F.xxhash64("package"), F.lit(batches)) == b) if batches > 1 else chosen
        part = cut_lineage(search.passed(batch, -(-n_sources // batches)))
        sums = part if sums is None else sums.unionByName(part)
    agg = sums.groupBy("package").agg(F.sum("passed").alias("passed"))
    # Each unordered pair is reached from both ends when all vertices are sources, hence the half.
    return vertices.join(agg, "package", "left").select(
        "package", (F.coalesce("passed", F.lit(0.0)) * F.lit(scale / 2.0)).alias("score")
    )


def sources_needed(vertices: int, error: float, risk: float = 0.05) -> int:
    """How many random sources keep every vertex's share of shortest paths within ``error``, but for a chance of ``risk``.

    Each source puts a share between 0 and 1 of its paths through a vertex. The bound is that of Hoeffding and
    Serfling for means of a sample without replacement, held for all vertices at once.
    """

    def bound(n: int) -> float:
        return math.sqrt((1 - (n - 1) / vertices) * math.log(2 * vertices / risk) / (2 * n))

    return next((n for n in range(1, vertices) if bound(n) <= error), vertices)


def betweenness_sampled(edges: DataFrame, error: float = 0.1, seed: int = 7, batches: int | None = None) -> DataFrame:
    """Betweenness estimated from random source vertices (Brandes and Pich, 2007).

    With a chance of 95 %, no score is off by more than ``error`` times ``|V| * (|V| - 2) / 2``, about the number of
    vertex pairs. That takes a few hundred sources however large the graph is; see :func:`sources_needed`. Sources are
    the vertices with the smallest seeded hash, so the sample is reproducible and needs no driver-side list.
    """
    links = _links(edges)
    vertices = links.select(F.col("src").alias("package")).distinct()
    n = vertices.select(F.count(F.lit(1))).first()[0]
    k = sources_needed(n, error)
    chosen = vertices.orderBy(F.xxhash64("package", F.lit(seed)), "package").limit(k)
    return betweenness_centrality(edges, chosen, batches, scale=n / k if k else 1.0)


def core_numbers(edges: DataFrame, steps_per_round: int = 4) -> DataFrame:
    """``package, degree, core``: the largest ``k`` for which a vertex is in a set whose members all have ``k`` neighbours in it.

    Every vertex starts with its degree. In each step it takes the largest ``k`` such that ``k`` of its neighbours
    have at least ``k`` (Lu et al., 2016); this never rises and ends at the core number. Neighbours are counted by
    value before they meet at their vertex, so a hub brings one row per distinct value. Scores are saved once per round.
    """
    links = cut_lineage(_links(edges))
    cores = cut_lineage(links.groupBy(F.col("src").alias("package")).agg(F.count(F.lit(1)).alias("degree")).withColumn("core", F.col("degree")))
    from_top = Window.partitionBy("package").orderBy(F.desc("value"))
    while True:
        reached = cores.select("package", F.col("core").alias("k"))
        for _ in range(steps_per_round):
            values = links.join(reached.select(F.col("package").alias("dst"), F.col("k").alias("value")), "dst")
            held = values.groupBy(F.col("src").alias("package"), "value").agg(F.count(F.lit(1)).alias("n"))
            reached = held.select("package", F.least("value", F.sum("n").over(from_top)).alias("k")).groupBy("package").agg(F.max("k").alias("k"))
        new = cut_lineage(cores.join(reached, "package").select("package", "degree", F.col("k").alias("core"), (F.col("k") < F.col("core")).alias("fell")))
        cores = new.select("package", "degree", "core")
        if new.where("fell").isEmpty():
            return cores


def walk_shares(edges: DataFrame, starts: DataFrame, restart: float = 0.15, error: float = 5e-7, steps_per_round: int = 8) -> DataFrame:
    """``walk, package, share``: the long-run share of steps that random walks spend at each vertex.

    ``starts`` has distinct ``walk, package``. A walk steps to a neighbour in proportion to edge weight, or goes back
    to one of its starts with the chance ``restart``, and always where no edge weighs anything (personalised PageRank).
    Visits after ``n`` more steps add up to at most ``(1 - restart) ** n / restart``, so the number of steps follows
    from the ``error`` allowed in all shares of a walk together.
    """
    weighted = adjacency(edges).where(F.col("weight") > 0).select("src", "dst", "weight")
    total = weighted.groupBy("src").agg(F.sum("weight").alias("total"))
    moves = cut_lineage(weighted.join(total, "src").select("src", "dst", ((1 - restart) * F.col("weight") / F.col("total")).alias("chance")))
    sizes = starts.groupBy(F.col("walk").alias("of")).agg(F.count(F.lit(1)).alias("n"))
    first = cut_lineage(starts.join(sizes, F.col("walk").eqNullSafe(F.col("of"))).select("walk", "package", (1 / F.col("n")).alias("visits")))
    visits = first
    # A share is off by at most twice the visits left out.
    for step in range(1, math.ceil(math.log(restart * error / 2) / math.log(1 - restart)) + 1):
        arrived = visits.withColumnRenamed("package", "src").join(moves, "src").select("walk", F.col("dst").alias("package"), (F.col("visits") * F.col("chance")).alias("visits"))
        visits = arrived.unionByName(first).groupBy("walk", "package").agg(F.sum("visits").alias("visits"))
        if step % steps_per_round == 0:
            visits = cut_lineage(visits)
    visits = cut_lineage(visits)
    totals = visits.groupBy(F.col("walk").alias("of")).agg(F.sum("visits").alias("total"))
    return visits.join(totals, F.col("walk").eqNullSafe(F.col("of"))).select("walk", "package", (F.col("visits") / F.col("total")).alias("share"))


def modularity(edges: DataFrame, labels: DataFrame, resolution: float = 1.0, weight: str | None = None) -> DataFrame:
    """Newman modularity of ``labels(package, label)``: one row ``groups, modularity``.

    ``Q = sum_c (m_c / m - resolution * (d_c / 2m)^2)`` with ``m_c`` the edge weight inside ``c`` and
    ``d_c`` its total degree; unweighted unless ``weight`` names a column.
    """
    w = F.col(weight) if weight else F.lit(1.0)
    e = edges.select("package1", "package2", w.cast("double").alias("w"))
    l1 = labels.select(F.col("package").alias("package1"), F.col("label").alias("c1"))
    l2 = labels.select(F.col("package").alias("package2"), F.col("label").alias("c2"))
    tagged = e.join(l1, "package1").join(l2, "package2")
    m = e.select(F.sum("w")).scalar()
    inside = tagged.where(F.col("c1") == F.col("c2")).groupBy(F.col("c1").alias("label")).agg(F.sum("w").alias("m_c"))
    ends = tagged.select(F.inline(F.array(F.struct(F.col("c1").alias("label"), "w"), F.struct(F.col("c2").alias("label"), "w"))))
    deg = ends.groupBy("label").agg(F.sum("w").alias("d_c"))
    per = labels.select("label").distinct().join(deg, "label", "left").join(inside, "label", "left")
    term = F.coalesce("m_c", F.lit(0.0)) / m - F.lit(resolution) * F.pow(F.coalesce("d_c", F.lit(0.0)) / (2 * m), 2)
    return per.agg(F.count(F.lit(1)).alias("groups"), F.sum(term).alias("modularity"))


def smallest_neighbor_labels(edges: DataFrame) -> DataFrame:
    """Each vertex labelled by the smallest name among itself and its neighbours."""
    links = _links(edges)
    return links.groupBy(F.col("src").alias("package")).agg(F.least(F.min("dst"), F.first("src")).alias("label"))


def _weighted_links(wedges: DataFrame) -> DataFrame:
    """Both directions of weighted edges ``(a, b, w)``, self loops kept once."""
    return wedges.select(
        F.explode(
            F.when(
                F.col("a") == F.col("b"), F.array(F.struct(F.col("a").alias("i"), F.col("b").alias("j"), "w"))
            ).otherwise(
                F.array(
                    F.struct(F.col("a").alias("i"), F.col("b").alias("j"), "w"),
                    F.struct(F.col("b").alias("i"), F.col("a").alias("j"), "w"),
                )
            )
        ).alias("e")
    ).select("e.*")


def _quality(links: DataFrame, comm: DataFrame, strength: DataFrame, m2: float, resolution: float) -> float:
    """Modularity of ``comm(i, c)`` on directed weighted links (each undirected edge twice, loops once
    with twice their weight folded into strength)."""
    tagged = links.join(comm.select("i", F.col("c").alias("ci")), "i").join(
        comm.select(F.col("i").alias("j"), F.col("c").alias("cj")), "j"
    )
    inside = tagged.where(F.col("ci") == F.col("cj")).select(
        F.sum(F.when(F.col("i") == F.col("j"), 2 * F.col("w")).otherwise(F.col("w")))
    ).first()[0] or 0.0
    tot = strength.join(comm, "i").groupBy("c").agg(F.sum("k").alias("t"))
    sq = tot.select(F.sum(F.col("t") * F.col("t"))).first()[0] or 0.0
    return inside / m2 - resolution * sq / (m2 * m2)


def _local_moves(wedges: DataFrame, resolution: float, seed: int):
    """One Louvain level: vertices move to the neighbouring community of largest modularity gain.

    Simultaneous moves can oscillate, so each round only a hashed half of the vertices may move, and a
    round is kept only when modularity rises. Returns ``(assignment(i, c), modularity)``.
    """
    links = cut_lineage(_weighted_links(wedges))
    strength = cut_lineage(
        links.groupBy("i").agg(F.sum(F.when(F.col("i") == F.col("j"), 2 * F.col("w")).otherwise(F.col("w"))).alias("k"))
    )
    m2 = strength.select(F.sum("k")).first()[0]
    comm = cut_lineage(strength.select("i", F.col("i").alias("c")))
    q = _quality(links, comm, strength, m2, resolution)
    stale = 0
    for rnd in count():
        tot = strength.join(comm, "i").groupBy("c").agg(F.sum("k").alias("tot"))
        nb = (
            links.where(F.col("i") != F.col("j"))
            .join(comm.select(F.col("i").alias("j"), "c"), "j")
            .groupBy("i", "c")
            .agg(F.sum("w").alias("k_in"))
        )
        cur = comm.select("i", F.col("c").alias("own")).join(
            tot.select(F.col("c").alias("own"), F.col("tot").alias("tot_own")), "own"
        )
        own_in = nb.join(cur, "i").where(F.col("c") == F.col("own")).select("i", F.col("k_in").alias("k_own"))
        cand = nb.join(cur, "i").join(tot, "c").join(strength, "i").join(own_in, "i", "left")
        # Gain of joining c against staying, with i taken out of its own community first (scaled by m).
        scored = cand.select(
            "i", "c", "own",
            (
                F.col("k_in") - F.coalesce("k_own", F.lit(0.0))
                - F.lit(resolution) * F.col("k") * (F.col("tot") - F.col("tot_own") + F.col("k")) / F.lit(m2)
            ).alias("gain"),
        ).where(F.col("c") != F.col("own"))
        w = Window.partitionBy("i").orderBy(F.desc("gain"), F.asc("c"))
        best = scored.where(F.col("gain") > 1e-12).withColumn("r", F.row_number().over(w)).where("r = 1")
        movers = best.where(F.pmod(F.xxhash64("i", F.lit(seed + rnd)), F.lit(2)) == 0).select("i", F.col("c").alias("new"))
        proposal = cut_lineage(
            comm.join(movers, "i", "left").select("i", F.coalesce("new", "c").alias("c"))
        )
        moved = proposal.join(comm.select("i", F.col("c").alias("old")), "i").where(F.col("c") != F.col("old")).count()
        if moved == 0:
            stale += 1
            if stale >= 3:
                break
            continue
        q_new = _quality(links, proposal, strength, m2, resolution)
        if q_new > q + 1e-12:
            comm, q, stale = proposal, q_new, 0
        else:
            stale += 1
            if stale >= 3:
                break
    return comm, q


def detect_communities(edges: DataFrame, resolution: float = 1.0, weight: str | None = None, seed: int = 1) -> DataFrame:
    """Louvain communities (Blondel et al., 2008): local moves, then contraction, level by level.

    Returns ``package, community`` with each community named by its smallest member, binary order.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    wedges = edges.select(F.col("package1").alias("a"), F.col("package2").alias("b"), w.alias("w"))
    members = cut_lineage(graph_nodes(edges).select(F.col("package"), F.col("package").alias("c")))
    best_q = None
    for level in count():
        comm, q = _local_moves(wedges, resolution, seed + 97 * level)
        if best_q is not None and q <= best_q + 1e-12:
            break
        best_q = q
        members = cut_lineage(members.join(comm.select(F.col("i").alias("c"), F.col("c").alias("nc")), "c").select("package", F.col("nc").alias("c")))
        if comm.select("c").distinct().count() == comm.count():
            break
        ca = comm.select(F.col("i").alias("a"), F.col("c").alias("ca"))
        cb = comm.select(F.col("i").alias("b"), F.col("c").alias("cb"))
        contracted = wedges.join(ca, "a").join(cb, "b").select(
            F.least("ca", "cb").alias("a"), F.greatest("ca", "cb").alias("b"), "w"
        )
        wedges = cut_lineage(contracted.groupBy("a", "b").agg(F.sum("w").alias("w")))
    names = members.groupBy("c").agg(F.min("package").alias("community"))
    return members.join(names, "c").select("package", "community")


def graph_nodes(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.col("package1").alias("package"))
        .unionByName(edges.select(F.col("package2").alias("package")))
        .distinct()
    )


def community_report(communities: DataFrame, centrality: DataFrame, groups: int = 5, n: int = 8) -> DataFrame:
    """The ``n`` most central packages of each of the ``groups`` largest communities.

    Communities rank by size, then name; packages by centrality score, then name.
    """
    sizes = communities.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    top = sizes.orderBy(F.desc("size"), "community").limit(groups).withColumn(
        "community_rank", F.row_number().over(Window.orderBy(F.desc("size"), "community")).cast("int")
    )
    members = communities.join(F.broadcast(top), "community").join(centrality, "package")
    w = Window.partitionBy("community").orderBy(F.desc("score"), "package")
    ranked = members.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("community_rank", "community", "size", "rank", "package", F.col("score").alias("centrality"))
