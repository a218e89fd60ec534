"""Jobs over the basket export: counts, the co-occurrence graph, recommendations and graph measures."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.operators import cooccurrence as co
from codeloom.operators import itemsets, network, recommend
from codeloom.sources import count_files, jsonl, stores, tables, watchlist
from codeloom.workspace import cut_lineage, new_run_dir

log = logging.getLogger(__name__)


def parsed_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return jsonl.tolerant_lines(tables.basket_export(spark, data_dir))


def file_packages_of_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(file_id, package)`` of the valid export lines."""
    return co.file_package_rows(parsed_baskets(spark, data_dir))


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruned, scored co-occurrence graph of the basket export (not saved)."""
    return co.graph_edges(file_packages_of_export(spark, data_dir))


def basket_scan_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export as JSON objects; fails when any non-blank line does not parse."""
    return jsonl.strict_lines(tables.basket_export(spark, data_dir))


def basket_scan_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line with a ``good`` flag; bad lines are written to a quarantine folder."""
    parsed = parsed_baskets(spark, data_dir)
    run = new_run_dir(spark, "basket_scan")
    _, rejects = jsonl.split_rejects(parsed, f"{run}/quarantine")
    log.info("basket export: %d lines set aside in %s/quarantine", rejects, run)
    return parsed.select("good", "repo_name", "file_path", "file_id", "packages", "raw")


def _counted_lines(spark: SparkSession, data_dir: str, name: str):
    """Parsed export lines, with the bad ones written to the run's quarantine folder.

    Parsing is a narrow projection of a deterministic Parquet scan, so the counts re-read the scan
    rather than materialising a second copy of the whole export.
    """
    parsed = parsed_baskets(spark, data_dir)
    run = new_run_dir(spark, name)
    _, rejects = jsonl.split_rejects(parsed, f"{run}/quarantine")
    return parsed, run, rejects


def basket_node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files per package of the export, written as ``"package" TAB count`` lines."""
    parsed, run, _ = _counted_lines(spark, data_dir, "node_counts")
    nodes = co.node_counts(co.file_package_rows(parsed))
    count_files.write_count_files(nodes, ["package"], f"{run}/counts")
    return count_files.read_count_files(spark, f"{run}/counts").select(
        F.col("package1").alias("package"), "count"
    )


def basket_edge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files per unordered package pair of the export, written as ``["a", "b"] TAB count`` lines."""
    parsed, run, _ = _counted_lines(spark, data_dir, "edge_counts")
    pairs = co.edge_counts(co.line_baskets(parsed))
    count_files.write_count_files(pairs, ["package1", "package2"], f"{run}/counts")
    return count_files.read_count_files(spark, f"{run}/counts")


def top_packages(spark: SparkSession, data_dir: str, n: int | None = 30) -> DataFrame:
    return co.top_packages(co.node_counts(file_packages_of_export(spark, data_dir)), n)


def top_pairs(spark: SparkSession, data_dir: str, n: int | None = 30) -> DataFrame:
    pairs = co.edge_counts(co.line_baskets(parsed_baskets(spark, data_dir)))
    return co.top_pairs(pairs, n)


def cooccurrence_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the graph (``vertices``, ``edges``) for the recommender; returns the saved edges."""
    return stores.load_graph(spark, save_graph(spark, data_dir))[1]


def npmi_edges_by_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pairs scored with every probability over the number of files with a package."""
    rows = file_packages_of_export(spark, data_dir)
    nodes = cut_lineage(co.node_counts(rows))
    kept = co.kept_edge_counts(rows, nodes)
    n_files = rows.select(F.count_distinct("file_id").cast("double")).scalar()
    return co.npmi_edges(nodes, kept, basis="files", n_files=n_files)


def approx_npmi_deciles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Decile labels from approximate cut points (rank error at most ``n / accuracy``)."""
    rows = file_packages_of_export(spark, data_dir)
    nodes = cut_lineage(co.node_counts(rows))
    scored = cut_lineage(co.npmi_edges(nodes, cut_lineage(co.kept_edge_counts(rows, nodes))))
    return co.decile_labels(scored, accuracy=accuracy).select("package1", "package2", "npmi", "decile")


def graph_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write viewer node and edge lists; returns the edge list read back from the written files."""
    edges = graph_edges(spark, data_dir)
    run = new_run_dir(spark, "graph_export")
    stores.export_graph_csv(co.graph_vertices(edges), edges, run)
    _, back = stores.read_graph_csv(spark, run)
    return back.select(F.col("package1").alias("source"), F.col("package2").alias("target"), "weight")


def degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.degree_centrality(graph_edges(spark, data_dir))


def common_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.common_neighbors(graph_edges(spark, data_dir)).select("u", "v", "common", "union", "adjacent")


def jaccard_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.jaccard_similarity(graph_edges(spark, data_dir))


def package_recommendations(spark: SparkSession, data_dir: str, seeds=None, n: int = 10) -> DataFrame:
    """For every package (or the given seeds), the top ``n`` by Jaccard, scaled NPMI and count."""
    edges = graph_edges(spark, data_dir)
    return recommend.recommend_compare(edges, seeds, n)


def save_graph(spark: SparkSession, data_dir: str) -> str:
    """Build the graph once and save its vertices and edges; returns the folder that lookups read."""
    path = new_run_dir(spark, "graph")
    stores.save_graph(co.unsaved_graph_edges(file_packages_of_export(spark, data_dir)), path)
    return path


def lookup_recommendations(spark: SparkSession, graph_dir: str, packages, n: int = 10) -> DataFrame:
    """Ranked suggestions for the requested packages (a list or a one-column table) from a saved graph."""
    _, edges = stores.load_graph(spark, graph_dir)
    return recommend.lookup_recommendations(edges, packages, n)


def recommendation_lookup(spark: SparkSession, data_dir: str, packages=None, n: int = 10) -> DataFrame:
    """Save the graph, then look up the requested packages in it; the watchlist's packages by default."""
    if packages is None:
        packages = watchlist.watchlist_rows(tables.watchlist_raw(spark, data_dir)).select("package").distinct()
    return lookup_recommendations(spark, save_graph(spark, data_dir), packages, n)


def package_set_rules(spark: SparkSession, data_dir: str, min_share: float = 0.005) -> DataFrame:
    """Which package usually completes a set of packages that many files import together."""
    return itemsets.package_set_rules(co.line_baskets(parsed_baskets(spark, data_dir)), min_share)


def recommendation_holdout(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Held-out accuracy of the three rankings: hide one package per basket, rebuild the graph from the
    rest, and count how often the hidden package ranks in the top ``n`` of another package of its file."""
    file_packages = cut_lineage(file_packages_of_export(spark, data_dir))
    held = cut_lineage(recommend.hold_out_one(file_packages))
    remaining = file_packages.join(
        held.select("file_id", F.col("hidden").alias("package")), ["file_id", "package"], "left_anti"
    )
    edges = co.graph_edges(remaining)
    return recommend.holdout_accuracy(remaining, held, edges, n)


def recommendation_scores(spark: SparkSession, data_dir: str, seeds=None, n: int = 10) -> DataFrame:
    edges = graph_edges(spark, data_dir)
    return recommend.recommendation_scores(edges, seeds, n)


def recommend_by_jaccard_2hop(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return recommend.recommend_by_jaccard_2hop(graph_edges(spark, data_dir), n)


def package_neighborhood(spark: SparkSession, data_dir: str, seeds=None, order: int = 2) -> DataFrame:
    return recommend.neighborhood(graph_edges(spark, data_dir), seeds, order)


def package_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep in the tightly knit part of the graph each package lies."""
    return network.core_numbers(graph_edges(spark, data_dir))


def eigenvector_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.eigenvector_centrality(graph_edges(spark, data_dir))


def betweenness_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.betweenness_centrality(graph_edges(spark, data_dir))


def betweenness_sampled(spark: SparkSession, data_dir: str, error: float = 0.1, seed: int = 7) -> DataFrame:
    """Betweenness from a random sample of sources, within a stated error of the exact scores."""
    return network.betweenness_sampled(graph_edges(spark, data_dir), error, seed)


def modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modularity of the smallest-neighbour labelling."""
    edges = graph_edges(spark, data_dir)
    return network.modularity(edges, network.smallest_neighbor_labels(edges))


def detect_communities(spark: SparkSession, data_dir: str, resolution: float = 1.0) -> DataFrame:
    return network.detect_communities(graph_edges(spark, data_dir), resolution)


def community_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight most central packages (eigenvector centrality) of each of the five largest communities."""
    edges = graph_edges(spark, data_dir)
    communities = cut_lineage(network.detect_communities(edges))
    centrality = network.eigenvector_centrality(edges)
    return network.community_report(communities, centrality)


def watchlist_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid watchlist rows; lines without exactly one colon go to a quarantine folder."""
    raw = tables.watchlist_raw(spark, data_dir)
    run = new_run_dir(spark, "watchlist")
    watchlist.watchlist_rejects(raw).write.mode("overwrite").parquet(f"{run}/quarantine")
    return watchlist.watchlist_rows(raw)


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist lines per package, labelled by whether any file of the export imports it."""
    rows = watchlist.watchlist_rows(tables.watchlist_raw(spark, data_dir))
    counted = co.node_counts(file_packages_of_export(spark, data_dir)).select("package", F.lit(True).alias("hit"))
    per = rows.groupBy("package").agg(F.count(F.lit(1)).alias("lines"))
    return per.join(counted, "package", "left").select(
        "package",
        F.when(F.col("hit"), F.lit("Captured")).otherwise(F.lit("Not captured")).alias("status"),
        "lines",
    )


def watchlist_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph vertices flagged 1 when they are watchlist packages; the flagged vertex table is saved."""
    raw = tables.watchlist_raw(spark, data_dir)
    run = new_run_dir(spark, "watchlist_overlay")
    watchlist.watchlist_rejects(raw).write.mode("overwrite").parquet(f"{run}/quarantine")
    names = watchlist.watchlist_rows(raw).select("package").distinct().withColumn("flag", F.lit(1))
    vertices = co.graph_vertices(graph_edges(spark, data_dir))
    flagged = vertices.join(names, "package", "left").select(
        "package", F.coalesce("flag", F.lit(0)).cast("int").alias("flag")
    )
    return stores.stage_table(flagged, f"{run}/vertices")


def watchlist_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """NPMI recommendations for each watchlist package in the graph, marking watchlist suggestions."""
    names = watchlist.watchlist_rows(tables.watchlist_raw(spark, data_dir)).select("package").distinct()
    edges = graph_edges(spark, data_dir)
    ranked = recommend.top_n_per_seed(recommend.method_scores(edges, "npmi", names), n)
    marks = names.select("package", F.lit(True).alias("on_watchlist"))
    return ranked.join(marks, "package", "left").select(
        "seed", "rank", "package", F.coalesce("on_watchlist", F.lit(False)).alias("on_watchlist")
    )


def subject_next_packages(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """What to learn after each course subject: packages near its whole list in the graph, not merely popular ones."""
    edges = graph_edges(spark, data_dir)
    vertices = cut_lineage(co.graph_vertices(edges))
    subjects = watchlist.watchlist_rows(tables.watchlist_raw(spark, data_dir)).select("subject", "package").distinct().join(vertices, "package", "left_semi")
    owned = cut_lineage(subjects.select("subject", "package"))
    everywhere = vertices.select(F.lit(None).cast("string").alias("walk"), "package")
    shares = cut_lineage(network.walk_shares(edges, owned.withColumnRenamed("subject", "walk").unionByName(everywhere)))
    return recommend.next_packages(shares, owned, n)


def pair_occurrence_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file and pair; also written as ``package1 TAB package2`` text lines."""
    pairs = cut_lineage(co.basket_pairs(co.line_baskets(parsed_baskets(spark, data_dir))))
    stores.write_pair_lines(pairs, f"{new_run_dir(spark, 'pair_lines')}/lines")
    return pairs


def approx_distinct_files_per_package(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.approx_distinct_files(parsed_baskets(spark, data_dir))


def approx_top_pairs(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    return co.approx_top_pairs(co.line_baskets(parsed_baskets(spark, data_dir)), n)


# DuckDB SQL over views named after the input tables, stating what the jobs above return; the tests compare each job with it.

FILE_PACKAGE_ROWS_CTE = r"""
good AS (
    SELECT line->>'file_id' AS file_id, CAST(line->'packages' AS VARCHAR[]) AS packages
    FROM basket_export
    WHERE json_valid(line) AND json_type(line) = 'OBJECT'
      AND json_type(line->'file_id') = 'VARCHAR' AND json_type(line->'packages') = 'ARRAY'
),
rows AS (
    SELECT DISTINCT file_id, package FROM (SELECT file_id, unnest(packages) AS package FROM good)
    WHERE package IS NOT NULL
)
"""

BASKET_NODE_COUNTS_SQL = "WITH " + FILE_PACKAGE_ROWS_CTE + """
SELECT package, CAST(count(*) AS BIGINT) AS count FROM rows GROUP BY package
"""

BASKET_EDGE_COUNTS_SQL = "WITH " + FILE_PACKAGE_ROWS_CTE + """
SELECT a.package AS package1, b.package AS package2, CAST(count(*) AS BIGINT) AS count
FROM rows a JOIN rows b ON a.file_id = b.file_id AND a.package < b.package
GROUP BY a.package, b.package
"""

TOP_PACKAGES_SQL = "WITH " + FILE_PACKAGE_ROWS_CTE + """,
nodes AS (SELECT package, count(*) AS count FROM rows GROUP BY package)
SELECT CAST(row_number() OVER (ORDER BY count DESC, package) AS INTEGER) AS rank, package, CAST(count AS BIGINT) AS count
FROM nodes ORDER BY count DESC, package LIMIT 30
"""

TOP_PAIRS_SQL = "WITH " + FILE_PACKAGE_ROWS_CTE + """,
pairs AS (
    SELECT a.package AS package1, b.package AS package2, count(*) AS count
    FROM rows a JOIN rows b ON a.file_id = b.file_id AND a.package < b.package
    GROUP BY a.package, b.package
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, package1, package2) AS INTEGER) AS rank,
       package1, package2, CAST(count AS BIGINT) AS count
FROM pairs ORDER BY count DESC, package1, package2 LIMIT 30
"""

GRAPH_EDGES_CTE = FILE_PACKAGE_ROWS_CTE + r""",
nodes AS (SELECT package, count(*) AS c FROM rows GROUP BY package),
kept AS (
    SELECT a.package AS package1, b.package AS package2, count(*) AS n
    FROM rows a JOIN rows b ON a.file_id = b.file_id AND a.package < b.package
    GROUP BY a.package, b.package HAVING count(*) > 5
),
totals AS (SELECT (SELECT sum(c) FROM nodes) AS big_n, (SELECT sum(n) FROM kept) AS big_e),
scored AS (
    SELECT k.package1, k.package2, k.n,
           CASE WHEN t.big_e = k.n THEN NULL
                ELSE (ln(k.n / t.big_e) - ln(x.c / t.big_n) - ln(y.c / t.big_n)) / (-ln(k.n / t.big_e)) END AS npmi
    FROM kept k CROSS JOIN totals t
    JOIN nodes x ON x.package = k.package1 JOIN nodes y ON y.package = k.package2
),
bounds AS (
    SELECT min(npmi) AS lo, max(npmi) AS hi,
           quantile_cont(round(npmi, 9), [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts
    FROM scored
),
graph AS (
    SELECT package1, package2, CAST(n AS BIGINT) AS count, npmi,
           CASE WHEN npmi IS NULL OR hi = lo THEN NULL ELSE 10 * (npmi - lo) / (hi - lo) END AS weight,
           CASE WHEN npmi IS NULL THEN NULL
                ELSE CAST(1 + len(list_filter(cuts, lambda q: q < round(npmi, 9))) AS INTEGER) END AS decile
    FROM scored CROSS JOIN bounds
)
"""

COOCCURRENCE_GRAPH_SQL = "WITH " + GRAPH_EDGES_CTE + """
SELECT * FROM graph
"""

PACKAGE_RECOMMENDATIONS_SQL = "WITH " + GRAPH_EDGES_CTE + """,
adj AS (
    SELECT package1 AS s, package2 AS v, count, weight FROM graph
    UNION ALL SELECT package2, package1, count, weight FROM graph
),
deg AS (SELECT s, count(*) AS d FROM adj GROUP BY s),
common AS (SELECT a.s, b.s AS v, count(*) AS c FROM adj a JOIN adj b ON a.v = b.v AND a.s <> b.s GROUP BY a.s, b.s),
cand AS (
    SELECT a.s, a.v, a.count, round(a.weight, 9) AS w,
           round((coalesce(m.c, 0) + 2) / (ds.d + dv.d - coalesce(m.c, 0)), 9) AS jac
    FROM adj a JOIN deg ds ON ds.s = a.s JOIN deg dv ON dv.s = a.v
    LEFT JOIN common m ON m.s = a.s AND m.v = a.v
),
ranked AS (
    SELECT s, v,
           row_number() OVER (PARTITION BY s ORDER BY jac DESC, v) AS rj,
           row_number() OVER (PARTITION BY s ORDER BY w DESC NULLS LAST, v) AS rw,
           row_number() OVER (PARTITION BY s ORDER BY count DESC, v) AS rc
    FROM cand
),
j AS (SELECT s, rj AS r, v FROM ranked WHERE rj <= 10),
w AS (SELECT s, rw AS r, v FROM ranked WHERE rw <= 10),
c AS (SELECT s, rc AS r, v FROM ranked WHERE rc <= 10)
SELECT j.s AS seed, CAST(j.r AS INTEGER) AS rank, j.v AS by_jaccard, w.v AS by_npmi, c.v AS by_count
FROM j JOIN w USING (s, r) JOIN c USING (s, r)
"""

WATCHLIST_PARSE_SQL = r"""
WITH valid AS (
    SELECT split_part(line, ':', 1) AS path, trim(split_part(line, ':', 2), ' ' || chr(9) || chr(13)) AS module
    FROM watchlist_raw
    WHERE length(line) - length(replace(line, ':', '')) = 1
)
SELECT split_part(path, '/', 1) AS subject, split_part(module, '.', 1) AS package FROM valid
"""

GRAPH_DEGREES_CTE = GRAPH_EDGES_CTE + r""",
adj AS (SELECT package1 AS s, package2 AS v FROM graph UNION ALL SELECT package2, package1 FROM graph),
deg AS (SELECT s AS package, count(*) AS degree FROM adj GROUP BY s)
"""

DEGREE_CENTRALITY_SQL = "WITH " + GRAPH_DEGREES_CTE + """
SELECT package, CAST(degree AS BIGINT) AS degree,
       CASE WHEN n = 1 THEN NULL ELSE degree / (n - 1) END AS normalized
FROM deg CROSS JOIN (SELECT count(*) AS n FROM deg)
"""

NEIGHBOUR_PAIRS_CTE = GRAPH_DEGREES_CTE + r""",
common AS (SELECT a.s AS u, b.s AS v, count(*) AS c FROM adj a JOIN adj b ON a.v = b.v AND a.s < b.s GROUP BY a.s, b.s),
pairs AS (SELECT u, v FROM common UNION SELECT package1, package2 FROM graph),
pair_scores AS (
    SELECT p.u, p.v, coalesce(c.c, 0) AS c, du.degree AS du, dv.degree AS dv, g.package1 IS NOT NULL AS adjacent
    FROM pairs p
    LEFT JOIN common c ON c.u = p.u AND c.v = p.v
    LEFT JOIN graph g ON g.package1 = p.u AND g.package2 = p.v
    JOIN deg du ON du.package = p.u JOIN deg dv ON dv.package = p.v
)
"""

COMMON_NEIGHBORS_SQL = "WITH " + NEIGHBOUR_PAIRS_CTE + """
SELECT u, v, CAST(c AS BIGINT) AS common, CAST(du + dv - c AS BIGINT) AS "union", adjacent FROM pair_scores
"""

JACCARD_SIMILARITY_SQL = "WITH " + NEIGHBOUR_PAIRS_CTE + """
SELECT u, v,
       CASE WHEN adjacent THEN (c + 2) / (du + dv - c) ELSE c / (du + dv + 2 - c) END AS closed,
       c / (du + dv - c) AS open
FROM pair_scores
"""

MODULARITY_SQL = "WITH " + GRAPH_DEGREES_CTE + """,
labels AS (SELECT s AS package, least(s, min(v)) AS label FROM adj GROUP BY s),
m AS (SELECT count(*) AS m FROM graph),
inside AS (
    SELECT a.label, count(*) AS mc FROM graph g
    JOIN labels a ON a.package = g.package1 JOIN labels b ON b.package = g.package2
    WHERE a.label = b.label GROUP BY a.label
),
strength AS (SELECT l.label, sum(d.degree) AS dc FROM labels l JOIN deg d USING (package) GROUP BY l.label)
SELECT CAST(count(*) AS BIGINT) AS groups, sum(coalesce(i.mc, 0) / m.m - power(s.dc / (2 * m.m), 2)) AS modularity
FROM strength s LEFT JOIN inside i USING (label) CROSS JOIN m
"""

NPMI_BY_FILES_SQL = "WITH " + FILE_PACKAGE_ROWS_CTE + r""",
nodes AS (SELECT package, count(*) AS c FROM rows GROUP BY package),
files AS (SELECT count(DISTINCT file_id) AS f FROM rows),
kept AS (
    SELECT a.package AS package1, b.package AS package2, count(*) AS n
    FROM rows a JOIN rows b ON a.file_id = b.file_id AND a.package < b.package
    GROUP BY a.package, b.package HAVING count(*) > 5
)
SELECT k.package1, k.package2, CAST(k.n AS BIGINT) AS count,
       CASE WHEN k.n = t.f THEN NULL
            ELSE (ln(k.n / t.f) - ln(x.c / t.f) - ln(y.c / t.f)) / (-ln(k.n / t.f)) END AS npmi
FROM kept k CROSS JOIN files t JOIN nodes x ON x.package = k.package1 JOIN nodes y ON y.package = k.package2
"""

PACKAGE_NEIGHBORHOOD_SQL = "WITH " + GRAPH_DEGREES_CTE + """,
two AS (SELECT DISTINCT a.s AS seed, b.v AS neighbor FROM adj a JOIN adj b ON a.v = b.s WHERE b.v <> a.s)
SELECT s AS seed, v AS neighbor, 1 AS hops FROM adj
UNION ALL
SELECT seed, neighbor, 2 FROM two WHERE NOT EXISTS (SELECT 1 FROM adj WHERE adj.s = two.seed AND adj.v = two.neighbor)
"""

RECOMMEND_BY_JACCARD_2HOP_SQL = "WITH " + NEIGHBOUR_PAIRS_CTE + """,
closed AS (
    SELECT u, v, round(CASE WHEN adjacent THEN (c + 2) / (du + dv - c) ELSE c / (du + dv + 2 - c) END, 9) AS score
    FROM pair_scores
),
both_ways AS (SELECT u AS seed, v AS package, score FROM closed UNION ALL SELECT v, u, score FROM closed),
ranked AS (SELECT *, row_number() OVER (PARTITION BY seed ORDER BY score DESC, package) AS rank FROM both_ways)
SELECT seed, CAST(rank AS INTEGER) AS rank, package, score FROM ranked WHERE rank <= 10
"""

RECOMMENDATION_SCORES_SQL = "WITH " + NEIGHBOUR_PAIRS_CTE + """,
directed AS (
    SELECT package1 AS s, package2 AS v, count, weight FROM graph UNION ALL SELECT package2, package1, count, weight FROM graph
),
closed AS (
    SELECT u, v, (c + 2) / (du + dv - c) AS jac FROM pair_scores WHERE adjacent
),
jac AS (SELECT u AS s, v, jac FROM closed UNION ALL SELECT v, u, jac FROM closed),
scores AS (
    SELECT s AS seed, 'jaccard' AS method, v AS package, round(jac, 9) AS score FROM jac
    UNION ALL SELECT s, 'npmi', v, round(weight, 9) FROM directed
    UNION ALL SELECT s, 'count', v, round(CAST(count AS DOUBLE), 9) FROM directed
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY seed, method ORDER BY score DESC NULLS LAST, package) AS rank FROM scores
)
SELECT seed, method, CAST(rank AS INTEGER) AS rank, package, score FROM ranked WHERE rank <= 10
"""

WATCHLIST_ROWS_CTE = r"""
valid AS (
    SELECT split_part(line, ':', 1) AS path, trim(split_part(line, ':', 2), ' ' || chr(9) || chr(13)) AS module
    FROM watchlist_raw
    WHERE length(line) - length(replace(line, ':', '')) = 1
),
watch AS (SELECT split_part(path, '/', 1) AS subject, split_part(module, '.', 1) AS package FROM valid)
"""

WATCHLIST_COVERAGE_SQL = "WITH " + WATCHLIST_ROWS_CTE + "," + FILE_PACKAGE_ROWS_CTE + """
SELECT w.package, CASE WHEN EXISTS (SELECT 1 FROM rows r WHERE r.package = w.package) THEN 'Captured' ELSE 'Not captured' END AS status,
       CAST(count(*) AS BIGINT) AS lines
FROM watch w GROUP BY w.package
"""

WATCHLIST_OVERLAY_SQL = "WITH " + WATCHLIST_ROWS_CTE + "," + GRAPH_DEGREES_CTE + """
SELECT d.package, CASE WHEN d.package IN (SELECT package FROM watch) THEN 1 ELSE 0 END AS flag FROM deg d
"""

WATCHLIST_RECOMMENDATIONS_SQL = "WITH " + WATCHLIST_ROWS_CTE + "," + GRAPH_DEGREES_CTE + """,
directed AS (SELECT package1 AS s, package2 AS v, weight FROM graph UNION ALL SELECT package2, package1, weight FROM graph),
seeds AS (SELECT DISTINCT package FROM watch WHERE package IN (SELECT package FROM deg)),
ranked AS (
    SELECT d.s AS seed, d.v AS package,
           row_number() OVER (PARTITION BY d.s ORDER BY round(d.weight, 9) DESC NULLS LAST, d.v) AS rank
    FROM directed d JOIN seeds ON seeds.package = d.s
)
SELECT seed, CAST(rank AS INTEGER) AS rank, package, package IN (SELECT package FROM watch) AS on_watchlist
FROM ranked WHERE rank <= 10
"""

GRAPH_EXPORT_SQL = "WITH " + GRAPH_EDGES_CTE + """
SELECT package1 AS source, package2 AS target, weight FROM graph
"""

PAIR_OCCURRENCE_LINES_SQL = "WITH " + FILE_PACKAGE_ROWS_CTE + """
SELECT a.file_id, a.package AS package1, b.package AS package2
FROM rows a JOIN rows b ON a.file_id = b.file_id AND a.package < b.package
"""
