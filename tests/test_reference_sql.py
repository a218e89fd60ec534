"""Each job against the DuckDB SQL that states its result."""

import duckdb
import pytest

from codeloom.plans import graph, history, inputs, release, text, trends
from row_compare import normalise

CASES = [
    (release.web_data_release, release.WEB_DATA_RELEASE_SQL),
    (trends.package_own_modules, trends.PACKAGE_OWN_MODULES_SQL),
    (history.repo_fork_families, history.REPO_FORK_FAMILIES_SQL),
    (trends.file_first_seen, trends.FILE_FIRST_SEEN_SQL),
    (trends.daily_file_counts_build, trends.DAILY_FILE_COUNTS_SQL),
    (trends.repo_package_counts, trends.REPO_PACKAGE_COUNTS_SQL),
    (trends.monthly_file_counts, trends.MONTHLY_FILE_COUNTS_SQL),
    (trends.usage_trend, trends.USAGE_TREND_SQL),
    (graph.watchlist_parse, graph.WATCHLIST_PARSE_SQL),
    (graph.degree_centrality, graph.DEGREE_CENTRALITY_SQL),
    (graph.common_neighbors, graph.COMMON_NEIGHBORS_SQL),
    (graph.jaccard_similarity, graph.JACCARD_SIMILARITY_SQL),
    (graph.modularity, graph.MODULARITY_SQL),
    (graph.npmi_edges_by_files, graph.NPMI_BY_FILES_SQL),
    (trends.package_adoption_growth, trends.ADOPTION_GROWTH_SQL),
    (trends.package_adoption_by_repo_age, trends.ADOPTION_BY_REPO_AGE_SQL),
    (trends.commit_authors_per_package, trends.COMMIT_AUTHORS_PER_PACKAGE_SQL),
    (text.docstring_corpus_build, text.DOCSTRING_CORPUS_SQL),
    (text.mean_docstring_length, text.MEAN_DOCSTRING_LENGTH_SQL),
    (trends.daily_counts_lookup, trends.DAILY_COUNTS_LOOKUP_SQL),
    (trends.trend_peak_scaled, trends.TREND_PEAK_SCALED_SQL),
    (trends.top_package_trends, trends.TOP_PACKAGE_TRENDS_SQL),
    (graph.package_neighborhood, graph.PACKAGE_NEIGHBORHOOD_SQL),
    (graph.recommend_by_jaccard_2hop, graph.RECOMMEND_BY_JACCARD_2HOP_SQL),
    (graph.recommendation_scores, graph.RECOMMENDATION_SCORES_SQL),
    (graph.watchlist_coverage, graph.WATCHLIST_COVERAGE_SQL),
    (graph.watchlist_overlay, graph.WATCHLIST_OVERLAY_SQL),
    (graph.watchlist_recommendations, graph.WATCHLIST_RECOMMENDATIONS_SQL),
    (trends.trend_unpivot, trends.TREND_UNPIVOT_SQL),
    (inputs.preview_rows, inputs.PREVIEW_ROWS_SQL),
    (text.imports_by_kind, text.IMPORTS_BY_KIND_SQL),
    (text.docstring_vocabulary, text.DOCSTRING_VOCABULARY_SQL),
    (text.docstring_term_counts, text.DOCSTRING_TERM_COUNTS_SQL),
    (text.docstring_tfidf, text.DOCSTRING_TFIDF_SQL),
    (trends.yearly_npmi_graph, trends.YEARLY_NPMI_GRAPH_SQL),
    (trends.recommend_for_file, trends.RECOMMEND_FOR_FILE_SQL),
    (inputs.commit_log_validate, inputs.COMMIT_LOG_VALIDATE_SQL),
    (text.file_packages_loose, text.FILE_PACKAGES_LOOSE_SQL),
    (trends.commit_py_changes, trends.COMMIT_PY_CHANGES_SQL),
    (trends.commit_files_build, trends.COMMIT_FILES_SQL),
    (inputs.commit_log_flat, inputs.COMMIT_LOG_FLAT_SQL),
    (graph.graph_export, graph.GRAPH_EXPORT_SQL),
    (graph.pair_occurrence_lines, graph.PAIR_OCCURRENCE_LINES_SQL),
    (graph.basket_node_counts, graph.BASKET_NODE_COUNTS_SQL),
    (graph.basket_edge_counts, graph.BASKET_EDGE_COUNTS_SQL),
    (graph.top_packages, graph.TOP_PACKAGES_SQL),
    (graph.top_pairs, graph.TOP_PAIRS_SQL),
    (graph.cooccurrence_graph_build, graph.COOCCURRENCE_GRAPH_SQL),
    (graph.package_recommendations, graph.PACKAGE_RECOMMENDATIONS_SQL),
    (text.package_keywords, text.PACKAGE_KEYWORDS_SQL),
    (history.package_retention, history.PACKAGE_RETENTION_SQL),
    (history.package_replacements, history.PACKAGE_REPLACEMENTS_SQL),
    (history.package_survival, history.PACKAGE_SURVIVAL_SQL),
    (trends.package_cooling_pairs, trends.PACKAGE_COOLING_PAIRS_SQL),
    (history.package_active_files, history.PACKAGE_ACTIVE_FILES_SQL),
    (history.package_spread_by_authors, history.PACKAGE_SPREAD_BY_AUTHORS_SQL),
    (history.repo_similar_repositories, history.REPO_SIMILAR_REPOSITORIES_SQL),
]


# sf0.01, and a small copy of the tables with nulls, repeated rows and repeated keys.
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for name in ("code_files", "commit_log", "file_versions", "basket_export", "watchlist_raw"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_dir, duck, job, sql):
    got = job(spark, tables_dir)
    want = duck.execute(sql).fetchall()
    assert len(want) > 0
    assert normalise(got.collect()) == normalise(want)


def test_file_baskets_match_sql(spark, tables_dir, duck):
    got = trends.file_packages_build(spark, tables_dir).collect()
    want = duck.execute("WITH " + trends.FILE_BASKETS_CTE + " SELECT * FROM baskets").fetchall()
    assert normalise(got) == normalise(want)
