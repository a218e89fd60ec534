"""Jobs over file versions and repositories: how long packages stay, what replaces them, who spreads them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.operators import forks, similar_sets, suggestions, trends, versions
from codeloom.plans.trends import FILE_BASKETS_CTE, baskets
from codeloom.sources import stores, tables
from codeloom.workspace import cut_lineage, new_run_dir

log = logging.getLogger(__name__)


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(versions.dated_versions(tables.file_versions(spark, data_dir), tables.commit_log(spark, data_dir)))


def package_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the files adopting a package in a year that still import it in the snapshot."""
    return versions.package_retention(_versions(spark, data_dir), baskets(spark, data_dir))


def package_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """What files import instead, in the change that drops a package."""
    return versions.package_replacements(_versions(spark, data_dir))


def package_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated share of files that still import a package so many days after taking it up."""
    return versions.package_survival(_versions(spark, data_dir))


def package_active_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that import each package at the end of each month, with those gained and lost."""
    return versions.package_active_files(_versions(spark, data_dir))


def package_spread_by_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories that got a package from an author who had used it elsewhere."""
    return trends.package_spread_by_authors(tables.commit_log(spark, data_dir), baskets(spark, data_dir))


def repo_fork_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repository with the main repository of its forks, so that a copied project can be counted once."""
    return forks.fork_families(tables.commit_log(spark, data_dir))


def _package_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``owner, item``: each repository with the packages that its files import."""
    return baskets(spark, data_dir).select(F.col("repo_name").alias("owner"), F.explode("packages").alias("item")).distinct()


def repo_package_suggestions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Packages that each repository lacks, learned from what all repositories use together.

    How often the suggestions and plain popularity find packages held back for a test is saved beside the run's other
    files and logged.
    """
    owned = cut_lineage(_package_sets(spark, data_dir))
    report = stores.stage_table(suggestions.held_out_hits(owned, n), f"{new_run_dir(spark, 'package_suggestions')}/report")
    for r in report.collect():
        log.info("%s suggestions: %d of %d held-out packages found", r["method"], r["hits"], r["owners"])
    return suggestions.suggest(owned, n).select(F.col("owner").alias("repo_name"), "rank", F.col("item").alias("package"), "score")


def repo_similar_repositories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each repository, those with the most similar package sets."""
    owned = _package_sets(spark, data_dir)
    found = similar_sets.most_similar(owned, n)
    return found.select(F.col("owner").alias("repo_name"), "rank", F.col("similar").alias("similar_repo"), "common", "score")


# DuckDB SQL over views named after the input tables, stating what the jobs above return; the tests compare each job with it.

VERSIONS_CTE = r"""
versions AS (
    SELECT DISTINCT v.version_id, v.repo_name, v.file_path, c.ts,
           list_sort(list_distinct(list_concat(
               regexp_extract_all(v.content, '(?m)^ *from \.*(\w+)[\w.]* import', 1),
               regexp_extract_all(v.content, '(?m)^ *import \.*(\w+)[\w.]*', 1)))) AS packages
    FROM file_versions v JOIN (SELECT DISTINCT commit, author.date AS ts FROM commit_log) c USING (commit)
    WHERE c.ts IS NOT NULL AND v.content IS NOT NULL
)
"""

PACKAGE_RETENTION_SQL = "WITH " + VERSIONS_CTE + "," + FILE_BASKETS_CTE + """,
adopted AS (
    SELECT repo_name, file_path, package, min(ts) AS ts
    FROM (SELECT repo_name, file_path, ts, unnest(packages) AS package FROM versions) GROUP BY ALL
),
judged AS (
    SELECT package, CAST(year(ts AT TIME ZONE 'UTC') AS INTEGER) AS year, EXISTS (
        SELECT 1 FROM baskets b
        WHERE b.repo_name = a.repo_name AND b.file_path = a.file_path AND list_contains(b.packages, a.package)) AS kept
    FROM adopted a
)
SELECT package, year, count(*) AS files, count(*) FILTER (kept) AS retained, count(*) FILTER (kept) / count(*) AS share
FROM judged GROUP BY package, year
"""

PACKAGE_REPLACEMENTS_SQL = "WITH " + VERSIONS_CTE + """,
steps AS (
    SELECT repo_name, file_path, packages AS later,
           lag(packages) OVER (PARTITION BY repo_name, file_path ORDER BY ts, version_id) AS earlier
    FROM versions
),
dropped AS (
    SELECT repo_name, file_path, earlier, later, old_package
    FROM (SELECT *, unnest(earlier) AS old_package FROM steps) WHERE NOT list_contains(later, old_package)
),
switched AS (
    SELECT * FROM (SELECT *, unnest(later) AS new_package FROM dropped) WHERE NOT list_contains(earlier, new_package)
),
old AS (SELECT old_package, count(DISTINCT (repo_name, file_path)) AS old_files FROM dropped GROUP BY old_package),
pairs AS (
    SELECT old_package, new_package, count(DISTINCT (repo_name, file_path)) AS files FROM switched GROUP BY old_package, new_package
)
SELECT old_package, new_package, files, old_files, files / old_files AS share FROM pairs JOIN old USING (old_package)
"""

PACKAGE_ACTIVE_FILES_SQL = "WITH " + VERSIONS_CTE + """,
months AS (SELECT CAST(unnest(generate_series(DATE '2002-12-01', DATE '2016-05-01', INTERVAL 1 MONTH)) AS DATE) AS month),
states AS (
    SELECT m.month, v.repo_name, v.file_path, arg_max(v.packages, (v.ts, v.version_id)) AS packages
    FROM months m JOIN versions v ON (v.ts AT TIME ZONE 'UTC') < m.month + INTERVAL 1 MONTH
    GROUP BY m.month, v.repo_name, v.file_path
),
active AS (SELECT month, repo_name, file_path, unnest(packages) AS package FROM states),
moves AS (
    SELECT coalesce(a.package, b.package) AS package, coalesce(a.month, CAST(b.month + INTERVAL 1 MONTH AS DATE)) AS month,
           a.month IS NOT NULL AS now, b.month IS NOT NULL AS before
    FROM active a FULL JOIN active b
      ON a.package = b.package AND a.repo_name = b.repo_name AND a.file_path = b.file_path AND a.month = b.month + INTERVAL 1 MONTH
)
SELECT package, month, count(*) FILTER (now) AS active_files, count(*) FILTER (now AND NOT before) AS gained,
       count(*) FILTER (before AND NOT now) AS lost
FROM moves WHERE month BETWEEN DATE '2003-01-01' AND DATE '2016-05-01' GROUP BY package, month
"""

PACKAGE_SPREAD_BY_AUTHORS_SQL = "WITH " + FILE_BASKETS_CTE + """,
paths AS (
    SELECT author.date AS ts, lower(author.email) AS author, repo_name AS repos, unnest(difference).new_path AS file_path FROM commit_log
),
changes AS (SELECT ts, author, file_path, unnest(repos) AS repo_name FROM paths WHERE ends_with(file_path, '.py') AND ts IS NOT NULL),
uses AS (SELECT DISTINCT ts, author, repo_name, unnest(packages) AS package FROM changes JOIN baskets USING (repo_name, file_path)),
adoptions AS (SELECT package, repo_name, min(ts) AS ts FROM uses GROUP BY package, repo_name),
carriers AS (
    SELECT DISTINCT a.package, a.repo_name FROM adoptions a
    JOIN uses u ON u.package = a.package AND u.repo_name = a.repo_name AND u.ts = a.ts
    JOIN uses e ON e.package = a.package AND e.author = u.author AND e.repo_name <> a.repo_name AND e.ts < a.ts
)
SELECT package, count(*) AS repositories, count(c.repo_name) AS carried, count(c.repo_name) / count(*) AS share
FROM adoptions LEFT JOIN carriers c USING (package, repo_name) GROUP BY package
"""

REPO_SIMILAR_REPOSITORIES_SQL = "WITH " + FILE_BASKETS_CTE + """,
owned AS (SELECT DISTINCT repo_name, unnest(packages) AS package FROM baskets),
sizes AS (SELECT repo_name, count(*) AS size FROM owned GROUP BY repo_name),
pairs AS (
    SELECT a.repo_name, b.repo_name AS similar_repo, count(*) AS common
    FROM owned a JOIN owned b ON a.package = b.package AND a.repo_name <> b.repo_name GROUP BY a.repo_name, b.repo_name
),
scored AS (
    SELECT p.*, p.common / (x.size + y.size - p.common) AS score
    FROM pairs p JOIN sizes x ON x.repo_name = p.repo_name JOIN sizes y ON y.repo_name = p.similar_repo
)
SELECT repo_name, CAST(row_number() OVER (PARTITION BY repo_name ORDER BY score DESC, similar_repo) AS INTEGER) AS rank,
       similar_repo, common, score
FROM scored QUALIFY rank <= 10
"""

PACKAGE_SURVIVAL_SQL = "WITH " + VERSIONS_CTE + """,
dated AS (
    SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, row_number() OVER (PARTITION BY repo_name, file_path ORDER BY ts, version_id) AS i
    FROM versions WHERE ts >= TIMESTAMPTZ '2003-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2016-06-01 00:00:00+00'
),
adopted AS (
    SELECT repo_name, file_path, package, min(i) AS i, arg_min(date, i) AS date
    FROM (SELECT repo_name, file_path, i, date, unnest(packages) AS package FROM dated) GROUP BY ALL
),
kept AS (
    SELECT a.package, min(d.date) AS dropped, coalesce(min(d.date), DATE '2016-06-01') - any_value(a.date) AS days
    FROM adopted a LEFT JOIN dated d
        ON d.repo_name = a.repo_name AND d.file_path = a.file_path AND d.i > a.i AND NOT list_contains(d.packages, a.package)
    GROUP BY a.repo_name, a.file_path, a.package
),
lengths AS (SELECT DISTINCT package, 0 AS days FROM kept UNION SELECT package, days FROM kept WHERE dropped IS NOT NULL),
counted AS (
    SELECT l.package, l.days, count(*) FILTER (k.days >= l.days) AS at_risk,
           count(*) FILTER (k.days = l.days AND k.dropped IS NOT NULL) AS dropped
    FROM lengths l JOIN kept k USING (package) GROUP BY l.package, l.days
)
SELECT package, CAST(days AS INTEGER) AS days, at_risk, dropped,
       product(1 - dropped / at_risk) OVER (PARTITION BY package ORDER BY days) AS survival
FROM counted
"""

REPO_FORK_FAMILIES_SQL = """
WITH RECURSIVE named AS (SELECT DISTINCT * FROM (SELECT commit, unnest(repo_name) AS repo FROM commit_log) WHERE repo IS NOT NULL),
repos AS (SELECT repo, count(*) AS commits FROM named GROUP BY repo),
links AS (SELECT DISTINCT a.repo AS a, b.repo AS b FROM named a JOIN named b USING (commit)),
family AS (SELECT repo AS member, repo AS other FROM repos UNION SELECT f.member, l.b FROM family f JOIN links l ON l.a = f.other),
mains AS (
    SELECT f.member, first(f.other ORDER BY r.commits DESC, f.other) AS main_repo, count(*) AS family_size
    FROM family f JOIN repos r ON r.repo = f.other GROUP BY f.member
)
SELECT repo AS repo_name, commits, main_repo, family_size FROM repos JOIN mains ON member = repo
"""
