"""Jobs over source files and commit history: baskets, first sightings, daily counts and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.operators import cooccurrence as co
from codeloom.operators import extract, recommend, sequences, trends, turning_points
from codeloom.plans.graph import GRAPH_EDGES_CTE, graph_edges
from codeloom.sources import stores, tables, watchlist
from codeloom.workspace import cut_lineage, new_run_dir


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchored-import baskets of the source files (not saved)."""
    return extract.file_packages(tables.code_files(spark, data_dir))


def file_packages_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and save the file-basket table; returns the saved table."""
    return stores.stage_table(baskets(spark, data_dir), f"{new_run_dir(spark, 'file_packages')}/table")


def package_own_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many files import each name from their own repository rather than from an outside package."""
    return extract.own_modules(tables.code_files(spark, data_dir))


def commit_py_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage commits that change ``.py`` files, one row per commit and repository."""
    staged = trends.commit_py_changes(tables.commit_log(spark, data_dir))
    return stores.stage_table(staged, f"{new_run_dir(spark, 'commit_py')}/table")


def commit_files_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ``.py`` changes to the file baskets on repository and path; saves the joined table."""
    joined = trends.commit_files(tables.commit_log(spark, data_dir), baskets(spark, data_dir))
    return stores.stage_table(joined, f"{new_run_dir(spark, 'commit_content')}/table")


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.file_first_seen(tables.commit_log(spark, data_dir), baskets(spark, data_dir))


def file_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_seen(spark, data_dir)


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily first-seen file counts per package (not saved)."""
    return trends.daily_file_counts(first_seen(spark, data_dir))


def daily_file_counts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the daily counts store, laid out for lookup by package and date."""
    return stores.save_daily_counts(daily_counts(spark, data_dir), f"{new_run_dir(spark, 'daily_counts')}/store")


def daily_counts_lookup(spark: SparkSession, data_dir: str, packages=None, start=trends.TREND_START, end=trends.TREND_END) -> DataFrame:
    """Stored daily counts of the chosen packages with ``start <= date < end``."""
    store = daily_file_counts_build(spark, data_dir)
    return trends.select_dates(trends.select_packages(store, packages), start, end)


def monthly_file_counts(spark: SparkSession, data_dir: str, gaps: str = "zero", start=trends.TREND_START, end=trends.TREND_END) -> DataFrame:
    chosen = trends.select_dates(daily_counts(spark, data_dir), start, end)
    return trends.monthly_counts(chosen, gaps)


def usage_trend(spark: SparkSession, data_dir: str, packages=None) -> DataFrame:
    return trends.usage_trend(cut_lineage(daily_counts(spark, data_dir)), packages)


def save_daily_counts(spark: SparkSession, data_dir: str) -> str:
    """Build the daily counts once and save them; returns the folder that lookups read."""
    path = f"{new_run_dir(spark, 'daily_counts')}/store"
    stores.save_daily_counts(daily_counts(spark, data_dir), path)
    return path


def lookup_trend(spark: SparkSession, store_dir: str, packages) -> DataFrame:
    """Smoothed adoption curves of the requested packages (a list or a one-column table) from saved daily counts.

    Curves share one scale from 0 to 100. Unknown names give no rows, and neither does an empty list.
    """
    return trends.usage_trend(stores.load_daily_counts(spark, store_dir), packages)


def trend_lookup(spark: SparkSession, data_dir: str, packages=None) -> DataFrame:
    """Save the daily counts, then look up the requested packages in them; the watchlist's packages by default."""
    if packages is None:
        packages = watchlist.watchlist_rows(tables.watchlist_raw(spark, data_dir)).select("package").distinct()
    return lookup_trend(spark, save_daily_counts(spark, data_dir), packages)


def trend_peak_scaled(spark: SparkSession, data_dir: str, packages=None) -> DataFrame:
    return trends.trend_peak_scaled(cut_lineage(daily_counts(spark, data_dir)), packages)


def top_package_trends(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return trends.top_package_trends(cut_lineage(daily_counts(spark, data_dir)), n)


def _top_monthly(spark: SparkSession, data_dir: str, n: int = 10):
    daily = cut_lineage(daily_counts(spark, data_dir))
    top = [r["package"] for r in trends.top_adopted(daily, n).collect()]
    monthly = trends.monthly_counts(trends.select_dates(daily), "zero")
    return monthly, top


def trend_matrix(spark: SparkSession, data_dir: str, packages=None, n: int = 10) -> DataFrame:
    """Month by package matrix of monthly counts; defaults to the ``n`` most adopted packages."""
    monthly, top = _top_monthly(spark, data_dir, n)
    return trends.trend_matrix(monthly, packages if packages is not None else top)


def trend_unpivot(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Long form of the matrix of the ``n`` most adopted packages, missing cells dropped."""
    monthly, top = _top_monthly(spark, data_dir, n)
    return trends.trend_unpivot(trends.trend_matrix(monthly, top))


def package_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The months from which a package's share of all new adoptions stays at another level."""
    return turning_points.turning_points(trends.monthly_counts(trends.select_dates(daily_counts(spark, data_dir)), "null"))


def package_adoption_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.adoption_growth(daily_counts(spark, data_dir))


def package_adoption_by_repo_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen files per package and repository age band: new projects versus migrations."""
    return trends.adoption_by_repo_age(tables.commit_log(spark, data_dir), baskets(spark, data_dir))


def commit_authors_per_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct authors whose first touch of a file brings each package, per year: who drives adoption."""
    return trends.authors_per_package(tables.commit_log(spark, data_dir), baskets(spark, data_dir))


def repo_package_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.repo_package_counts(baskets(spark, data_dir))


def recommend_for_file(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Five suggestions per source file from the export's co-occurrence graph."""
    edges = graph_edges(spark, data_dir)
    return recommend.recommend_for_files(baskets(spark, data_dir), edges, n)


def _yearly_packages(spark: SparkSession, data_dir: str, first_year: int, last_year: int) -> DataFrame:
    """``year, file_id, package`` of the files first committed in each year."""
    commits = tables.commit_log(spark, data_dir)
    files = baskets(spark, data_dir)
    earliest = (
        trends.changed_py_files(commits)
        .where(F.col("author_date").isNotNull())
        .groupBy("repo_name", "file_path")
        .agg(F.min("author_date").alias("author_date"))
    )
    dated = earliest.join(files, ["repo_name", "file_path"]).select(
        "file_id", F.year(trends.utc_date("author_date")).alias("year"), "packages"
    ).where(F.col("year").between(first_year, last_year))
    return cut_lineage(dated.select("year", "file_id", F.explode("packages").alias("package")))


def package_cooling_pairs(spark: SparkSession, data_dir: str, first_year: int = 2003, last_year: int = 2016) -> DataFrame:
    """Package pairs that new files use together less often than in their best year, the largest fall first."""
    return co.cooling_pairs(_yearly_packages(spark, data_dir, first_year, last_year))


def repo_adoption_order(spark: SparkSession, data_dir: str, min_percent: int = 1) -> DataFrame:
    """Orders in which repositories take up packages, followed by more than five and by ``min_percent`` % of them."""
    earliest = (
        trends.changed_py_files(tables.commit_log(spark, data_dir)).where(F.col("author_date").isNotNull())
        .groupBy("repo_name", "file_path").agg(F.min("author_date").alias("author_date"))
    )
    files = earliest.join(baskets(spark, data_dir), ["repo_name", "file_path"]).select("repo_name", "author_date", F.explode("packages").alias("item"))
    adopted = files.groupBy(F.col("repo_name").alias("owner"), "item").agg(trends.utc_date(F.min("author_date")).alias("date"))
    return sequences.adoption_orders(adopted, min_percent=min_percent).withColumnRenamed("owners", "repositories")


def yearly_npmi_graph(spark: SparkSession, data_dir: str, first_year: int = 2003, last_year: int = 2016) -> DataFrame:
    """Per first-commit year, NPMI of the pairs kept among that year's files (year's own totals)."""
    rows = _yearly_packages(spark, data_dir, first_year, last_year)
    nodes = rows.groupBy("year", "package").agg(F.count(F.lit(1)).alias("count"))
    frequent = nodes.where(F.col("count") >= co.MIN_PAIR_COUNT).select("year", "package")
    kept_rows = rows.join(frequent, ["year", "package"], "left_semi")
    per_file = kept_rows.groupBy("year", "file_id").agg(F.array_sort(F.collect_list("package")).alias("packages"))
    first = per_file.select("year", "file_id", "packages", F.posexplode("packages").alias("pos", "package1"))
    pairs = first.select(
        "year", "package1", F.explode(F.slice("packages", F.col("pos") + 2, F.size("packages"))).alias("package2")
    )
    kept = pairs.groupBy("year", "package1", "package2").agg(F.count(F.lit(1)).alias("count")).where(
        F.col("count") >= co.MIN_PAIR_COUNT
    )
    n_nodes = nodes.groupBy("year").agg(F.sum("count").cast("double").alias("N"))
    n_pairs = kept.groupBy("year").agg(F.sum("count").cast("double").alias("E"))
    c1 = nodes.select("year", F.col("package").alias("package1"), F.col("count").alias("c1"))
    c2 = nodes.select("year", F.col("package").alias("package2"), F.col("count").alias("c2"))
    scored = kept.join(c1, ["year", "package1"]).join(c2, ["year", "package2"]).join(n_nodes, "year").join(n_pairs, "year")
    pxy = F.col("count") / F.col("E")
    pmi = F.log(pxy) - F.log(F.col("c1") / F.col("N")) - F.log(F.col("c2") / F.col("N"))
    return scored.select(
        F.col("year").cast("int"), "package1", "package2", "count", F.try_divide(pmi, -F.log(pxy)).alias("npmi")
    )


# DuckDB SQL over views named after the input tables, stating what the jobs above return; the tests compare each job with it.

FILE_BASKETS_CTE = r"""
files AS (
    SELECT DISTINCT ON (id) sample_repo_name AS repo_name, sample_path AS file_path, id AS file_id, content
    FROM code_files WHERE content IS NOT NULL
),
names AS (
    SELECT file_id, unnest(list_concat(
        regexp_extract_all(content, '(?m)^ *from \.*(\w+)[\w.]* import', 1),
        regexp_extract_all(content, '(?m)^ *import \.*(\w+)[\w.]*', 1))) AS package
    FROM files
),
baskets AS (
    SELECT f.repo_name, f.file_path, f.file_id, list_sort(list_distinct(list(n.package))) AS packages
    FROM files f JOIN names n USING (file_id)
    GROUP BY f.repo_name, f.file_path, f.file_id
)
"""

FIRST_SEEN_CTE = FILE_BASKETS_CTE + r""",
paths AS (
    SELECT author.date AS author_date, repo_name AS repos, unnest(difference).new_path AS file_path FROM commit_log
),
py AS (
    SELECT unnest(repos) AS repo_name, file_path, author_date
    FROM paths WHERE ends_with(file_path, '.py') AND author_date IS NOT NULL
),
earliest AS (
    SELECT repo_name, file_path, min(author_date) AS author_date FROM py GROUP BY repo_name, file_path
),
first_seen AS (
    SELECT unnest(b.packages) AS package, b.file_id,
           DATE '1970-01-01' + CAST(floor(epoch_us(e.author_date) / 86400000000) AS INTEGER) AS first_date
    FROM earliest e JOIN baskets b USING (repo_name, file_path)
)
"""

FILE_FIRST_SEEN_SQL = "WITH " + FIRST_SEEN_CTE + """
SELECT package, file_id, first_date FROM first_seen
"""

DAILY_FILE_COUNTS_SQL = "WITH " + FIRST_SEEN_CTE + """
SELECT package, first_date AS date, CAST(count(*) AS BIGINT) AS file_count FROM first_seen GROUP BY package, first_date
"""

REPO_PACKAGE_COUNTS_SQL = "WITH " + FILE_BASKETS_CTE + """,
per_pair AS (
    SELECT repo_name, unnest(packages) AS package FROM baskets
),
per_repo AS (SELECT repo_name, count(*) AS repo_files FROM baskets GROUP BY repo_name)
SELECT p.repo_name, p.package, CAST(count(*) AS BIGINT) AS files, count(*) / any_value(r.repo_files) AS share
FROM per_pair p JOIN per_repo r USING (repo_name)
GROUP BY p.repo_name, p.package
"""

MONTHLY_CTE = FIRST_SEEN_CTE + r""",
daily AS (SELECT package, first_date AS date, count(*) AS n FROM first_seen GROUP BY package, first_date),
monthly AS (
    SELECT package, CAST(date_trunc('month', date) AS DATE) AS month, sum(n) AS n
    FROM daily WHERE date >= DATE '2003-01-01' AND date < DATE '2016-06-01'
    GROUP BY package, CAST(date_trunc('month', date) AS DATE)
),
span AS (SELECT package, min(month) AS lo, max(month) AS hi FROM monthly GROUP BY package),
grid AS (
    SELECT package, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM span
),
filled AS (
    SELECT g.package, g.month, CAST(coalesce(m.n, 0) AS BIGINT) AS file_count
    FROM grid g LEFT JOIN monthly m USING (package, month)
)
"""

MONTHLY_FILE_COUNTS_SQL = "WITH " + MONTHLY_CTE + """
SELECT package, month, file_count FROM filled
"""

USAGE_TREND_SQL = "WITH " + MONTHLY_CTE + """,
means AS (
    SELECT package, month, (file_count + lag(file_count) OVER w) / 2.0 AS mean2, lag(month) OVER w AS prev
    FROM filled WINDOW w AS (PARTITION BY package ORDER BY month)
),
kept AS (SELECT package, month, mean2 FROM means WHERE prev IS NOT NULL),
bounds AS (SELECT min(mean2) AS lo, max(mean2) AS hi FROM kept)
SELECT package, month, CASE WHEN hi = lo THEN NULL ELSE 100 * (mean2 - lo) / (hi - lo) END AS usage
FROM kept CROSS JOIN bounds
"""

ADOPTION_GROWTH_SQL = "WITH " + FIRST_SEEN_CTE + """,
yearly AS (
    SELECT package, CAST(year(first_date) AS INTEGER) AS year, count(*) AS files
    FROM first_seen WHERE first_date >= DATE '2003-01-01' AND first_date <= DATE '2016-12-31'
    GROUP BY package, year(first_date)
)
SELECT y.package, y.year, CAST(y.files AS BIGINT) AS files, CAST(coalesce(p.files, 0) AS BIGINT) AS prev_files,
       CASE WHEN p.files IS NULL THEN NULL ELSE y.files / p.files - 1 END AS growth
FROM yearly y LEFT JOIN yearly p ON p.package = y.package AND p.year = y.year - 1
"""

DAILY_COUNTS_LOOKUP_SQL = "WITH " + FIRST_SEEN_CTE + """
SELECT package, first_date AS date, CAST(count(*) AS BIGINT) AS file_count
FROM first_seen WHERE first_date >= DATE '2003-01-01' AND first_date < DATE '2016-06-01'
GROUP BY package, first_date
"""

SMOOTHED_CTE = MONTHLY_CTE + r""",
means AS (
    SELECT package, month, (file_count + lag(file_count) OVER w) / 2.0 AS mean2, lag(month) OVER w AS prev
    FROM filled WINDOW w AS (PARTITION BY package ORDER BY month)
),
kept AS (SELECT package, month, mean2 FROM means WHERE prev IS NOT NULL)
"""

TREND_PEAK_SCALED_SQL = "WITH " + SMOOTHED_CTE + """
SELECT package, month, CASE WHEN peak = 0 THEN NULL ELSE 100 * mean2 / peak END AS usage
FROM kept CROSS JOIN (SELECT max(mean2) AS peak FROM kept)
"""

TOP_PACKAGE_TRENDS_SQL = "WITH " + SMOOTHED_CTE + """,
top AS (
    SELECT package, CAST(row_number() OVER (ORDER BY sum(n) DESC, package) AS INTEGER) AS rank
    FROM monthly GROUP BY package ORDER BY sum(n) DESC, package LIMIT 10
),
chosen AS (SELECT t.rank, k.package, k.month, k.mean2 FROM kept k JOIN top t USING (package)),
bounds AS (SELECT min(mean2) AS lo, max(mean2) AS hi FROM chosen)
SELECT rank, package, month, CASE WHEN hi = lo THEN NULL ELSE 100 * (mean2 - lo) / (hi - lo) END AS usage
FROM chosen CROSS JOIN bounds
"""

TREND_UNPIVOT_SQL = "WITH " + MONTHLY_CTE + """,
top AS (SELECT package FROM filled GROUP BY package ORDER BY sum(file_count) DESC, package LIMIT 10)
SELECT month, package, CAST(file_count AS DOUBLE) AS file_count FROM filled WHERE package IN (SELECT package FROM top)
"""

YEARLY_NPMI_GRAPH_SQL = "WITH " + FILE_BASKETS_CTE + r""",
paths AS (
    SELECT author.date AS author_date, repo_name AS repos, unnest(difference).new_path AS file_path FROM commit_log
),
py AS (
    SELECT unnest(repos) AS repo_name, file_path, author_date
    FROM paths WHERE ends_with(file_path, '.py') AND author_date IS NOT NULL
),
earliest AS (SELECT repo_name, file_path, min(author_date) AS author_date FROM py GROUP BY repo_name, file_path),
file_years AS (
    SELECT b.file_id, b.packages,
           year(DATE '1970-01-01' + CAST(floor(epoch_us(e.author_date) / 86400000000) AS INTEGER)) AS year
    FROM earliest e JOIN baskets b USING (repo_name, file_path)
),
year_rows AS (
    SELECT year, file_id, unnest(packages) AS package FROM file_years WHERE year BETWEEN 2003 AND 2016
),
nodes AS (SELECT year, package, count(*) AS c FROM year_rows GROUP BY year, package),
kept AS (
    SELECT a.year, a.package AS package1, b.package AS package2, count(*) AS n
    FROM year_rows a JOIN year_rows b ON a.year = b.year AND a.file_id = b.file_id AND a.package < b.package
    GROUP BY a.year, a.package, b.package HAVING count(*) > 5
),
node_totals AS (SELECT year, sum(c) AS big_n FROM nodes GROUP BY year),
pair_totals AS (SELECT year, sum(n) AS big_e FROM kept GROUP BY year)
SELECT CAST(k.year AS INTEGER) AS year, k.package1, k.package2, CAST(k.n AS BIGINT) AS count,
       CASE WHEN e.big_e = k.n THEN NULL
            ELSE (ln(k.n / e.big_e) - ln(x.c / t.big_n) - ln(y.c / t.big_n)) / (-ln(k.n / e.big_e)) END AS npmi
FROM kept k
JOIN node_totals t USING (year) JOIN pair_totals e USING (year)
JOIN nodes x ON x.year = k.year AND x.package = k.package1
JOIN nodes y ON y.year = k.year AND y.package = k.package2
"""

RECOMMEND_FOR_FILE_SQL = "WITH " + FILE_BASKETS_CTE + "," + GRAPH_EDGES_CTE + """,
directed AS (
    SELECT package1 AS s, package2 AS v, coalesce(weight, 0) AS w FROM graph
    UNION ALL SELECT package2, package1, coalesce(weight, 0) FROM graph
),
held AS (SELECT file_id, unnest(packages) AS package, packages FROM baskets),
candidates AS (
    SELECT h.file_id, d.v AS package, sum(d.w) AS score
    FROM held h JOIN directed d ON d.s = h.package
    WHERE NOT list_contains(h.packages, d.v)
    GROUP BY h.file_id, d.v
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY round(score, 9) DESC, package) AS rank FROM candidates)
SELECT file_id, CAST(rank AS INTEGER) AS rank, package, score FROM ranked WHERE rank <= 5
"""

COMMIT_PY_CHANGES_SQL = r"""
WITH once AS (SELECT DISTINCT ON (commit) * FROM commit_log),
py AS (
    SELECT *, list_filter(list_transform(difference, lambda d: d.new_path), lambda p: ends_with(p, '.py')) AS py_paths
    FROM once
)
SELECT commit, unnest(repo_name) AS repo_name,
       author.name AS author_name, author.email AS author_email, author.time_sec AS author_time_sec,
       author.tz_offset AS author_tz_offset, author.date AS author_date,
       committer.name AS committer_name, committer.email AS committer_email, committer.time_sec AS committer_time_sec,
       committer.tz_offset AS committer_tz_offset, committer.date AS committer_date,
       subject, message, py_paths
FROM py WHERE len(py_paths) > 0
"""

COMMIT_FILES_SQL = "WITH " + FILE_BASKETS_CTE + r""",
paths AS (
    SELECT commit, author.date AS author_date, repo_name AS repos, unnest(difference).new_path AS file_path FROM commit_log
),
py AS (
    SELECT DISTINCT commit, unnest(repos) AS repo_name, file_path, author_date FROM paths WHERE ends_with(file_path, '.py')
)
SELECT DISTINCT p.commit, p.repo_name, p.file_path, b.file_id, p.author_date, b.packages
FROM py p JOIN baskets b USING (repo_name, file_path)
"""

ADOPTION_BY_REPO_AGE_SQL = "WITH " + FILE_BASKETS_CTE + r""",
paths AS (
    SELECT author.date AS author_date, repo_name AS repos, unnest(difference).new_path AS file_path FROM commit_log
),
py AS (
    SELECT unnest(repos) AS repo_name, file_path, author_date
    FROM paths WHERE ends_with(file_path, '.py') AND author_date IS NOT NULL
),
earliest AS (
    SELECT repo_name, file_path,
           DATE '1970-01-01' + CAST(floor(epoch_us(min(author_date)) / 86400000000) AS INTEGER) AS first_date
    FROM py GROUP BY repo_name, file_path
),
starts AS (
    SELECT repo_name,
           DATE '1970-01-01' + CAST(floor(epoch_us(min(author_date)) / 86400000000) AS INTEGER) AS repo_start
    FROM (SELECT author.date AS author_date, unnest(repo_name) AS repo_name FROM commit_log)
    WHERE author_date IS NOT NULL GROUP BY repo_name
),
aged AS (
    SELECT unnest(b.packages) AS package, CAST(year(e.first_date) - year(s.repo_start)
                - CAST(strftime(e.first_date, '%m%d') < strftime(s.repo_start, '%m%d') AS INTEGER) AS INTEGER) AS repo_age_years
    FROM earliest e JOIN baskets b USING (repo_name, file_path) JOIN starts s USING (repo_name)
),
counts AS (SELECT package, repo_age_years, count(*) AS files FROM aged GROUP BY package, repo_age_years)
SELECT package, repo_age_years, CAST(files AS BIGINT) AS files, files / sum(files) OVER (PARTITION BY package) AS share
FROM counts
"""

COMMIT_AUTHORS_PER_PACKAGE_SQL = "WITH " + FILE_BASKETS_CTE + r""",
paths AS (
    SELECT author.date AS author_date, {'name': trim(author.name), 'email': lower(trim(author.email))} AS author,
           repo_name AS repos, unnest(difference).new_path AS file_path
    FROM commit_log
),
py AS (
    SELECT unnest(repos) AS repo_name, file_path, author_date, author
    FROM paths WHERE ends_with(file_path, '.py') AND author_date IS NOT NULL
),
earliest AS (SELECT repo_name, file_path, min(author_date) AS author_date FROM py GROUP BY repo_name, file_path),
firsts AS (
    SELECT DISTINCT p.repo_name, p.file_path, p.author,
           DATE '1970-01-01' + CAST(floor(epoch_us(p.author_date) / 86400000000) AS INTEGER) AS first_date
    FROM py p JOIN earliest e USING (repo_name, file_path, author_date)
),
touched AS (
    SELECT unnest(b.packages) AS package, CAST(year(f.first_date) AS INTEGER) AS year, f.author, b.file_id
    FROM firsts f JOIN baskets b USING (repo_name, file_path)
)
SELECT package, year, CAST(count(DISTINCT author) AS BIGINT) AS authors, CAST(count(DISTINCT file_id) AS BIGINT) AS files
FROM touched GROUP BY package, year
"""

YEAR_ROWS_CTE = YEARLY_NPMI_GRAPH_SQL.removeprefix("WITH ").split("nodes AS")[0].rstrip().rstrip(",")

PACKAGE_COOLING_PAIRS_SQL = "WITH " + YEAR_ROWS_CTE + """,
counts AS (SELECT year, package, count(*) AS n FROM year_rows GROUP BY ALL),
both_files AS (
    SELECT a.year, a.package AS package1, b.package AS package2, count(*) AS n
    FROM year_rows a JOIN year_rows b ON a.year = b.year AND a.file_id = b.file_id AND a.package < b.package GROUP BY ALL
),
pairs AS (SELECT DISTINCT package1, package2 FROM both_files WHERE n > 5),
yearly AS (
    SELECT p.package1, p.package2, y.year, coalesce(b.n, 0) AS files,
           coalesce(c1.n, 0) + coalesce(c2.n, 0) - coalesce(b.n, 0) AS either
    FROM pairs p CROSS JOIN (SELECT DISTINCT year FROM counts) y
    LEFT JOIN counts c1 ON c1.year = y.year AND c1.package = p.package1
    LEFT JOIN counts c2 ON c2.year = y.year AND c2.package = p.package2
    LEFT JOIN both_files b ON b.year = y.year AND b.package1 = p.package1 AND b.package2 = p.package2
),
shared AS (SELECT *, round(files / either, 9) AS share FROM yearly WHERE either > 0),
peaks AS (
    SELECT *, row_number() OVER (PARTITION BY package1, package2 ORDER BY share DESC, year) AS r FROM shared WHERE files > 5
),
lasts AS (SELECT *, row_number() OVER (PARTITION BY package1, package2 ORDER BY year DESC) AS r FROM shared WHERE either > 5)
SELECT row_number() OVER (ORDER BY round(p.share - l.share, 9) DESC, package1, package2) AS rank, package1, package2,
       CAST(p.year AS INTEGER) AS peak_year, p.files AS peak_files, p.share AS peak_share,
       CAST(l.year AS INTEGER) AS last_year, l.files AS last_files, l.share AS last_share, p.share - l.share AS fall
FROM peaks p JOIN lasts l USING (package1, package2)
WHERE p.r = 1 AND l.r = 1 AND p.share > l.share
"""

PACKAGE_OWN_MODULES_SQL = "WITH " + FILE_BASKETS_CTE + r""",
uses AS (
    SELECT b.repo_name, b.file_id, b.package, regexp_matches(f.content, '(?m)^ *(from \.*\.' || b.package || '\b[\w.]* import|import \.*\.' || b.package || '\b)') AS relative
    FROM (SELECT repo_name, file_id, unnest(packages) AS package FROM baskets) b JOIN files f USING (file_id)
),
paths AS (SELECT DISTINCT sample_repo_name AS repo_name, '/' || sample_path AS path FROM code_files),
judged AS (
    SELECT package, relative OR EXISTS (
        SELECT 1 FROM paths p WHERE p.repo_name = u.repo_name
        AND (contains(p.path, '/' || u.package || '/') OR ends_with(p.path, '/' || u.package || '.py'))) AS own
    FROM uses u
)
SELECT package, count(*) AS files, count(*) FILTER (own) AS own_files, count(*) FILTER (own) / count(*) AS share FROM judged GROUP BY package
"""
