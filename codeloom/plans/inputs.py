"""Jobs that look at the raw inputs: flattening, profiling, previews and commit checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.operators import transforms
from codeloom.sources import tables
from codeloom.workspace import new_run_dir


def commit_log_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.flatten_structs(tables.commit_log(spark, data_dir))


PROFILED = ("code_files", "commit_log", "basket_export", "watchlist_raw")


def table_profile(spark: SparkSession, data_dir: str, names: tuple[str, ...] = PROFILED) -> DataFrame:
    """Row count, type and non-null count of every top-level column of the named inputs."""
    parts = [transforms.table_profile(tables.read_table(spark, data_dir, name), name) for name in names]
    return reduce(DataFrame.unionByName, parts)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return transforms.preview_rows(tables.code_files(spark, data_dir), "id", n)


def commit_log_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem codes per distinct commit; clean commits and quarantined ones are written apart."""
    issues = transforms.commit_issues(tables.commit_log(spark, data_dir))
    run = new_run_dir(spark, "commit_checks")
    issues.write.mode("overwrite").parquet(f"{run}/checked")
    checked = spark.read.parquet(f"{run}/checked")
    log = tables.commit_log(spark, data_dir).dropDuplicates(["commit"])
    clean = log.join(checked.where(F.size("issues") == 0).select("commit"), "commit", "left_semi")
    clean.write.mode("overwrite").parquet(f"{run}/clean")
    checked.where(F.size("issues") > 0).write.mode("overwrite").parquet(f"{run}/quarantine")
    return checked


# DuckDB SQL over views named after the input tables, stating what the jobs above return; the tests compare each job with it.

PREVIEW_ROWS_SQL = """
SELECT id, sample_repo_name, sample_path, content FROM code_files ORDER BY id LIMIT 5
"""

COMMIT_LOG_VALIDATE_SQL = r"""
WITH per AS (
    SELECT commit, count(*) AS copies, any_value(author) AS author, any_value(committer) AS committer,
           any_value(difference) AS difference
    FROM commit_log GROUP BY commit
)
SELECT commit, CAST(copies AS BIGINT) AS copies, list_sort(list_filter([
    CASE WHEN author.date IS NULL THEN 'null_author_date' END,
    CASE WHEN epoch_us(author.date) < 1041379200000000 THEN 'author_before_2003' END,
    CASE WHEN epoch_us(author.date) >= 1483228800000000 THEN 'author_after_2016' END,
    CASE WHEN epoch_us(committer.date) < epoch_us(author.date) THEN 'committer_before_author' END,
    CASE WHEN author.time_sec IS NOT NULL AND author.time_sec <> floor(epoch_us(author.date) / 1000000)
         THEN 'time_sec_mismatch' END,
    CASE WHEN NOT coalesce(list_aggregate(list_transform(difference, lambda d: ends_with(d.new_path, '.py')), 'bool_or'), false)
         THEN 'no_py_change' END
], lambda x: x IS NOT NULL)) AS issues
FROM per
"""

COMMIT_LOG_FLAT_SQL = r"""
SELECT commit,
       author.name AS author_name, author.email AS author_email, author.time_sec AS author_time_sec,
       author.tz_offset AS author_tz_offset, author.date AS author_date,
       committer.name AS committer_name, committer.email AS committer_email, committer.time_sec AS committer_time_sec,
       committer.tz_offset AS committer_tz_offset, committer.date AS committer_date,
       subject, message, difference, repo_name
FROM commit_log
"""
