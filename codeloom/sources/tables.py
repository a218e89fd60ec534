"""Declared schemas of the five raw inputs and their readers.

Reading with a declared schema skips schema inference, keeps types stable across shards, and lets the
Parquet scan prune columns (including nested struct fields) and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PERSON = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("time_sec", T.LongType()),
        T.StructField("tz_offset", T.LongType()),
        T.StructField("date", T.TimestampType()),
    ]
)

CODE_FILES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("sample_repo_name", T.StringType()),
        T.StructField("sample_path", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

COMMIT_LOG = T.StructType(
    [
        T.StructField("commit", T.StringType()),
        T.StructField("author", PERSON),
        T.StructField("committer", PERSON),
        T.StructField("subject", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField(
            "difference",
            T.ArrayType(
                T.StructType(
                    [T.StructField("old_path", T.StringType()), T.StructField("new_path", T.StringType())]
                )
            ),
        ),
        T.StructField("repo_name", T.ArrayType(T.StringType())),
    ]
)

FILE_VERSIONS = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("version_id", "commit", "repo_name", "file_path", "content")]
)

TEXT_LINES = T.StructType([T.StructField("line", T.StringType())])

BASKET = T.StructType(
    [
        T.StructField("repo_name", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_id", T.StringType()),
        T.StructField("packages", T.ArrayType(T.StringType())),
    ]
)

TABLES = {
    "code_files": CODE_FILES,
    "commit_log": COMMIT_LOG,
    "file_versions": FILE_VERSIONS,
    "basket_export": TEXT_LINES,
    "watchlist_raw": TEXT_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the five inputs from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def code_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "code_files")


def commit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "commit_log")


def file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_versions")


def basket_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_export")


def watchlist_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist_raw")
