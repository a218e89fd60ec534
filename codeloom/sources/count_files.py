"""Key-count text files: ``JSON key <TAB> count`` per line, keyed by a string or a pair.

Writing renders the key with ``to_json`` (a one-element array with its brackets cut for a single key);
reading decodes it with ``from_json`` and sums keys that occur on several lines or in several files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def count_lines(counts: DataFrame, key_cols: Sequence[str], count_col: str = "count") -> DataFrame:
    """The text lines of ``counts`` as a single ``value`` column."""
    key = F.to_json(F.array(*key_cols))
    if len(key_cols) == 1:
        key = F.expr("substring(k, 2, length(k) - 2)").alias("k")
        rendered = counts.select(F.to_json(F.array(*key_cols)).alias("k"), count_col).select(key, count_col)
        return rendered.select(F.concat_ws("\t", "k", F.col(count_col).cast("string")).alias("value"))
    return counts.select(F.concat_ws("\t", key, F.col(count_col).cast("string")).alias("value"))


def write_count_files(counts: DataFrame, key_cols: Sequence[str], path: str, count_col: str = "count") -> None:
    """Write ``counts`` as key-tab-count text files under ``path``."""
    count_lines(counts, key_cols, count_col).write.mode("overwrite").text(path)


def parse_count_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Decode key-tab-count lines into ``package1, package2, count`` and sum repeated keys.

    A string key gives ``package2 = null``; a two-element array key gives both names.
    """
    parts = lines.select(
        F.substring_index(F.col(line_col), "\t", 1).alias("key"),
        F.substring_index(F.col(line_col), "\t", -1).alias("n"),
    )
    is_pair = F.startswith(F.ltrim("key"), F.lit("["))
    pair = F.from_json("key", "array<string>")
    single = F.from_json(F.concat(F.lit("["), F.col("key"), F.lit("]")), "array<string>")
    decoded = parts.select(
        F.when(is_pair, pair).otherwise(single).alias("k"), F.trim("n").cast("bigint").alias("n")
    )
    keyed = decoded.select(
        F.get("k", 0).alias("package1"), F.when(F.size("k") > 1, F.get("k", 1)).alias("package2"), "n"
    )
    return keyed.groupBy("package1", "package2").agg(F.sum("n").cast("bigint").alias("count"))


def read_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every key-count text file under ``path`` into summed counts."""
    return parse_count_lines(spark.read.text(path))
