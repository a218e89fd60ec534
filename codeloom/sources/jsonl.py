"""JSON-lines inputs: a strict scan that fails on any bad line, and a tolerant one that sets bad lines aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codeloom.operators.cooccurrence import parse_basket_lines
from codeloom.sources import tables


def scan_jsonl(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON lines from text files with ``FAILFAST``: any line that is not a JSON object aborts
    the job. Blank lines are skipped. With ``schema=None`` the schema is inferred."""
    reader = spark.read.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def strict_lines(lines: DataFrame, schema: T.StructType = tables.BASKET, line_col: str = "line") -> DataFrame:
    """Parse a column of JSON lines with ``FAILFAST`` semantics: the first non-blank line that does not
    parse as a JSON object raises when the result is computed. Missing keys are null."""
    text = lines.select(F.col(line_col).alias("value")).where(F.col("value").rlike(r"\S"))
    parsed = text.select(F.from_json("value", schema, {"mode": "FAILFAST"}).alias("j"))
    parsed = parsed.where(F.col("j").isNotNull())  # so that a count parses the lines too
    return parsed.select("j.*")


def tolerant_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Basket lines with a ``good`` flag; bad lines keep their text in ``raw``."""
    return parse_basket_lines(lines, line_col)


def split_rejects(parsed: DataFrame, quarantine_path: str) -> tuple[DataFrame, int]:
    """Write bad lines to ``quarantine_path`` (Parquet) and return the good rows and the reject count."""
    rejects = parsed.where(~F.col("good")).select("raw")
    rejects.write.mode("overwrite").parquet(quarantine_path)
    count = parsed.sparkSession.read.parquet(quarantine_path).count()
    return parsed.where("good"), count
