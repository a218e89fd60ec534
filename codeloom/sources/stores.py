"""Saved tables: staged stages, the daily counts lookup store, the graph store and edge-list files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.operators.cooccurrence import graph_vertices


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Save a stage as Parquet and continue from the saved copy, which cuts the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def save_daily_counts(daily: DataFrame, path: str) -> DataFrame:
    """Lay daily counts out for lookup by package and date: range-partitioned on package and sorted
    within files, so Parquet min/max statistics let a package or date filter skip row groups."""
    laid = daily.repartitionByRange("package").sortWithinPartitions("package", "date")
    laid.write.mode("overwrite").parquet(path)
    return load_daily_counts(daily.sparkSession, path)


def load_daily_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def save_graph(edges: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Save the graph as two Parquet tables, ``edges`` and the ``vertices`` at their ends, which are read from the saved edges."""
    saved = stage_table(edges, f"{path}/edges")
    graph_vertices(saved).write.mode("overwrite").parquet(f"{path}/vertices")
    return load_graph(edges.sparkSession, path)


def load_graph(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{path}/vertices"), spark.read.parquet(f"{path}/edges")


def export_graph_csv(vertices: DataFrame, edges: DataFrame, path: str) -> None:
    """Viewer files: a node list ``Id,Label`` and an edge list ``Source,Target,Weight`` (CSV with header)."""
    as_is = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    vertices.select(F.col("package").alias("Id"), F.col("package").alias("Label")).write.mode("overwrite").options(
        **as_is
    ).csv(f"{path}/nodes")
    edges.select(
        F.col("package1").alias("Source"), F.col("package2").alias("Target"), F.col("weight").alias("Weight")
    ).write.mode("overwrite").options(**as_is).csv(f"{path}/edges")


def read_graph_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the viewer files back as ``vertices(package)`` and ``edges(package1, package2, weight)``."""

    def name(column: str) -> Column:
        return F.coalesce(column, F.lit(""))  # names are never null; the reader takes an empty one for null

    nodes = spark.read.option("header", True).schema("Id string, Label string").csv(f"{path}/nodes")
    edges = spark.read.option("header", True).schema("Source string, Target string, Weight double").csv(f"{path}/edges")
    return (
        nodes.select(name("Id").alias("package")),
        edges.select(name("Source").alias("package1"), name("Target").alias("package2"), F.col("Weight").alias("weight")),
    )


def write_pair_lines(pairs: DataFrame, path: str) -> None:
    """One ``package1 TAB package2`` line per pair occurrence."""
    pairs.select(F.concat_ws("\t", "package1", "package2").alias("value")).write.mode("overwrite").text(path)


def parse_edge_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Weighted undirected edges from ``name TAB name TAB weight`` lines, endpoints sorted; a repeated
    pair keeps its largest weight."""
    parts = lines.select(F.split(F.btrim(F.col(line_col), F.lit(" \t\r\n")), "\t").alias("p"))
    edges = parts.select(
        F.get("p", 0).alias("a"), F.get("p", 1).alias("b"), F.get("p", 2).cast("double").alias("weight")
    )
    return edges.groupBy(F.least("a", "b").alias("package1"), F.greatest("a", "b").alias("package2")).agg(
        F.max("weight").alias("weight")
    )


def read_edge_tsv(spark: SparkSession, path: str) -> DataFrame:
    return parse_edge_lines(spark.read.text(path))
