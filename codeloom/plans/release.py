"""One consistent set of the tables that a trend and recommendation site reads.

A release is built in a folder of its own and read back. A small manifest then names its tables, and committing the
manifest is the one step that switches readers over. A run that stops before it leaves the former release in use.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.operators import cooccurrence as co
from codeloom.plans import graph, trends
from codeloom.sources import jsonl, stores
from codeloom.sources.snapshots import VersionedStore
from codeloom.workspace import cut_lineage, new_run_dir

log = logging.getLogger(__name__)

# Each table of a release: the columns that hold package names, and the one that is summed.
TABLES = {
    "daily_counts": (["package"], "file_count"),
    "edges": (["package1", "package2"], "count"),
    "vertices": (["package"], None),
    "names": (["package"], "count"),
}


def _figures(table: DataFrame, name: str) -> DataFrame:
    """``store, rows, packages, total`` of one table, in one pass."""
    packages, summed = TABLES[name]
    value = F.col(summed) if summed else F.lit(0)
    each = table.select(F.posexplode(F.array(*packages)).alias("end", "package"), value.alias("value"))
    total = F.coalesce(F.sum(F.when(F.col("end") == 0, F.col("value"))), F.lit(0)) if summed else F.lit(None)
    return each.agg(
        F.count_if(F.col("end") == 0).alias("rows"), F.count_distinct("package").alias("packages"), total.cast("long").alias("total")
    ).select(F.lit(name).alias("store"), "rows", "packages", "total")


def publish(spark: SparkSession, data_dir: str, release_dir: str, n_names: int = 30) -> DataFrame:
    """Build all tables from the raw inputs and release them under ``release_dir``; returns the release's manifest.

    Export lines that do not parse are kept in the release's ``quarantine`` folder.
    """
    folder = f"{release_dir.rstrip('/')}/data-{uuid.uuid4().hex[:12]}"
    parsed = graph.parsed_baskets(spark, data_dir)
    _, rejects = jsonl.split_rejects(parsed, f"{folder}/quarantine")
    log.info("release %s: %d export lines set aside", folder, rejects)
    uses = cut_lineage(co.file_package_rows(parsed))
    stores.save_graph(co.graph_edges(uses), folder)
    stores.stage_table(co.top_packages(co.node_counts(uses), n_names), f"{folder}/names")
    stores.save_daily_counts(trends.daily_counts(spark, data_dir), f"{folder}/daily_counts")

    manifest = None
    for name in TABLES:
        row = _figures(spark.read.parquet(f"{folder}/{name}"), name)
        manifest = row if manifest is None else manifest.unionByName(row)
    manifest = cut_lineage(manifest.withColumn("path", F.concat(F.lit(f"{folder}/"), "store")))
    ends = {r["store"]: r["packages"] for r in manifest.where(F.col("store").isin("edges", "vertices")).collect()}
    if ends["edges"] != ends["vertices"]:
        raise ValueError(f"{folder}: edges name {ends['edges']} packages, but there are {ends['vertices']} vertices")
    releases = VersionedStore(spark, release_dir)
    version = (releases.latest() or 0) + 1
    releases.commit(version, {"manifest": manifest})
    return releases.read("manifest", version)


def open_release(spark: SparkSession, release_dir: str) -> dict[str, DataFrame]:
    """The tables of the current release by name; none before the first release."""
    manifest = VersionedStore(spark, release_dir).read("manifest")
    return {} if manifest is None else {r["store"]: spark.read.parquet(r["path"]) for r in manifest.collect()}


def web_data_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the site's tables into a new folder and report what each of them holds."""
    return publish(spark, data_dir, new_run_dir(spark, "web_data")).select("store", "rows", "packages", "total")


# DuckDB SQL over views named after the input tables, stating what the job above returns.
WEB_DATA_RELEASE_SQL = f"""
WITH daily_counts AS ({trends.DAILY_FILE_COUNTS_SQL}), edges AS ({graph.COOCCURRENCE_GRAPH_SQL}), names AS ({graph.TOP_PACKAGES_SQL}),
ends AS (SELECT package1 AS package FROM edges UNION SELECT package2 FROM edges)
SELECT 'daily_counts' AS store, count(*) AS rows, count(DISTINCT package) AS packages, CAST(coalesce(sum(file_count), 0) AS BIGINT) AS total FROM daily_counts
UNION ALL SELECT 'edges', count(*), (SELECT count(*) FROM ends), CAST(coalesce(sum("count"), 0) AS BIGINT) FROM edges
UNION ALL SELECT 'vertices', count(*), count(*), NULL FROM ends
UNION ALL SELECT 'names', count(*), count(DISTINCT package), CAST(coalesce(sum("count"), 0) AS BIGINT) FROM names
"""
