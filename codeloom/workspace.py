"""Where jobs keep the tables they write.

Intermediate and saved tables go under the shared folder that the cluster names in
``spark.checkpoint.dir``. The setting is read from the session; a job never invents a machine-local
folder on a cluster. Each call gets a fresh sub-folder, so a job only ever replaces what it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError(
            "spark.checkpoint.dir is not set: name a shared folder (HDFS, S3, ...) that all executors reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job called ``name``."""
    return f"{shared_dir(spark)}/codeloom/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Lost executors then re-read files instead of replaying the plan, and the planner sees the real size of
    the table. ``DataFrame.checkpoint`` would keep the size estimate of the replaced plan, which multiplies
    with every round of an iterative job.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
