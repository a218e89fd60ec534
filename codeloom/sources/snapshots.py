"""Versioned tables on plain Parquet: a version counts only once its commit marker is written.

A job writes the data of version ``N`` under ``<path>/version-N/<part>`` and then a one-line marker
``<path>/commits/N``. Readers see only versions with a marker, so a job stopped half-way leaves an
ignored folder behind, and rerunning it rewrites that version from the same inputs. This is the
small commit rule that a table format such as Delta Lake or Iceberg provides; where one is
installed, its ``MERGE`` replaces this module.

Two layouts are used:

* snapshot: every version holds the whole table (``read`` returns the latest version);
* log: every version holds only what it added (``read_log`` unions all committed versions).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _part(self, version: int, part: str) -> str:
        return f"{self.path}/version-{version}/{part}"

    def versions(self) -> list[int]:
        """Committed versions, ascending (a handful of small marker files)."""
        try:
            markers = self.spark.read.option("recursiveFileLookup", "true").text(f"{self.path}/commits")
        except AnalysisException:
            return []
        return sorted({int(r["value"]) for r in markers.where(F.trim("value") != "").collect()})

    def latest(self) -> int | None:
        done = self.versions()
        return done[-1] if done else None

    def commit(self, version: int, parts: dict[str, DataFrame], note: str = "") -> None:
        """Write every part of ``version``, then its marker; rewriting an unmarked version is safe."""
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(self._part(version, name))
        marker = self.spark.createDataFrame([(str(version),)], "value string")
        marker.coalesce(1).write.mode("overwrite").text(f"{self.path}/commits/{version}")
        if note:
            self.spark.createDataFrame([(note,)], "value string").coalesce(1).write.mode("overwrite").text(
                f"{self.path}/notes/{version}"
            )

    def read(self, part: str, version: int | None = None) -> DataFrame | None:
        """One part of one committed version (the latest by default); ``None`` before the first commit."""
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self._part(version, part))

    def read_log(self, part: str, schema: str) -> DataFrame:
        """The union of ``part`` over all committed versions (each commit writes every part it logs)."""
        paths = [self._part(v, part) for v in self.versions()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
