"""What the versions of a file import over time: packages kept, given up and replaced.

A file is a ``(repo_name, file_path)``. Its versions are ordered by the full author timestamp of their commit,
then by ``version_id``. Versions whose commit is unknown or undated are ignored. Repeated rows need no removal:
a copy follows its original in that order and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeloom.functions.imports import anchored_packages
from codeloom.operators.trends import TREND_END, TREND_START, utc_date

FILE = ["repo_name", "file_path"]


def dated_versions(file_versions: DataFrame, commit_log: DataFrame) -> DataFrame:
    """``repo_name, file_path, at, version_id, packages`` per version with text; only names are shuffled, never text."""
    dates = commit_log.select("commit", F.col("author.date").alias("at")).where(F.col("at").isNotNull()).dropDuplicates(["commit"])
    versions = file_versions.where(F.col("content").isNotNull()).select(
        "commit", *FILE, "version_id", anchored_packages(F.col("content")).alias("packages")
    )
    return versions.join(dates, "commit").select(*FILE, "at", "version_id", "packages")


def _changes(versions: DataFrame, order: list[str]) -> DataFrame:
    """Each version with the packages that it ``added`` and ``dropped`` since the one before."""
    before = F.lag("packages", 1).over(Window.partitionBy(*FILE).orderBy(*order))
    before = F.coalesce(before, F.array().cast("array<string>"))
    steps = versions.withColumn("before", before)
    return steps.withColumn("added", F.array_except("packages", "before")).withColumn("dropped", F.array_except("before", "packages"))


def package_retention(versions: DataFrame, baskets: DataFrame) -> DataFrame:
    """Files that took up each package per UTC year, and how many of them import it in the snapshot ``baskets``."""
    adopted = versions.select(*FILE, "at", F.explode("packages").alias("package")).groupBy(*FILE, "package").agg(F.min("at").alias("at"))
    kept = baskets.select(*FILE, F.explode("packages").alias("package"), F.lit(1).alias("kept")).distinct()
    per_year = adopted.join(kept, [*FILE, "package"], "left").groupBy("package", F.year(utc_date("at")).alias("year"))
    counts = per_year.agg(F.count(F.lit(1)).alias("files"), F.count("kept").alias("retained"))
    return counts.withColumn("share", F.col("retained") / F.col("files"))


def package_replacements(versions: DataFrame) -> DataFrame:
    """Per package that files drop, the packages that the same step adds, in how many of those files.

    Both counts reuse the partitioning by file, and combine map-side before the shuffle on package names.
    """
    steps = _changes(versions, ["at", "version_id"]).where(F.size("dropped") > 0)
    dropped = steps.select(*FILE, "added", F.explode("dropped").alias("old_package"))
    old = dropped.select(*FILE, "old_package").distinct().groupBy("old_package").agg(F.count(F.lit(1)).alias("old_files"))
    switched = dropped.select(*FILE, "old_package", F.explode("added").alias("new_package")).distinct()
    files = switched.groupBy("old_package", "new_package").agg(F.count(F.lit(1)).alias("files"))
    return files.join(old, "old_package").select(
        "old_package", "new_package", "files", "old_files", (F.col("files") / F.col("old_files")).alias("share")
    )


def package_survival(versions: DataFrame, start: dt.date = TREND_START, end: dt.date = TREND_END) -> DataFrame:
    """Kaplan-Meier estimate of how long files keep a package: ``package, days, at_risk, dropped, survival``.

    A file adopts a package once, with its first version that imports it, and drops it with the next that doesn't.
    Adoptions that have not ended count as kept until ``end``. Only versions with ``start <= date < end`` count.
    There is a row for day 0 and one for every length after which some file dropped the package.
    """
    dated = versions.withColumn("date", utc_date("at")).where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    steps = _changes(dated, ["at", "version_id"])
    moves = steps.select(*FILE, "date", F.inline(F.array(
        F.struct(F.col("added").alias("packages"), F.lit(True).alias("taken")), F.struct(F.col("dropped").alias("packages"), F.lit(False).alias("taken"))
    ))).select(*FILE, "date", "taken", F.explode("packages").alias("package"))
    # The first drop can only follow the first adoption.
    kept = moves.groupBy(*FILE, "package").agg(
        F.min(F.when(F.col("taken"), F.col("date"))).alias("taken"), F.min(F.when(~F.col("taken"), F.col("date"))).alias("dropped")
    )
    lasted = kept.select("package", F.inline(F.array(
        F.struct(F.lit(0).alias("days"), F.lit(0).alias("ended"), F.lit(0).alias("dropped")),
        F.struct(
            F.datediff(F.coalesce("dropped", F.lit(end)), "taken").alias("days"), F.lit(1).alias("ended"),
            F.col("dropped").isNotNull().cast("int").alias("dropped"),
        ),
    )))
    lengths = lasted.groupBy("package", "days").agg(F.sum("ended").alias("ended"), F.sum("dropped").alias("dropped"))
    longest_first, shortest_first = (Window.partitionBy("package").orderBy(o) for o in (F.desc("days"), F.asc("days")))
    counted = lengths.withColumn("at_risk", F.sum("ended").over(longest_first)).where("days = 0 or dropped > 0")
    survival = F.product(1 - F.col("dropped") / F.col("at_risk")).over(shortest_first)
    return counted.select("package", "days", "at_risk", "dropped", survival.alias("survival"))


def package_active_files(versions: DataFrame, start: dt.date = TREND_START, end: dt.date = TREND_END) -> DataFrame:
    """Files that import each package at the end of each month in ``start <= month < end``, with gains and losses.

    The last version of a file in a month sets its state. Earlier versions count as the month before ``start``.
    Only months in which something changes are aggregated; the quiet months between are filled in afterwards.
    """

    def month(c: Column) -> Column:
        return F.greatest(F.trunc(utc_date(c), "MM"), F.add_months(F.lit(start), -1))

    last = (
        versions.withColumn("month", month(F.col("at"))).where(F.col("month") < F.lit(end))
        .groupBy(*FILE, "month").agg(F.max_by("packages", F.struct("at", "version_id")).alias("packages"))
    )
    moves = _changes(last, ["month"]).select("month", F.inline(F.array(
        F.struct(F.col("added").alias("packages"), F.lit(1).alias("gained"), F.lit(0).alias("lost")),
        F.struct(F.col("dropped").alias("packages"), F.lit(0).alias("gained"), F.lit(1).alias("lost")),
    )))
    monthly = moves.select("month", "gained", "lost", F.explode("packages").alias("package")).groupBy("package", "month").agg(
        F.sum("gained").alias("gained"), F.sum("lost").alias("lost")
    )
    by_month = Window.partitionBy("package").orderBy("month")
    running = monthly.select(
        "package", "month", "gained", "lost", F.sum(F.col("gained") - F.col("lost")).over(by_month).alias("active_files"),
        F.coalesce(F.lead("month").over(by_month), F.lit(end)).alias("next"),
    )
    filled = running.withColumn("at", F.explode(F.sequence("month", F.add_months("next", -1), F.expr("interval 1 month"))))
    changed = F.col("at") == F.col("month")
    counts = filled.select(
        "package", F.col("at").alias("month"), "active_files",
        F.when(changed, F.col("gained")).otherwise(0).alias("gained"), F.when(changed, F.col("lost")).otherwise(0).alias("lost"),
    )
    return counts.where((F.col("month") >= F.lit(start)) & (F.greatest("active_files", "gained", "lost") > 0))
