"""Adoption trends: when files first import a package, and how that grows month by month.

The build shuffles on ``(repo_name, file_path)`` for the commit-to-file join and on ``(package, date)``
for the counts. The earliest author date is taken per changed path *before* the join to the baskets,
so the join carries one row per touched file rather than one per commit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERSON_FIELDS = ("name", "email", "time_sec", "tz_offset", "date")

TREND_START = dt.date(2003, 1, 1)
TREND_END = dt.date(2016, 6, 1)


def utc_date(ts) -> "F.Column":
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts) if isinstance(ts, str) else ts) / micros_per_day).cast("int"))


def py_paths(difference, suffix: str = ".py"):
    """``new_path`` values of ``difference`` ending in ``suffix`` (case-sensitive), in order, nulls out."""
    paths = F.transform(difference, lambda d: d["new_path"])
    return F.filter(paths, lambda p: p.endswith(suffix))


def commit_py_changes(commit_log: DataFrame, suffix: str = ".py") -> DataFrame:
    """One row per commit and repository with the person fields and the commit's ``.py`` paths.

    Commits without such a path are dropped before the de-duplicating shuffle.
    """
    person_cols = [
        F.col(f"{who}.{field}").alias(f"{who}_{field}") for who in ("author", "committer") for field in PERSON_FIELDS
    ]
    staged = (
        commit_log.select(
            "commit", *person_cols, "subject", "message", py_paths(F.col("difference"), suffix).alias("py_paths"),
            "repo_name",
        )
        .where(F.size("py_paths") > 0)
        .dropDuplicates(["commit"])
    )
    cols = [c for c in staged.columns if c not in ("repo_name", "py_paths")]
    return staged.select(*cols[:1], F.explode(F.array_distinct("repo_name")).alias("repo_name"), *cols[1:], "py_paths")


def changed_py_files(commit_log: DataFrame, suffix: str = ".py") -> DataFrame:
    """``(commit, repo_name, file_path, author_date)`` for every changed ``.py`` path of every repository.

    Repeated commit rows and repeated paths give repeated rows; callers aggregate or de-duplicate.
    Only the commit id, author date, paths and repositories are read from the scan.
    """
    return (
        commit_log.select(
            "commit",
            F.col("author.date").alias("author_date"),
            F.explode(F.array_distinct(py_paths(F.col("difference"), suffix))).alias("file_path"),
            "repo_name",
        )
        .select("commit", F.explode("repo_name").alias("repo_name"), "file_path", "author_date")
    )


def commit_files(commit_log: DataFrame, baskets: DataFrame, suffix: str = ".py") -> DataFrame:
    """Distinct ``(commit, repo_name, file_path, file_id)`` matches of changed paths to file baskets."""
    changes = changed_py_files(commit_log, suffix).dropDuplicates(["commit", "repo_name", "file_path"])
    return changes.join(baskets, ["repo_name", "file_path"], "inner").select(
        "commit", "repo_name", "file_path", "file_id", "author_date", "packages"
    )


def file_first_seen(commit_log: DataFrame, baskets: DataFrame, suffix: str = ".py") -> DataFrame:
    """Earliest UTC author date per ``(package, file_id)``; files without a dated match are absent.

    The minimum is taken per repository and path before the join (aggregate below the join), and
    null dates are dropped first.
    """
    earliest = (
        changed_py_files(commit_log, suffix)
        .where(F.col("author_date").isNotNull())
        .groupBy("repo_name", "file_path")
        .agg(F.min("author_date").alias("author_date"))
    )
    matched = earliest.join(baskets, ["repo_name", "file_path"], "inner")
    # Baskets hold one row per file id, so each file id meets exactly one (repo_name, file_path) group.
    return matched.select(F.explode("packages").alias("package"), "file_id", utc_date("author_date").alias("first_date"))


def daily_file_counts(first_seen: DataFrame) -> DataFrame:
    """Files per package and first-seen day."""
    return (
        first_seen.groupBy("package", F.col("first_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("file_count"))
    )


def select_packages(daily: DataFrame, packages: Sequence[str] | DataFrame | None) -> DataFrame:
    """Rows of the chosen packages; names are stripped and matched case-sensitively. ``None`` keeps all.

    A list becomes an ``IN`` predicate (pushed to the Parquet scan); a DataFrame of names becomes a
    semi join. Names are values, never query text.
    """
    if packages is None:
        return daily
    if isinstance(packages, DataFrame):
        names = packages.select(F.trim(F.col(packages.columns[0])).alias("package")).distinct()
        return daily.join(names, "package", "left_semi")
    names = sorted({p.strip() for p in packages})
    return daily.where(F.col("package").isin(names))


def select_dates(daily: DataFrame, start=TREND_START, end=TREND_END, col: str = "date") -> DataFrame:
    """Rows with ``start <= date < end``; plain comparisons so Parquet row groups can be skipped."""
    return daily.where((F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end)))


def monthly_counts(daily: DataFrame, gaps: str = "zero") -> DataFrame:
    """Sum per package and month start. ``gaps='zero'`` adds a 0 row for each empty month between a
    package's first and last month; ``gaps='null'`` keeps only months with data.
    """
    monthly = daily.groupBy("package", F.trunc("date", "MM").alias("month")).agg(
        F.sum("file_count").cast("bigint").alias("file_count")
    )
    if gaps == "null":
        return monthly
    if gaps != "zero":
        raise ValueError("gaps must be 'zero' or 'null'")
    spans = monthly.groupBy("package").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = spans.select(
        "package", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return months.join(monthly, ["package", "month"], "left").select(
        "package", "month", F.coalesce("file_count", F.lit(0)).cast("bigint").alias("file_count")
    )


def rolling_mean(monthly: DataFrame, window: int = 2, value: str = "file_count", out: str = "mean") -> DataFrame:
    """Trailing mean over ``window`` months per package; only full windows give a row."""
    w = Window.partitionBy("package").orderBy("month").rowsBetween(1 - window, 0)
    framed = monthly.select(
        "package", "month", F.avg(value).over(w).alias(out), F.count(value).over(w).alias("_n")
    )
    return framed.where(F.col("_n") == window).drop("_n")


def minmax_scale(df: DataFrame, col: str, lo: float, hi: float, out: str | None = None) -> DataFrame:
    """``(x - min) * (hi - lo) / (max - min) + lo`` over the whole column; null when max equals min.

    The minimum and maximum are scalar subqueries: one small aggregate job, no join.
    """
    stats = df.agg(F.min(col).alias("mn"), F.max(col).alias("mx"))
    mn = stats.select("mn").scalar()
    mx = stats.select("mx").scalar()
    scaled = F.when(mx != mn, (F.col(col) - mn) * F.lit(hi - lo) / (mx - mn) + F.lit(lo))
    return df.withColumn(out or col, scaled)


def peak_scale(df: DataFrame, col: str, peak: float = 100.0, out: str | None = None) -> DataFrame:
    """``x * peak / max`` over the whole column; null when the maximum is 0."""
    mx = df.select(F.max(col)).scalar()
    return df.withColumn(out or col, F.when(mx != 0, F.col(col) * F.lit(peak) / mx))


def smoothed_months(daily: DataFrame, packages=None, start=TREND_START, end=TREND_END, window: int = 2) -> DataFrame:
    """Zero-filled monthly counts of the chosen packages, smoothed by a trailing ``window``-month mean."""
    chosen = select_dates(select_packages(daily, packages), start, end)
    return rolling_mean(monthly_counts(chosen, "zero"), window, "file_count", "mean2")


def usage_trend(daily: DataFrame, packages=None, start=TREND_START, end=TREND_END, window: int = 2) -> DataFrame:
    """Smoothed monthly adoption of the chosen packages, min-max scaled to 0..100 over all of them."""
    smooth = smoothed_months(daily, packages, start, end, window)
    return minmax_scale(smooth, "mean2", 0.0, 100.0, "usage").select("package", "month", "usage")


def trend_peak_scaled(daily: DataFrame, packages=None, start=TREND_START, end=TREND_END, window: int = 2) -> DataFrame:
    """As :func:`usage_trend`, but scaled so the highest smoothed value is 100."""
    smooth = smoothed_months(daily, packages, start, end, window)
    return peak_scale(smooth, "mean2", 100.0, "usage").select("package", "month", "usage")


def top_adopted(daily: DataFrame, n: int = 10, start=TREND_START, end=TREND_END) -> DataFrame:
    """The ``n`` packages with the most first-seen files in the range, ``rank`` 1..n, ties by name."""
    totals = select_dates(daily, start, end).groupBy("package").agg(F.sum("file_count").alias("total"))
    return totals.orderBy(F.desc("total"), "package").limit(n).select(
        F.row_number().over(Window.orderBy(F.desc("total"), "package")).cast("int").alias("rank"), "package"
    )


def top_package_trends(daily: DataFrame, n: int = 10, start=TREND_START, end=TREND_END, window: int = 2) -> DataFrame:
    """Smoothed curves of the ``n`` most adopted packages on one common 0..100 scale."""
    top = top_adopted(daily, n, start, end)
    trend = usage_trend(daily, top.select("package"), start, end, window)
    return trend.join(F.broadcast(top), "package").select("rank", "package", "month", "usage")


def trend_matrix(monthly: DataFrame, packages: Sequence[str]) -> DataFrame:
    """Month by package matrix of ``file_count``; absent cells are null. One column per package."""
    names = sorted({p.strip() for p in packages})
    chosen = monthly.where(F.col("package").isin(names))
    return chosen.groupBy("month").pivot("package", names).agg(F.first("file_count")).orderBy("month")


def trend_unpivot(wide: DataFrame, id_col: str = "month") -> DataFrame:
    """Long form of a month by package matrix, dropping missing cells; values become doubles."""
    by_place = wide.toDF(*[f"c{i}" for i in range(len(wide.columns))])  # package names may differ only in case
    cells = [
        F.struct(F.lit(name).alias("package"), F.col(f"c{i}").cast("double").alias("file_count"))
        for i, name in enumerate(wide.columns) if name != id_col
    ]
    month = F.col(f"c{wide.columns.index(id_col)}").alias(id_col)
    long = by_place.select(month, F.inline(F.array(*cells)))
    return long.where(F.col("file_count").isNotNull()).select(
        id_col, "package", F.col("file_count").cast("double").alias("file_count")
    )


def adoption_growth(daily: DataFrame, start=dt.date(2003, 1, 1), end=dt.date(2017, 1, 1)) -> DataFrame:
    """Files first seen per package and calendar year, and the growth over the previous year."""
    yearly = (
        select_dates(daily, start, end)
        .groupBy("package", F.year("date").cast("int").alias("year"))
        .agg(F.sum("file_count").cast("bigint").alias("files"))
        .where(F.col("files") > 0)
    )
    prev = yearly.select("package", (F.col("year") + 1).alias("year"), F.col("files").alias("prev_files"))
    joined = yearly.join(prev, ["package", "year"], "left").withColumn(
        "prev_files", F.coalesce("prev_files", F.lit(0)).cast("bigint")
    )
    return joined.select(
        "package", "year", "files", "prev_files",
        F.when(F.col("prev_files") > 0, F.col("files") / F.col("prev_files") - 1).alias("growth"),
    )


def repository_starts(commit_log: DataFrame) -> DataFrame:
    """Earliest UTC author date of any dated commit, per repository listed on the commit.

    A partial (map-side) minimum runs before the shuffle, so a large repository costs one row per
    input partition on the wire, not one per commit.
    """
    return (
        commit_log.select(F.col("author.date").alias("author_date"), F.explode(F.array_distinct("repo_name")).alias("repo_name"))
        .where(F.col("author_date").isNotNull())
        .groupBy("repo_name")
        .agg(utc_date(F.min("author_date")).alias("repo_start"))
    )


def adoption_by_repo_age(commit_log: DataFrame, baskets: DataFrame, suffix: str = ".py") -> DataFrame:
    """Files first seen per package, split by the age in whole years of their repository at that time.

    A repository's age at adoption is the number of whole calendar years from its first dated commit to the
    day the file first appears. Year 0 marks packages brought in while a
    project was new; later years mark adoption by existing code. ``share`` is the package's fraction of
    files in that age band.

    The path-level minimum and the repository start are both aggregated before the joins, so each
    join carries one row per touched file or per repository. A hot repository lands in one shuffle
    partition of the start join; adaptive skew handling splits it.
    """
    earliest = (
        changed_py_files(commit_log, suffix)
        .where(F.col("author_date").isNotNull())
        .groupBy("repo_name", "file_path")
        .agg(utc_date(F.min("author_date")).alias("first_date"))
    )
    short_of_a_year = F.date_format("first_date", "MMdd") < F.date_format("repo_start", "MMdd")
    whole_years = F.year("first_date") - F.year("repo_start") - short_of_a_year.cast("int")
    aged = (
        earliest.join(baskets.select("repo_name", "file_path", "packages"), ["repo_name", "file_path"], "inner")
        .join(repository_starts(commit_log), "repo_name", "inner")
        .select(
            F.explode("packages").alias("package"),
            whole_years.cast("int").alias("repo_age_years"),
        )
    )
    counts = aged.groupBy("package", "repo_age_years").agg(F.count(F.lit(1)).alias("files"))
    # After aggregation the rows are packages x age bands, so the per-package total is small.
    totals = counts.groupBy("package").agg(F.sum("files").alias("package_files"))
    return counts.join(totals, "package").select(
        "package", "repo_age_years", "files", (F.col("files") / F.col("package_files")).alias("share")
    )


def first_touch_authors(commit_log: DataFrame, suffix: str = ".py") -> DataFrame:
    """``(repo_name, file_path, first_date, author)`` for every author of a path's earliest dated commit.

    Commits tied at the earliest author time all count. ``author`` is the trimmed name with the
    lower-cased, trimmed email, so case and padding differences do not split one person. The minimum is
    aggregated map-side first; the join back to the changes is keyed on repository and path, the same
    key the minimum shuffled on, so a hot path is split by adaptive skew handling rather than held in one
    window partition.
    """
    changes = commit_log.select(
        F.col("author.date").alias("author_date"),
        F.struct(F.trim(F.col("author.name")).alias("name"), F.lower(F.trim(F.col("author.email"))).alias("email")).alias("author"),
        F.explode(F.array_distinct(py_paths(F.col("difference"), suffix))).alias("file_path"),
        "repo_name",
    ).select(F.explode(F.array_distinct("repo_name")).alias("repo_name"), "file_path", "author_date", "author")
    dated = changes.where(F.col("author_date").isNotNull())
    earliest = dated.groupBy("repo_name", "file_path").agg(F.min("author_date").alias("author_date"))
    return (
        dated.join(earliest, ["repo_name", "file_path", "author_date"], "inner")
        .select("repo_name", "file_path", utc_date("author_date").alias("first_date"), "author")
        .dropDuplicates(["repo_name", "file_path", "author"])
    )


def authors_per_package(commit_log: DataFrame, baskets: DataFrame, suffix: str = ".py") -> DataFrame:
    """Distinct authors whose first touch of a file brings a package, per package and UTC year.

    ``files`` counts the distinct files first seen that year. Distinct counts run as a two-phase
    aggregate, de-duplicating ``(package, year, author)`` before the final shuffle, so a hub package
    imported by a third of all files does not gather its raw rows in one task.
    """
    touched = first_touch_authors(commit_log, suffix).join(
        baskets.select("repo_name", "file_path", "file_id", "packages"), ["repo_name", "file_path"], "inner"
    )
    return (
        touched.select(F.explode("packages").alias("package"), F.year("first_date").cast("int").alias("year"), "author", "file_id")
        .groupBy("package", "year")
        .agg(F.countDistinct("author").alias("authors"), F.countDistinct("file_id").alias("files"))
    )


def package_spread_by_authors(commit_log: DataFrame, baskets: DataFrame, suffix: str = ".py") -> DataFrame:
    """Repositories that adopt each package, and how many of them got it from an author who knew it before.

    The adopters are the authors (by email, ignoring case) of a repository's earliest use. Their own uses there
    start with it, so any earlier use of the package by one of them was in another repository. Uses shrink to one
    row per package, repository and author before anything is compared.
    """
    changes = commit_log.where(F.col("author.date").isNotNull()).select(
        F.col("author.date").alias("at"), F.lower("author.email").alias("author"), "repo_name",
        F.explode(F.array_distinct(py_paths(F.col("difference"), suffix))).alias("file_path"),
    )
    touched = changes.select("at", "author", "file_path", F.explode("repo_name").alias("repo_name")).groupBy(
        "repo_name", "file_path", "author"
    ).agg(F.min("at").alias("at"))
    uses = touched.join(baskets.select("repo_name", "file_path", "packages"), ["repo_name", "file_path"]).select(
        "repo_name", "author", "at", F.explode("packages").alias("package")
    )
    first = uses.groupBy("package", "author", "repo_name").agg(F.min("at").alias("at"))
    known_since = F.min("at").over(Window.partitionBy("package", "author"))
    first = first.withColumn("known_since", F.when(F.col("author").isNotNull(), known_since).otherwise(F.col("at")))
    adoption = first.groupBy("package", "repo_name").agg(F.min(F.struct("at", "known_since")).alias("first"))
    counts = adoption.groupBy("package").agg(
        F.count(F.lit(1)).alias("repositories"), F.count_if(F.col("first.known_since") < F.col("first.at")).alias("carried")
    )
    return counts.withColumn("share", F.col("carried") / F.col("repositories"))
