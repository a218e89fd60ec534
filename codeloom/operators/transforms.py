"""Generic table transforms: struct flattening, profiling, previews and commit-history checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Replace every struct column by its fields, named ``struct<sep>field``, recursively; one select."""

    def expand(prefix: str, path: str, dtype: T.DataType):
        if isinstance(dtype, T.StructType):
            out = []
            for f in dtype.fields:
                out += expand(f"{prefix}{sep}{f.name}", f"{path}.`{f.name}`", f.dataType)
            return out
        return [F.col(path).alias(prefix)]

    cols = []
    for f in df.schema.fields:
        cols += expand(f.name, f"`{f.name}`", f.dataType)
    return df.select(*cols)


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per top-level column: type (simple string), the table's row count and the non-null count.

    One aggregate pass computes every count; ``unpivot`` turns the one-row result into rows.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(f"`{c}`")).alias(f"nn{i}") for i, c in enumerate(names)]
    one = df.agg(*aggs)
    types = {f"nn{i}": f.dataType.simpleString() for i, f in enumerate(df.schema.fields)}
    long = one.unpivot(["__rows"], [f"nn{i}" for i in range(len(names))], "slot", "non_null")
    mapping = F.create_map(*[x for i, c in enumerate(names) for x in (F.lit(f"nn{i}"), F.lit(c))])
    tmap = F.create_map(*[x for k, v in types.items() for x in (F.lit(k), F.lit(v))])
    return long.select(
        F.lit(table_name).alias("table_name"),
        mapping[F.col("slot")].alias("column_name"),
        tmap[F.col("slot")].alias("data_type"),
        F.col("__rows").cast("bigint").alias("rows"),
        F.col("non_null").cast("bigint").alias("non_null"),
    )


def preview_rows(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-k, not a full sort)."""
    return df.orderBy(order_by).limit(n)


# Problem codes of commit rows, in the order the checks are listed.
COMMIT_ISSUES = (
    "null_author_date",
    "author_before_2003",
    "author_after_2016",
    "committer_before_author",
    "time_sec_mismatch",
    "no_py_change",
)


def commit_issues(commit_log: DataFrame, suffix: str = ".py") -> DataFrame:
    """One row per distinct commit: ``commit, copies, issues`` (sorted codes, empty when clean).

    Copies of a commit are identical, so the checks run on one representative after a count per commit.
    """
    a_date = F.col("author.date")
    c_date = F.col("committer.date")
    has_py = F.exists("difference", lambda d: d["new_path"].endswith(suffix))
    checks = [
        ("null_author_date", a_date.isNull()),
        ("author_before_2003", a_date < F.lit(dt.datetime(2003, 1, 1, tzinfo=dt.timezone.utc))),
        ("author_after_2016", a_date >= F.lit(dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc))),
        ("committer_before_author", a_date.isNotNull() & c_date.isNotNull() & (c_date < a_date)),
        (
            "time_sec_mismatch",
            F.col("author.time_sec").isNotNull()
            & a_date.isNotNull()
            & (F.col("author.time_sec") != F.floor(F.unix_micros(a_date) / 1_000_000)),
        ),
        ("no_py_change", ~F.coalesce(has_py, F.lit(False))),
    ]
    flagged = commit_log.select(
        "commit",
        F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))).alias("issues"),
    )
    return flagged.groupBy("commit").agg(F.count(F.lit(1)).alias("copies"), F.first("issues").alias("issues"))
