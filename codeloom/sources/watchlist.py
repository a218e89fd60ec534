"""The course watchlist: ``subject/path/file.py:module.sub`` lines naming imported modules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Surrounding white space stripped from the module text: spaces, tabs, carriage returns, newlines.
STRIP = " \t\r\n"


def parse_watchlist(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """``valid, subject, package, line``: a valid line has exactly one colon; the subject is the path up
    to its first ``/`` and the package the stripped module text up to its first dot."""
    line = F.col(line_col)
    valid = (F.size(F.split(line, ":")) == 2)
    path = F.substring_index(line, ":", 1)
    module = F.btrim(F.substring_index(line, ":", -1), F.lit(STRIP))
    return raw.select(
        valid.alias("valid"),
        F.when(valid, F.substring_index(path, "/", 1)).alias("subject"),
        F.when(valid, F.substring_index(module, ".", 1)).alias("package"),
        line.alias("line"),
    )


def watchlist_rows(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid watchlist rows ``subject, package``, repeats kept."""
    return parse_watchlist(raw, line_col).where("valid").select("subject", "package")


def watchlist_rejects(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines without exactly one colon, blank lines included."""
    return parse_watchlist(raw, line_col).where(~F.col("valid")).select("line")
