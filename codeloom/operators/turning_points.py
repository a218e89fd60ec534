"""Lasting turns in each package's share of all adoptions, by the best split of its months into periods."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.workspace import cut_lineage

SHORTEST, TIE = 12, 1e-6
_PACKAGES = 64


def best_periods(counts: np.ndarray, totals: np.ndarray, shortest: int = SHORTEST) -> list[list[int]]:
    """Where the periods of each row of ``counts`` start, 0 first.

    A period with ``s`` of ``e`` adoptions is worth ``s * ln(s / e)``, its log-likelihood at a constant rate. Every
    period after the first costs the logarithm of the number of months. Of splits less than ``TIE`` apart, the one with
    fewer periods wins, then that whose first different start is earlier.
    """
    n, months = counts.shape
    s = np.concatenate([np.zeros((n, 1)), np.cumsum(counts, axis=1)], axis=1)
    e = np.append(0.0, np.cumsum(totals))
    start, end = np.arange(months)[:, None], np.arange(months + 1)[None, :]
    held, span = s[:, None, :] - s[:, :-1, None], e[None, :] - e[:-1, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        worth = np.where(held > 0, held * np.log(held / span), 0.0)
    worth[:, end - start < shortest] = -np.inf
    # The most that the months from each one on are worth in one period, two, three and so on.
    rest = [worth[:, :, months]]
    while (len(rest) + 1) * shortest <= months:
        after = np.concatenate([rest[-1], np.full((n, 1), -np.inf)], axis=1)
        rest.append((worth + after[:, None, :]).max(axis=2))
    total = np.stack([r[:, 0] - i * np.log(months) for i, r in enumerate(rest)], axis=1)
    out = []
    for row in range(n):
        more = int(np.argmax(total[row] > total[row].max() - TIE))
        starts, value, slack = [0], rest[more][row, 0], TIE
        for left in range(more - 1, -1, -1):
            options = worth[row, starts[-1], :months] + rest[left][row]
            at = int(np.argmax(options > value - slack))
            slack -= value - options[at]
            value = rest[left][row, at]
            starts.append(at)
        out.append(starts)
    return out


def turning_points(monthly: DataFrame) -> DataFrame:
    """``package, month, rate_before, rate_after`` for every period of a package after its first.

    ``monthly`` has ``package, month, file_count``. Months in which no package has a count don't exist here. Rates are
    the package's share of all counts in the period. Packages whose share never turns have no row.
    """
    monthly = cut_lineage(monthly)
    every = monthly.groupBy("month").agg(F.sum("file_count").alias("total")).orderBy("month").collect()  # one row per month
    months = np.array([r["month"] for r in every], dtype="datetime64[D]")
    totals = np.array([r["total"] for r in every], dtype=np.float64)
    schema = "package string, month date, rate_before double, rate_after double"
    if len(months) < 2 * SHORTEST:
        return monthly.sparkSession.createDataFrame([], schema)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in range(0, len(batch), _PACKAGES):
                part = batch.iloc[a : a + _PACKAGES]
                counts = np.zeros((len(part), len(months)))
                for i, (at, n) in enumerate(zip(part["months"], part["counts"], strict=True)):
                    counts[i, np.searchsorted(months, np.array(at, dtype="datetime64[D]"))] = n
                turns = []
                for name, row, starts in zip(part["package"], counts, best_periods(counts, totals), strict=True):
                    rates = np.add.reduceat(row, starts) / np.add.reduceat(totals, starts)
                    turns += [(name, months[t].item(), x, y) for t, x, y in zip(starts[1:], rates, rates[1:], strict=False)]
                yield pd.DataFrame(turns, columns=["package", "month", "rate_before", "rate_after"])

    # One row per package with at most one entry per month.
    series = monthly.groupBy("package").agg(F.sort_array(F.collect_list(F.struct("month", "file_count"))).alias("s"))
    return series.select("package", F.col("s.month").alias("months"), F.col("s.file_count").alias("counts")).mapInPandas(split, schema)
