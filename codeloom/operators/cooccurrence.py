"""Package co-occurrence: node and pair counts over file baskets, NPMI scoring and the pruned graph.

Pairs are generated per basket with generators (``posexplode`` then ``explode(slice(...))``), so there is
no self-join; counting combines map-side before the shuffle on the pair key. A hub package that occurs
in a third of all files is one key of the node count, which partial aggregation reduces to one row per
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codeloom.operators.ranking import exact_quantiles, numbered
from codeloom.workspace import cut_lineage

_LINE = "row struct<repo_name: string, file_path: string, file_id: variant, packages: array<string>>, complete boolean"

# Pairs need more than this many files to enter the graph.
MIN_PAIR_COUNT = 6

# Decile cut points are the j/10 quantiles, j = 1..9.
DECILE_PROBS = [j / 10 for j in range(1, 10)]


def parse_basket_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per line: ``good`` when it is a JSON object with a string ``file_id`` and a non-null
    ``packages`` array; good rows carry the four fields, bad rows only ``raw`` (the unchanged line).
    """
    # As a member of a larger object, a line must end where its own object ends, and the last member is only seen then.
    # The id is read as a variant, because a plain string column also takes numbers and objects.
    whole = F.concat(F.lit('{"row":'), F.col(line_col), F.lit(',"complete":true}'))
    parsed = lines.select(F.col(line_col).alias("raw"), F.from_json(whole, _LINE, {"allowSingleQuotes": "false"}).alias("l"))
    parsed = parsed.select("raw", F.col("l.row").alias("j"), F.col("l.complete").alias("complete"))
    # In an array, anything after the line's own value adds an element or breaks the array.
    alone = F.size(F.from_json(F.concat(F.lit("["), F.col("raw"), F.lit("]")), "array<string>")) == 1
    parsed = parsed.withColumn("complete", F.col("complete") & alone)
    parsed = parsed.withColumn("j", F.col("j").withField("file_id", F.when(
        F.schema_of_variant("j.file_id") == "STRING", F.try_variant_get("j.file_id", "$", "string")
    )))
    good = F.col("complete") & F.col("j.file_id").isNotNull() & F.col("j.packages").isNotNull()
    return parsed.select(
        F.coalesce(good, F.lit(False)).alias("good"),
        *[F.when(good, F.col(f"j.{c}")).alias(c) for c in ("repo_name", "file_path", "file_id", "packages")],
        F.when(~F.coalesce(good, F.lit(False)), F.col("raw")).alias("raw"),
    )


def file_package_rows(parsed: DataFrame) -> DataFrame:
    """Distinct ``(file_id, package)`` of good lines: repeated lines and file ids count once."""
    return (
        parsed.where("good")
        .select("file_id", F.explode("packages").alias("package"))
        .where(F.col("package").isNotNull())
        .distinct()
    )


def merged_baskets(file_packages: DataFrame) -> DataFrame:
    """One sorted basket per file id from distinct ``(file_id, package)`` rows."""
    return file_packages.groupBy("file_id").agg(F.array_sort(F.collect_list("package")).alias("packages"))


def line_baskets(parsed: DataFrame) -> DataFrame:
    """One sorted distinct basket per file id straight from parsed lines: repeated lines of a file
    merge their packages in the same shuffle on ``file_id``; equal lines are dropped before it."""
    packages = F.filter(F.flatten(F.collect_set("packages")), lambda p: p.isNotNull())
    return parsed.where("good").groupBy("file_id").agg(F.array_sort(F.array_distinct(packages)).alias("packages"))


def node_counts(file_packages: DataFrame) -> DataFrame:
    """Files per package from distinct ``(file_id, package)`` rows."""
    return file_packages.groupBy("package").agg(F.count(F.lit(1)).alias("count"))


def basket_pairs(baskets: DataFrame) -> DataFrame:
    """Every unordered pair of a sorted distinct basket, ``package1 < package2``; a narrow transform."""
    first = baskets.select("file_id", "packages", F.posexplode("packages").alias("pos", "package1"))
    return first.select(
        "file_id",
        "package1",
        F.explode(F.slice("packages", F.col("pos") + 2, F.size("packages"))).alias("package2"),
    )


def edge_counts(baskets: DataFrame) -> DataFrame:
    """Files per unordered package pair."""
    return basket_pairs(baskets).groupBy("package1", "package2").agg(F.count(F.lit(1)).alias("count"))


def frequent_baskets(file_packages: DataFrame, nodes: DataFrame, min_count: int = MIN_PAIR_COUNT) -> DataFrame:
    """Baskets restricted to packages in at least ``min_count`` files.

    A pair can never occur in more files than either of its packages, so this drops no pair that reaches
    ``min_count``, while shrinking the quadratic pair generation. The frequent names join as a semi join;
    Catalyst broadcasts them when their size estimate is small and shuffles otherwise.
    """
    frequent = nodes.where(F.col("count") >= min_count).select("package")
    return merged_baskets(file_packages.join(frequent, "package", "left_semi"))


def kept_edge_counts(file_packages: DataFrame, nodes: DataFrame, min_count: int = MIN_PAIR_COUNT) -> DataFrame:
    """Pair counts with ``count >= min_count``, generated only from frequent packages."""
    pairs = edge_counts(frequent_baskets(file_packages, nodes, min_count))
    return pairs.where(F.col("count") >= min_count)


def cooling_pairs(rows: DataFrame, min_count: int = MIN_PAIR_COUNT) -> DataFrame:
    """Pairs whose share of common files has fallen from its peak year, the largest fall first.

    ``rows`` has distinct ``year, file_id, package``. The share of a year is the files that import both packages over
    those that import at least one. The peak is the year of the greatest share among those with ``min_count`` common
    files; the last year is the latest with that many files of either. Shares count to 9 places.
    """
    counts = cut_lineage(rows.groupBy("year", "package").agg(F.count(F.lit(1)).alias("n")))
    frequent = counts.where(F.col("n") >= min_count).select("package").distinct()
    kept = rows.join(frequent, "package", "left_semi").groupBy("year", "file_id").agg(F.array_sort(F.collect_list("package")).alias("packages"))
    first = kept.select("year", "packages", F.posexplode("packages").alias("pos", "package1"))
    pairs = first.select("year", "package1", F.explode(F.slice("packages", F.col("pos") + 2, F.size("packages"))).alias("package2"))
    both = cut_lineage(pairs.groupBy("package1", "package2", "year").agg(F.count(F.lit(1)).alias("both")))
    peaked = both.where(F.col("both") >= min_count).select("package1", "package2").distinct()

    # Files of either package: those of each, less the common ones, also in years without any in common.
    single = [peaked.join(counts, peaked[p] == counts["package"]).select("package1", "package2", "year", "n", F.lit(0).alias("both")) for p in ("package1", "package2")]
    common = both.join(peaked, ["package1", "package2"], "left_semi").select("package1", "package2", "year", (-F.col("both")).alias("n"), "both")
    yearly = single[0].unionByName(single[1]).unionByName(common).groupBy("package1", "package2", "year").agg(
        F.sum("n").alias("either"), F.sum("both").alias("both")
    )
    yearly = yearly.withColumn("share", F.round(F.col("both") / F.col("either"), 9))
    figures = F.struct(F.col("year").cast("int").alias("year"), F.col("both").alias("files"), "share")
    ends = yearly.groupBy("package1", "package2").agg(
        F.max_by(figures, F.when(F.col("both") >= min_count, F.struct("share", -F.col("year")))).alias("peak"),
        F.max_by(figures, F.when(F.col("either") >= min_count, F.col("year"))).alias("last"),
    )
    fallen = ends.withColumn("fall", F.col("peak.share") - F.col("last.share")).where("fall > 0")
    return numbered(fallen, F.round("fall", 9).desc(), F.asc("package1"), F.asc("package2")).select(
        F.col("rank").cast("bigint").alias("rank"), "package1", "package2",
        *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("peak", "last") for c in ("year", "files", "share")], "fall",
    )


def _npmi(pxy: Column, px: Column, py: Column) -> Column:
    pmi = F.log(pxy) - F.log(px) - F.log(py)
    return F.try_divide(pmi, -F.log(pxy))


def npmi_edges(nodes: DataFrame, kept: DataFrame, basis: str = "totals", n_files=None) -> DataFrame:
    """NPMI of kept pairs.

    ``basis='totals'``: ``px = count(x) / N`` with ``N`` the sum of all node counts and
    ``pxy = count / E`` with ``E`` the sum of kept pair counts (values may exceed 1).
    ``basis='files'``: every probability divides by ``n_files`` (a Column or number), bounded in -1..1.
    Totals are scalar subqueries; endpoint counts join on the package name.
    """
    c1 = nodes.select(F.col("package").alias("package1"), F.col("count").alias("c1"))
    c2 = nodes.select(F.col("package").alias("package2"), F.col("count").alias("c2"))
    joined = kept.join(c1, "package1").join(c2, "package2")
    if basis == "totals":
        n_nodes = nodes.select(F.sum("count").cast("double")).scalar()
        n_pairs = kept.select(F.sum("count").cast("double")).scalar()
    elif basis == "files":
        n_nodes = n_pairs = n_files if isinstance(n_files, Column) else F.lit(float(n_files))
    else:
        raise ValueError("basis must be 'totals' or 'files'")
    npmi = _npmi(F.col("count") / n_pairs, F.col("c1") / n_nodes, F.col("c2") / n_nodes)
    return joined.select("package1", "package2", "count", npmi.alias("npmi"))


def decile_labels(df: DataFrame, col: str = "npmi", out: str = "decile", accuracy: int | None = None) -> DataFrame:
    """Label rows 1..10 by the nine decile cut points of ``col`` rounded to 9 places.

    ``accuracy=None`` takes exact interpolated quantiles from a distributed sort; a number takes
    ``percentile_approx`` with that accuracy, in one pass.
    ``decile = 1 + number of cut points strictly below the value``.
    """
    rounded = F.round(F.col(col), 9)
    if accuracy is None:
        found = exact_quantiles(df, rounded, DECILE_PROBS)
        cuts = F.lit(found).cast("array<double>")
    else:
        cuts = df.select(F.percentile_approx(rounded, F.array(*[F.lit(p) for p in DECILE_PROBS]), accuracy)).scalar()
    below = [F.when(F.get(cuts, j) < rounded, 1).otherwise(0) for j in range(len(DECILE_PROBS))]
    label = F.when(F.col(col).isNotNull(), (F.lit(1) + sum(below[1:], below[0])).cast("int"))
    return df.withColumn(out, label)


def scaled_graph_edges(scored: DataFrame, lo: float = 0.0, hi: float = 10.0) -> DataFrame:
    """Adds ``weight`` (NPMI min-max scaled to ``lo..hi``) and ``decile`` to scored edges."""
    from codeloom.operators.trends import minmax_scale

    weighted = minmax_scale(scored, "npmi", lo, hi, "weight")
    return decile_labels(weighted).select("package1", "package2", "count", "npmi", "weight", "decile")


def graph_edges(file_packages: DataFrame, min_count: int = MIN_PAIR_COUNT) -> DataFrame:
    """The pruned, scored graph: ``package1, package2, count, npmi, weight, decile``.

    Node counts, kept pairs and scored edges are each read several times (totals, endpoint joins,
    scaling bounds, cut points), so each is materialised once in the checkpoint folder; they are
    aggregates, far smaller than the baskets they come from.
    """
    return cut_lineage(unsaved_graph_edges(file_packages, min_count))


def unsaved_graph_edges(file_packages: DataFrame, min_count: int = MIN_PAIR_COUNT) -> DataFrame:
    """As :func:`graph_edges`, for callers that write the edges themselves before they read them."""
    nodes = cut_lineage(node_counts(file_packages))
    kept = cut_lineage(kept_edge_counts(file_packages, nodes, min_count))
    scored = cut_lineage(npmi_edges(nodes, kept))
    return scaled_graph_edges(scored)


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Every endpoint of an edge; a package without a kept edge is not a vertex."""
    return (
        edges.select(F.col("package1").alias("package"))
        .unionByName(edges.select(F.col("package2").alias("package")))
        .distinct()
    )


def _ranked(counts: DataFrame, n: int | None, *names: str) -> DataFrame:
    order = [F.desc("count"), *[F.asc(c) for c in names]]
    if n is None:
        ranked = numbered(counts, *order)
    else:
        ranked = counts.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), *names, "count")


def top_packages(nodes: DataFrame, n: int | None = 30) -> DataFrame:
    """Most imported packages, ``rank`` 1..n by count descending then name; ``n=None`` ranks all."""
    return _ranked(nodes, n, "package")


def top_pairs(pairs: DataFrame, n: int | None = 30) -> DataFrame:
    """Most frequent pairs, ``rank`` 1..n by count descending then names; ``n=None`` ranks all."""
    return _ranked(pairs, n, "package1", "package2")


def approx_distinct_files(parsed: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimate of distinct files per package from HyperLogLog sketches of ``2 ** log_size`` registers (error 0.8 %).

    The sketches start sparse, so a name seen once costs a few bytes. Repeated lines can't raise the estimate.
    """
    rows = parsed.where("good").select("file_id", F.explode("packages").alias("package")).where(
        F.col("package").isNotNull()
    )
    sketches = rows.groupBy("package").agg(F.hll_sketch_agg("file_id", log_size).alias("files"))
    return sketches.select("package", F.hll_sketch_estimate("files").alias("estimate"))


def _frequent_pair_summary(capacity: int):
    """Per-task mergeable frequent-items summary (batched Misra-Gries) of a pair stream.

    Each Arrow batch is counted with a vectorised group-by and added to at most ``capacity`` counters;
    when more remain, the (capacity+1)-th largest count is subtracted from all and non-positive ones are
    dropped. Each counter then underestimates its pair by at most ``rows / (capacity + 1)``.
    """
    import pandas as pd

    def summarise(batches):
        counts = pd.Series(dtype="int64")
        for batch in batches:
            if batch.empty:
                continue
            batch_counts = batch.groupby(["package1", "package2"], sort=False).size()
            counts = counts.add(batch_counts, fill_value=0) if len(counts) else batch_counts.astype("int64")
            if len(counts) > capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        if len(counts):
            out = counts.astype("int64").rename("count").reset_index()
            out.columns = ["package1", "package2", "count"]
            yield out

    return summarise


def approx_top_pairs(baskets: DataFrame, n: int = 30, capacity: int = 2000) -> DataFrame:
    """Top ``n`` pairs in one pass over the pair stream with bounded count error.

    Tasks summarise their share of the pairs into at most ``capacity`` counters; summaries add up by
    pair in one small shuffle, and the sum underestimates each pair by at most ``T / (capacity + 1)``,
    ``T`` being all pair occurrences. Ranking is by reported count, then names.
    """
    pairs = basket_pairs(baskets).select("package1", "package2")
    summary = pairs.mapInPandas(
        _frequent_pair_summary(capacity), "package1 string, package2 string, count bigint"
    )
    merged = summary.groupBy("package1", "package2").agg(F.sum("count").cast("bigint").alias("count"))
    return top_pairs(merged, n)


def pair_lines(pairs: DataFrame) -> DataFrame:
    """``package1 TAB package2`` text lines for external graph tools."""
    return pairs.select(F.concat_ws("\t", "package1", "package2").alias("value"))
