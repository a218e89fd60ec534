"""Topic models over package docstrings: vocabulary, counts, TF-IDF, NMF and LDA.

Documents are keyed by ``(repo_name, file_path)``. The document-term matrix is kept long
``(doc key, term, value)`` and becomes sparse rows for training. Model state (vocabulary of at most 5,000
terms, ``k x terms`` factors) is small and broadcast; nothing is kept per document between rounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codeloom.functions.text import tokens
from codeloom.workspace import cut_lineage

DOC_KEY = ["repo_name", "file_path"]
MAX_FEATURES = 5000


def english_stop_words() -> list[str]:
    """Spark's English stop-word list plus ``around``, which it lacks but TF-IDF inputs should drop."""
    return sorted(set(StopWordsRemover.loadDefaultStopWords("english")) | {"around"})


def document_terms(docs: DataFrame, text_col: str = "docstring", stop_words=None) -> DataFrame:
    """``(doc key, term, tf)``: occurrences of each token per document, stop words removed."""
    toks = docs.select(*DOC_KEY, F.explode(tokens(F.col(text_col))).alias("term"))
    if stop_words:
        toks = toks.where(~F.col("term").isin(list(stop_words)))
    return toks.groupBy(*DOC_KEY, "term").agg(F.count(F.lit(1)).alias("tf"))


def vocabulary(doc_terms: DataFrame, max_features: int = MAX_FEATURES) -> DataFrame:
    """The ``max_features`` terms of largest total count, ties by term: ``term, rank, total, docs``."""
    stats = doc_terms.groupBy("term").agg(
        F.sum("tf").cast("bigint").alias("total"), F.count(F.lit(1)).alias("docs")
    )
    order = [F.desc("total"), F.asc("term")]
    top = stats.orderBy(*order).limit(max_features)
    return top.select(
        "term", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "total", "docs"
    )


def term_counts(doc_terms: DataFrame, vocab: DataFrame) -> DataFrame:
    """Document-term counts restricted to the vocabulary (a broadcast of at most 5,000 terms)."""
    return doc_terms.join(F.broadcast(vocab.select("term")), "term").select(
        *DOC_KEY, "term", F.col("tf").cast("bigint").alias("count")
    )


def tfidf(docs: DataFrame, doc_terms: DataFrame, vocab: DataFrame) -> DataFrame:
    """Unit-length TF-IDF rows: ``idf = ln((1 + n) / (1 + df)) + 1`` with ``n`` all documents."""
    n = docs.select(F.count(F.lit(1))).scalar()
    v = F.broadcast(vocab.select("term", "docs"))
    raw = doc_terms.join(v, "term").select(
        *DOC_KEY, "term", (F.col("tf") * (F.log((1 + n) / (1 + F.col("docs"))) + 1)).alias("x")
    )
    norm = F.sqrt(F.sum(F.col("x") * F.col("x")).over(Window.partitionBy(*DOC_KEY)))
    return raw.select(*DOC_KEY, "term", (F.col("x") / norm).alias("value"))


def package_keywords(docs: DataFrame, baskets: DataFrame, n: int = 15, min_count: int = 2) -> DataFrame:
    """The ``n`` docstring terms most strongly tied to each imported package: ``package, rank, term, count, npmi``.

    Kept are pairs that share at least ``min_count`` documents and occur together more often than by chance.
    """
    docs = cut_lineage(docs.select(*DOC_KEY, F.array_distinct(tokens(F.col("docstring"))).alias("terms")))
    imported = docs.select(*DOC_KEY).join(baskets, DOC_KEY).select(*DOC_KEY, F.explode("packages").alias("package")).distinct()
    imported = cut_lineage(imported)
    total = docs.count()
    with_package = imported.groupBy("package").agg(F.count(F.lit(1)).alias("p"))
    with_term = docs.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("t"))
    pairs = docs.join(imported, DOC_KEY).select("package", F.explode("terms").alias("term"))
    counts = pairs.groupBy("package", "term").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= min_count)
    both = counts.join(with_package, "package").join(with_term, "term").where(F.col("count") * total > F.col("p") * F.col("t"))
    npmi = F.log(F.col("count") * total / (F.col("p") * F.col("t"))) / -F.log(F.col("count") / total)
    by_strength = Window.partitionBy("package").orderBy(F.round("npmi", 9).desc(), F.col("term"))
    ranked = both.withColumn("npmi", npmi).withColumn("rank", F.row_number().over(by_strength)).where(F.col("rank") <= n)
    return ranked.select("package", F.col("rank").cast("int").alias("rank"), "term", "count", "npmi")


def top_terms(topic_terms: DataFrame, n: int) -> DataFrame:
    """Heaviest ``n`` terms per topic, ties by term: ``topic, rank, term, weight``."""
    w = Window.partitionBy("topic").orderBy(F.desc("weight"), F.asc("term"))
    ranked = topic_terms.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("topic", "rank", "term", "weight")


def _indexed(matrix: DataFrame, vocab: DataFrame, value: str) -> DataFrame:
    """Sparse rows ``(doc key, idx array, val array)`` with 0-based vocabulary indices."""
    idx = F.broadcast(vocab.select("term", (F.col("rank") - 1).alias("idx")))
    rows = matrix.join(idx, "term").groupBy(*DOC_KEY).agg(
        F.array_sort(F.collect_list(F.struct("idx", F.col(value).cast("double").alias("v")))).alias("cells")
    )
    return rows.select(*DOC_KEY, F.col("cells.idx").alias("idx"), F.col("cells.v").alias("val"))


def _cells(pdf) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term index, value and row number of every cell of a batch of sparse rows."""
    rows = np.repeat(np.arange(len(pdf)), pdf["idx"].str.len())
    return np.concatenate(pdf["idx"].to_numpy()).astype(np.int64), np.concatenate(pdf["val"].to_numpy()), rows


def _weighted_sums(pdf, h: np.ndarray) -> np.ndarray:
    """The product of a batch of sparse rows with the transposed ``h``."""
    idx, val, row = _cells(pdf)
    return np.column_stack([np.bincount(row, weights=val * topic[idx], minlength=len(pdf)) for topic in h])


def _summed(rows: DataFrame, statistics: Callable[[pd.DataFrame], dict[str, np.ndarray]], shapes: dict[str, tuple[int, ...]]) -> dict[str, np.ndarray]:
    """Arrays of ``shapes`` that ``statistics`` finds for every batch of documents, summed by Spark."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {name: np.zeros(shape) for name, shape in shapes.items()}
        for batch in batches:
            for name, part in statistics(batch).items():
                totals[name] += part
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"name": name, "at": at, "v": total.ravel()[at]})

    out = {name: np.zeros(shape) for name, shape in shapes.items()}
    for r in rows.mapInPandas(summarise, "name string, at long, v double").groupBy("name", "at").agg(F.sum("v").alias("v")).collect():
        out[r["name"]].ravel()[r["at"]] = r["v"]
    return out


def _topic_terms(weights: np.ndarray, vocab: DataFrame) -> DataFrame:
    """``topic, term, weight`` for the positive numbers of a topic by term matrix."""
    cells = [(int(t), int(j), float(weights[t, j])) for t, j in zip(*np.nonzero(weights > 0), strict=True)]
    terms = F.broadcast(vocab.select("term", (F.col("rank") - 1).alias("idx")))
    return vocab.sparkSession.createDataFrame(cells, "topic int, idx int, weight double").join(terms, "idx").select("topic", "term", "weight")


def _fit_non_negative(products: np.ndarray, gram: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The non-negative ``w`` (rows x k) nearest to solving ``w @ gram = products``, one column at a time until settled."""
    w = start.copy()
    used = np.flatnonzero(np.diag(gram) > 1e-12)
    while True:
        moved = 0.0
        for j in used:
            new = np.maximum(0.0, w[:, j] + (products[:, j] - w @ gram[:, j]) / gram[j, j])
            moved = max(moved, np.abs(new - w[:, j]).max(initial=0.0))
            w[:, j] = new
        if moved <= 1e-7 * max(1.0, np.abs(w).max(initial=0.0)):
            return w


def nmf_topics(matrix: DataFrame, vocab: DataFrame, k: int = 8, tol: float = 1e-4, seed: int = 0):
    """Non-negative factorisation ``X ~ W H`` by alternating least squares.

    ``X`` is the long ``(doc key, term, value)`` matrix, written once as sparse rows. Each round broadcasts ``H``
    (``k x terms``). The best row of ``W`` for a document follows from ``H`` alone, so it is worked out where it is
    needed and never saved; Spark only sums the small products ``W^T X`` and ``W^T W``, from which ``H`` is renewed.
    Returns ``(doc_topics, topic_terms, errors)`` where ``errors`` lists the Frobenius reconstruction error per round.
    It never rises, so the rounds end once one lowers it by less than ``tol`` of the first error.
    """
    n_terms = vocab.count()
    rows = cut_lineage(_indexed(matrix, vocab, "value"))
    square = rows.select(F.sum(F.aggregate("val", F.lit(0.0), lambda acc, x: acc + x * x))).first()[0] or 0.0
    h = np.random.default_rng(seed).random((k, n_terms)) + 0.1
    errors: list[float] = []

    def document_factors(batch: pd.DataFrame, h: np.ndarray) -> np.ndarray:
        return _fit_non_negative(_weighted_sums(batch, h), h @ h.T, np.zeros((len(batch), k)))

    while len(errors) < 2 or errors[-2] - errors[-1] >= tol * max(errors[0], 1e-12):
        shared = vocab.sparkSession.sparkContext.broadcast(h)

        def products(batch: pd.DataFrame, shared=shared) -> dict[str, np.ndarray]:
            w = document_factors(batch, shared.value)
            idx, val, row = _cells(batch)
            return {"wtx": np.stack([np.bincount(idx, weights=val * w[row, j], minlength=n_terms) for j in range(k)]), "wtw": w.T @ w}

        sums = _summed(rows, products, {"wtx": (k, n_terms), "wtw": (k, k)})
        h = _fit_non_negative(sums["wtx"].T, sums["wtw"], h.T).T
        # The scale of a topic is free, since the document factors take it up: every topic gets length one below.
        errors.append(float(np.sqrt(max(0.0, square - 2 * np.sum(sums["wtx"] * h) + np.sum((sums["wtw"] @ h) * h)))))
        h /= np.linalg.norm(h, axis=1, keepdims=True) + 1e-300

    def factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[DOC_KEY].assign(w=list(document_factors(batch, h)))

    return rows.mapInPandas(factors, "repo_name string, file_path string, w array<double>"), _topic_terms(h, vocab), errors


def _digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of the log-gamma function, by its recurrence and asymptotic series."""
    y = x + 6
    series = np.log(y) - 1 / (2 * y) - 1 / (12 * y**2) + 1 / (120 * y**4) - 1 / (252 * y**6)
    return series - sum(1 / (x + i) for i in range(6))


def _expected(dirichlet: np.ndarray) -> np.ndarray:
    """The exponential of the expected logarithms under Dirichlet distributions, one per row."""
    return np.exp(_digamma(dirichlet) - _digamma(dirichlet.sum(axis=1, keepdims=True)))


@dataclass(frozen=True)
class LdaModel:
    """Topics as Dirichlet weights of the vocabulary's terms (``k x terms``), and the prior of the mixtures."""

    topics: np.ndarray
    mixture_prior: float

    def mixtures(self, batch: pd.DataFrame, expected: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Dirichlet weights of each document's mixture, and how often each cell's term is put to each topic."""
        idx, val, row = _cells(batch)
        terms = (_expected(self.topics) if expected is None else expected).T[idx]
        weights = np.full((len(batch), len(self.topics)), self.mixture_prior + 1.0)
        while True:
            share = _expected(weights)[row] * terms
            share *= (val / (share.sum(axis=1) + 1e-300))[:, None]
            new = self.mixture_prior + np.stack([np.bincount(row, weights=s, minlength=len(batch)) for s in share.T], axis=1)
            if np.abs(new - weights).max() < 1e-3:
                return new, share
            weights = new


def lda_topics(counts: DataFrame, vocab: DataFrame, k: int = 5, tol: float = 1e-3, seed: int = 1, restarts: int = 3):
    """Latent Dirichlet allocation by variational Bayes (Blei et al., 2003), trained until the topics settle.

    The counts are written once as sparse rows. Each round broadcasts the topics, works out every document's mixture
    where the document is, and lets Spark sum how often each term went to each topic. Training ends once no topic
    moves more than ``tol`` of its probability. It can settle in a poor local optimum, so ``restarts`` random starts
    are trained side by side in the same rounds and the likeliest result is kept. Mixtures have the prior 0.1, topics
    0.01. Returns ``(model, rows, topic_terms)``.
    """
    n_terms = vocab.count()
    rows = cut_lineage(_indexed(counts, vocab, "count"))
    rng = np.random.default_rng(seed)
    models = {r: LdaModel(rng.gamma(100.0, 0.01, (k, n_terms)), 0.1) for r in range(restarts)}
    likelihood: dict[int, float] = {}
    moving = set(models)
    while moving:
        shared = vocab.sparkSession.sparkContext.broadcast({r: (models[r], _expected(models[r].topics)) for r in moving})

        def assigned(batch: pd.DataFrame, shared=shared) -> dict[str, np.ndarray]:
            out = {}
            idx, val, row = _cells(batch)
            for r, (model, expected) in shared.value.items():
                weights, share = model.mixtures(batch, expected)
                out[f"terms {r}"] = np.stack([np.bincount(idx, weights=s, minlength=n_terms) for s in share.T])
                odds = (weights / weights.sum(axis=1, keepdims=True))[row] * (model.topics / model.topics.sum(axis=1, keepdims=True)).T[idx]
                out[f"likelihood {r}"] = val @ np.log(odds.sum(axis=1))
            return out

        sums = _summed(rows, assigned, {f"terms {r}": (k, n_terms) for r in moving} | {f"likelihood {r}": () for r in moving})
        for r in sorted(moving):
            old, new = models[r].topics, 0.01 + sums[f"terms {r}"]
            moved = np.abs(new / new.sum(axis=1, keepdims=True) - old / old.sum(axis=1, keepdims=True)).sum(axis=1).max() / 2
            models[r], likelihood[r] = LdaModel(new, models[r].mixture_prior), float(sums[f"likelihood {r}"])
            if moved < tol:
                moving.discard(r)
    best = models[max(likelihood, key=likelihood.__getitem__)]
    return best, rows, _topic_terms(best.topics / best.topics.sum(axis=1, keepdims=True), vocab)


def topic_assignment(model: LdaModel, rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Each document's topic mixture and its dominant topic (ties to the lower topic number).

    Documents without a term say nothing about their topic and get the even mixture of the prior.
    """

    def mix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            weights, _ = model.mixtures(batch)
            yield batch[DOC_KEY].assign(mixture=list(weights / weights.sum(axis=1, keepdims=True)))

    mixed = rows.mapInPandas(mix, "repo_name string, file_path string, mixture array<double>")
    k = len(model.topics)
    every = docs.join(mixed, DOC_KEY, "left").withColumn("mixture", F.coalesce("mixture", F.array_repeat(F.lit(1.0 / k), k)))
    return every.withColumn("topic", (F.array_position("mixture", F.array_max("mixture")) - 1).cast("int"))
