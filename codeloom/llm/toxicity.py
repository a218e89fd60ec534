"""Toxicity by the nearest labelled examples.

Documents are compared by TF-IDF over the terms of the labelled examples: whole words and word beginnings, which
also catch inflected and compound forms. Each term's weight grows with the evidence that its toxic share exceeds
that of all examples; terms whose share does not exceed it weigh nothing. The inverted index holds the examples
in blocks, with the largest weight of each term in a block. These give a bound on the cosine of any example in the
block, so a document skips every block that can't reach its nearest found; the result is exact. Neighbours vote
with their squared cosine. Leaving each example out in turn shows which share of votes goes with which share of
toxic documents, and that curve turns votes into scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeloom.llm.words import Words, slices
from codeloom.workspace import cut_lineage

BEGINNING = 5
BLOCK = 64
NEIGHBOURS = 15
#: Terms that at least this share of the examples hold are stored as full rows, all others as posting lists.
COMMON = 1 / 16
#: Documents that are searched together, and the unit in which cosines are compared.
TOGETHER, UNIT = 128, 1e-5


def _terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The terms of all texts and the text each belongs to."""
    words = Words(texts, lower=True)
    terms = np.concatenate([words.hashes, words.prefixes(BEGINNING)])
    return terms.view(np.int64), np.tile(np.repeat(np.arange(len(texts)), np.diff(words.first)), 2)


def _counts(texts: list[str | None], terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: how many, and per text and term it holds the text, the place in ``terms`` (ascending) and how often."""
    for a, b in slices([len(t or "") for t in texts]):
        found, text = _terms(texts[a:b])
        place = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
        known = terms[place] == found
        pairs, n = np.unique(text[known] * len(terms) + place[known], return_counts=True)
        yield b - a, pairs // len(terms), pairs % len(terms), n


def toxic_excess(row: np.ndarray, place: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Standard deviations by which each term's toxic examples, less one, exceed the number expected by chance; at least 0.

    One is taken off because a term that a single example holds says nothing about others.
    """
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    n, bad = np.bincount(place), np.bincount(place, toxic[row])
    return np.maximum(0, bad - 1 - n * share) / np.sqrt(n * share * (1 - share))


class ExampleIndex:
    """Labelled examples by term, in blocks, with the largest weight of each term per block.

    ``row``, ``place`` and ``count`` say how often an example holds a term; ``term_weight`` has one value per term.
    """

    def __init__(self, term_weight: np.ndarray, row: np.ndarray, place: np.ndarray, count: np.ndarray, ids: np.ndarray, toxic: np.ndarray):
        self.base = (toxic.sum() + 1) / (len(toxic) + 2)
        held = np.bincount(row, minlength=len(ids)) > 0
        self.without = (toxic[~held].sum() + self.base) / ((~held).sum() + 1)
        self.term_weight = term_weight
        weight = self.weigh(row, place, count, len(ids))
        # Examples with the same strongest term share a block, which keeps the bounds low.
        strongest = np.full(len(ids), len(term_weight))
        by_weight = np.lexsort((-place, weight))
        strongest[row[by_weight]] = place[by_weight]
        order = np.argsort(strongest, kind="stable")[: held.sum()]
        to = np.zeros(len(ids), dtype=np.int64)
        to[order] = np.arange(len(order))
        self.ids, self.size = ids[order], -(-len(order) // BLOCK) * BLOCK
        self.toxic = np.zeros(self.size)
        self.toxic[: len(order)] = toxic[order]

        often = np.bincount(place, minlength=len(term_weight)) >= COMMON * len(ids)
        self.full_row = np.where(often, np.cumsum(often) - 1, -1)
        self.full = np.zeros((self.size // BLOCK, int(often.sum()), BLOCK), dtype=np.float32)
        common = often[place]
        self.full[to[row[common]] // BLOCK, self.full_row[place[common]], to[row[common]] % BLOCK] = weight[common]
        self.most = np.ascontiguousarray(self.full.max(axis=2).T)
        rare = np.flatnonzero(~common)
        rare = rare[np.argsort(place[rare], kind="stable")]
        self.start = np.searchsorted(place[rare], np.arange(len(term_weight) + 1))
        self.example, self.weight = to[row[rare]].astype(np.int32), weight[rare]
        self.curve = self._calibrate(to[row], place, weight)

    def weigh(self, row: np.ndarray, place: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
        """Weights of terms, scaled so that each text's vector has length one."""
        weight = (1 + np.log(count)) * self.term_weight[place]
        return (weight / np.sqrt(np.bincount(row, weight**2, n))[row]).astype(np.float32)

    def nearest(self, n: int, row: np.ndarray, place: np.ndarray, weight: np.ndarray, but: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples of ``n`` texts and their cosines, 0 where there is none; ties go to the earlier example.

        ``but`` names one example per text to leave out.
        """
        asked = np.zeros((n, len(self.most)), dtype=np.float32)
        common = self.full_row[place] >= 0
        asked[row[common], self.full_row[place[common]]] = weight[common]
        # Posting lists of rare terms are short: their part of each cosine is summed at once.
        length = self.start[place + 1] - self.start[place]
        at = np.repeat(self.start[place] - np.cumsum(length) + length, length) + np.arange(length.sum())
        rare = np.bincount(np.repeat(row * self.size, length) + self.example[at], np.repeat(weight, length) * self.weight[at], n * self.size)
        rare = rare.astype(np.float32).reshape(n, self.size)
        bounds = asked @ self.most + rare.reshape(n, -1, BLOCK).max(axis=2)
        cosines = np.zeros((n, self.size), dtype=np.float32)

        def visit(block: int, who: np.ndarray) -> None:
            span = slice(block * BLOCK, (block + 1) * BLOCK)
            cosines[who, span] = asked[who] @ self.full[block] + rare[who, span]
            bounds[who, block] = 0
            if but is not None:
                cosines[np.arange(n), but] = 0

        def floor() -> np.ndarray:
            # The largest of every four examples: that many different ones are at least as near as the last of these.
            most = cosines.reshape(n, -1, 4).max(axis=2)
            return np.maximum(np.partition(most, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS] - 2 * UNIT, 0)

        best = bounds.argmax(axis=1)
        for block in np.unique(best):
            visit(block, np.flatnonzero(best == block))
        least = floor()
        for i, block in enumerate(np.argsort(-bounds.sum(axis=0), kind="stable")):
            if i in (4, 16):
                least = floor()
            who = np.flatnonzero(bounds[:, block] > least)
            if len(who):
                visit(block, who)
        rank = np.rint(cosines / UNIT).astype(np.int64) * self.size - np.arange(self.size)
        found = np.argpartition(-rank, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
        found = np.take_along_axis(found, np.argsort(-np.take_along_axis(rank, found, 1), axis=1), 1)
        return found, np.take_along_axis(cosines, found, 1)

    def votes(self, n: int, row: np.ndarray, place: np.ndarray, weight: np.ndarray, but: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The toxic share of each text's votes, and its nearest examples with their cosines."""
        cuts = np.searchsorted(row, np.arange(0, n + TOGETHER, TOGETHER))
        parts = []
        for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            first = i * TOGETHER
            few = min(TOGETHER, n - first)
            parts.append(self.nearest(few, row[a:b] - first, place[a:b], weight[a:b], None if but is None else but[first : first + few]))
        found, cosines = (np.concatenate(p) for p in zip(*parts, strict=True))
        say = cosines.astype(np.float64) ** 2
        return ((say * self.toxic[found]).sum(axis=1) + 0.1 * self.base) / (say.sum(axis=1) + 0.1), found, cosines

    def _calibrate(self, row: np.ndarray, place: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean votes and toxic shares of groups of examples with like votes, made to rise."""
        n = len(self.ids)
        if not n:
            return np.array([0.0]), np.array([self.base])
        order = np.argsort(row, kind="stable")
        votes, _, _ = self.votes(n, row[order], place[order], weight[order], but=np.arange(n))
        groups = np.array_split(np.argsort(votes, kind="stable"), min(50, -(-n // 10)))
        share = np.array([(self.toxic[g].sum() + self.base) / (len(g) + 1) for g in groups])
        return np.array([votes[g].mean() for g in groups]), np.maximum.accumulate(share)

    def score(self, n: int, row: np.ndarray, place: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
        """The probability of toxicity of ``n`` texts, and the three nearest examples of each as evidence."""
        if not len(self.ids):
            return np.full(n, self.without), [[]] * n
        votes, found, cosines = self.votes(n, row, place, self.weigh(row, place, count, n))
        scores = np.where(np.bincount(row, minlength=n) > 0, np.interp(votes, *self.curve), self.without)
        return scores, [self.ids[f[c > 0]].tolist() for f, c in zip(found[:, :3], cosines[:, :3], strict=True)]


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of each example and how often it holds them, as packed numbers."""
    for batch in batches:
        counted = [np.unique(_terms([text])[0], return_counts=True) for text in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column(0), "toxic": batch.column(1),
            "terms": pa.array([t.tobytes() for t, _ in counted], pa.binary()), "counts": pa.array([n.astype(np.int64).tobytes() for _, n in counted], pa.binary()),
        })


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_examples: int = 5000) -> DataFrame:
    """``doc_id, score, evidence`` for every row of ``docs`` by its whole text.

    ``labels`` has ``doc_id, toxic``; ``usable`` restricts which doc_ids may serve as examples. At most
    ``max_examples`` documents do, those with the smallest seeded hash of their id, by their whole texts;
    document frequencies come from all documents. A null or empty text, like any without a term that weighs
    something, gets the toxic share of such examples. With no usable label the score is 0.
    """
    known = labels.filter("doc_id is not null and toxic is not null").filter(F.lit(True) if usable is None else usable)
    sample = known.groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic")).orderBy(F.xxhash64("doc_id", F.lit("example")), "doc_id").limit(max_examples)
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"]).select(F.col("doc_id").cast("long").alias("doc_id"), "toxic", "text")
    # At most max_examples rows, without their texts.
    held = cut_lineage(examples.mapInArrow(_example_terms, "doc_id long, toxic long, terms binary, counts binary")).orderBy("doc_id").collect()
    ids, toxic = np.array([r["doc_id"] for r in held], dtype=np.int64), np.array([r["toxic"] for r in held], dtype=np.int64)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if toxic.all() or not toxic.any():
        return rows.select("doc_id", F.lit(1.0 if len(toxic) and toxic.all() else 0.0).alias("score"), F.array().cast("array<long>").alias("evidence"))

    each = [np.frombuffer(r["terms"], dtype=np.int64) for r in held]
    row = np.repeat(np.arange(len(held)), [len(t) for t in each])
    count = np.concatenate([np.frombuffer(r["counts"], dtype=np.int64) for r in held])
    terms, place = np.unique(np.concatenate(each), return_inverse=True)
    excess = toxic_excess(row, place, toxic)
    telling = excess > 0
    row, place, count = (x[telling[place]] for x in (row, (np.cumsum(telling) - 1)[place], count))
    terms, excess = terms[telling], excess[telling]
    if not len(terms):
        return rows.select("doc_id", F.lit(float(toxic.mean())).alias("score"), F.array().cast("array<long>").alias("evidence"))
    shared = docs.sparkSession.sparkContext.broadcast(terms)  # 8 bytes a term of the examples

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = np.zeros(len(shared.value) + 1, dtype=np.int64), 0
        for batch in batches:
            for n, _, places, _ in _counts(batch.column(0).to_pylist(), shared.value):
                held[:-1] += np.bincount(places, minlength=len(held) - 1)
                total += n
        held[-1] = total
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"place": at, "n": held[at]})

    frequencies = rows.select("text").mapInArrow(holding, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    n_docs = np.zeros(len(terms) + 1)
    n_docs[frequencies["place"].to_numpy()] = frequencies["n"].to_numpy()
    index = docs.sparkSession.sparkContext.broadcast(ExampleIndex(
        excess * (np.log((1 + n_docs[-1]) / (1 + n_docs[:-1])) + 1), row, place, count, ids, toxic,
    ))  # the terms of max_examples documents

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = [index.value.score(*found) for found in _counts(batch.column(1).to_pylist(), shared.value)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "score": pa.array([s for scores, _ in scored for s in scores.tolist()], pa.float64()),
                "evidence": pa.array([e for _, evidence in scored for e in evidence], pa.list_(pa.int64())),
            })

    return rows.mapInArrow(score, "doc_id long, score double, evidence array<long>")
