"""The highest-ranked documents for each of many queries, exact, from posting lists cut into blocks of like documents.

Documents are dealt to tasks in shards that fit in memory. In a shard every term has a list of the documents that
hold it. Long lists are clustered by document similarity, and each block keeps the largest impact of every term among
its documents. For a query, those maxima give a bound on the score of any document in the block. A block is skipped
only if the bound shows that none of its documents can enter the best found so far, so no result is lost. Terms that
matter most come first. Once the terms left can't lift a document to that score by themselves, their lists are not
read at all, nor even clustered.

A shard is indexed by the task that reads it, and only the best documents of each query leave the task. A very common
term therefore has one list per shard, and a lost executor costs its own shards.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codeloom.llm.words import Words, text_batches
from codeloom.workspace import cut_lineage

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: Distinct terms of the queries that one pass over the documents answers, and numbers in the matrix of a shard.
MAX_TERMS, MATRIX = 8192, 8 << 20
#: Documents in a block of a posting list, and coordinates by which they are clustered.
BLOCK, SKETCH = 64, 32
_LAST = (1 << 63) - 1


def query_terms(text: str | None) -> set[str]:
    return set(TERM.findall((text or "").translate(_LOWER)))


def _query_blocks(queries: DataFrame, key: str) -> Iterator[dict[object, set[str]]]:
    """The terms of each query, in blocks of at most ``MAX_TERMS`` distinct ones unless a single query has more."""
    block, terms = {}, set()
    for row in queries.select(key, "text").orderBy(key).toLocalIterator():
        own = query_terms(row["text"])
        if block and row[key] not in block and len(terms | own) > MAX_TERMS:
            yield block
            block, terms = {}, set()
        block.setdefault(row[key], set()).update(own)
        terms |= own
    if terms:
        yield block


def _vectors(vocabulary: np.ndarray):
    """A function from texts to the number of terms in each and, for those in ``vocabulary``, their places and counts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            words = Words([(t or "").encode().translate(_PLAIN).decode() for t in batch.column(1).to_pylist()])
            place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[place] == words.hashes)
            text = np.searchsorted(words.first, known, side="right") - 1
            cells, counts = np.unique(text * len(vocabulary) + place[known], return_counts=True)
            ends = np.searchsorted(cells, np.arange(len(words) + 1) * len(vocabulary)).tolist()
            places, counts = (cells % len(vocabulary)).astype("<i4").tobytes(), counts.astype("<i4").tobytes()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n": np.diff(words.first).astype(np.int64),
                **{c: pa.array([v[4 * i : 4 * j] for i, j in zip(ends, ends[1:], strict=False)], pa.binary()) for c, v in (("places", places), ("counts", counts))},
            })

    return read


class Search:
    """Queries over one vocabulary, with the statistics of all documents."""

    def __init__(self, queries: list[np.ndarray], held: np.ndarray, documents: int, total: int, k: int):
        """``queries`` has the places of each one's terms, ``held`` how many documents hold each term."""
        self.queries, self.k, self.documents, self.total = queries, k, documents, total
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held.tolist()], dtype=np.float64)
        self.sketch = np.random.default_rng(7).standard_normal((len(held), SKETCH), dtype=np.float32)

    @cached_property
    def companions(self) -> list[np.ndarray]:
        """For each term, those that occur together with it in a query: summaries need no others."""
        sets: list[set[int]] = [set() for _ in self.weights]
        for terms in self.queries:
            for t in terms.tolist():
                sets[t].update(terms.tolist())
        return [np.array(sorted(s), dtype=np.int64) for s in sets]

    def impacts(self, n: np.ndarray, text: np.ndarray, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What each term adds to a document's score per unit of its weight, as whole numbers up to a million."""
        slack = 100 - 90 + 90 * n * self.documents // self.total
        out = np.zeros((len(n), len(self.weights)), dtype=np.float32)
        out[text, places] = 1_000_000_000 * counts // (1000 * counts + 8 * slack[text])
        return out


class Shard:
    """Posting lists of some documents, each clustered when first read."""

    def __init__(self, search: Search, impacts: np.ndarray, text: np.ndarray, places: np.ndarray):
        self.search, self.impacts = search, impacts
        self.most = impacts.max(axis=0).astype(np.float64)
        order = np.argsort(places, kind="stable")
        self.rows, self.ends = text[order], np.searchsorted(places[order], np.arange(impacts.shape[1] + 1))
        self.sketches = impacts @ search.sketch
        self.sketches /= np.linalg.norm(self.sketches, axis=1, keepdims=True) + 1e-9
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents with a term by block, where blocks start, and the largest impacts in each."""
        if term not in self.lists:
            rows = self.rows[self.ends[term] : self.ends[term + 1]]
            starts = np.zeros(1, dtype=np.int64)
            if len(rows) > BLOCK:
                pivots = rows[:: BLOCK]
                nearest = (self.sketches[rows] @ self.sketches[pivots].T).argmax(axis=1)
                order = np.argsort(nearest, kind="stable")
                rows, starts = rows[order], np.unique(nearest[order], return_index=True)[1]
            held = self.impacts[np.ix_(rows, self.search.companions[term])]
            self.lists[term] = rows, np.append(starts, len(rows)), np.maximum.reduceat(held, starts, axis=0)
        return self.lists[term]

    def best(self, terms: np.ndarray, ids: np.ndarray, scores: np.ndarray, best_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the documents found before and those of this shard: scores and ids, best first."""
        weights, k = self.search.weights[terms], self.search.k
        order = np.argsort(-weights * self.most[terms], kind="stable")
        terms, weights = terms[order], weights[order]
        reach = np.cumsum((weights * self.most[terms])[::-1])[::-1]
        seen = np.zeros(len(ids), dtype=bool)
        for i, term in enumerate(terms.tolist()):
            least = scores[-1] if len(scores) == k else 1
            if reach[i] < least:
                break
            if self.ends[term] == self.ends[term + 1]:
                continue
            rows, starts, summary = self.blocks(term)
            # A document new here has none of the terms before.
            bounds = summary[:, np.searchsorted(self.search.companions[term], terms[i:])].astype(np.float64) @ weights[i:]
            blocks = np.argsort(-bounds, kind="stable")
            size = 1
            while len(blocks) and bounds[blocks[0]] >= least:
                now, blocks, size = blocks[:size], blocks[size:], 2 * size
                near = np.concatenate([rows[starts[b] : starts[b + 1]] for b in now[bounds[now] >= least].tolist()])
                near = near[~seen[near]]
                seen[near] = True
                found = self.impacts[np.ix_(near, terms)].astype(np.float64) @ weights  # whole numbers below 2^53
                good = found >= least
                if good.any():
                    scores, best_ids = np.append(scores, found[good]), np.append(best_ids, ids[near[good]])
                    top = np.lexsort((best_ids, -scores))[:k]
                    scores, best_ids = scores[top], best_ids[top]
                    least = scores[-1] if len(scores) == k else 1
        return scores, best_ids


def _search(vectors: DataFrame, search: Search, keys: list, key: T.StructField) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(search)  # at most MAX_TERMS terms, or those of one query
    step = max(1, MATRIX // len(search.weights))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = shared.value
        best = [(np.zeros(0), np.zeros(0, dtype=np.int64))] * len(keys)
        for batch in batches:
            for a in range(0, batch.num_rows, step):
                part = batch.slice(a, step)
                ids = part.column(0).fill_null(_LAST).to_numpy()
                held = part.column(2).to_pylist()
                text = np.repeat(np.arange(len(ids)), [len(h) // 4 for h in held])
                places, counts = (np.frombuffer(b"".join(c), "<i4").astype(np.int64) for c in (held, part.column(3).to_pylist()))
                shard = Shard(search, search.impacts(part.column(1).to_numpy(), text, places, counts), text, places)
                best = [shard.best(terms, ids, *b) for terms, b in zip(search.queries, best, strict=True)]
        of = np.repeat(np.arange(len(keys)), [len(s) for s, _ in best])
        scores, ids = (np.concatenate(c) for c in zip(*best, strict=True))
        yield pa.RecordBatch.from_pydict({"query": of, "doc_id": pa.array(ids, mask=ids == _LAST), "score": scores.astype(np.int64)})

    found = vectors.mapInArrow(find, "query long, doc_id long, score long")
    names = vectors.sparkSession.createDataFrame(list(enumerate(keys)), T.StructType([T.StructField("query", T.LongType()), key]))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= search.k)
    return ranked.join(F.broadcast(names), "query").select(key.name, "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, key: str, k: int = 10) -> DataFrame:
    """``key, rank, doc_id, score``: the ``k`` highest-scoring rows of ``docs`` for each query.

    ``queries`` has the columns ``key`` and ``text``; rows that share a key are one query. Scores grow with the
    occurrences of the query's terms in the whole text, the more the rarer a term is, and fall with the text's length.
    Only positive scores count; equal ones go by doc_id, null last. Null and empty texts have no terms. A repeated row
    of ``docs`` is a document of its own. There is one pass over the texts per ``MAX_TERMS`` terms in the queries.
    """
    name = T.StructField(key, queries.schema[key].dataType)
    ranked = [T.StructField("rank", T.IntegerType()), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    answers = docs.sparkSession.createDataFrame([], T.StructType([name, *ranked]))
    for block in _query_blocks(queries, key):
        terms = sorted(set().union(*block.values()))
        hashes = Words([" ".join(terms)]).hashes
        place = dict(zip(terms, np.argsort(np.argsort(hashes)).tolist(), strict=True))
        vectors = cut_lineage(rows.mapInArrow(_vectors(np.sort(hashes)), "doc_id long, n long, places binary, counts binary"))

        def holding(batches: Iterator[pa.RecordBatch], size: int = len(terms)) -> Iterator[pa.RecordBatch]:
            held = np.zeros(size, dtype=np.int64)
            for batch in batches:
                held += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=size)
            yield pa.RecordBatch.from_pydict({"place": np.flatnonzero(held), "n": held[held > 0]})

        held = np.zeros(len(terms), dtype=np.int64)
        for r in vectors.select("places").mapInArrow(holding, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
            held[r["place"]] = r["n"]
        documents, total = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if documents:
            asked = [np.array(sorted(place[t] for t in own), dtype=np.int64) for own in block.values()]
            search = Search(asked, held, documents, total, k)
            answers = answers.unionByName(_search(vectors.filter("length(places) > 0"), search, list(block), name))
    return answers
