"""Filter audit, lexical search and quality model on small made-up tables, against brute force or held-out labels."""

import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from codeloom.llm import filter_audit, lexical_search, quality_model
from codeloom.sources.snapshots import VersionedStore
from codeloom.workspace import new_run_dir

DOCS = "doc_id long, text string, source string, mask string, features string, n long"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, capitals, signs and repeated words, and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(300)]
    out = [" ".join(rng.choices(words[: rng.choice([20, 300])], k=rng.choice([5, 120, 260]))) for _ in range(60)]
    out = [t.upper() if i % 7 == 0 else t + " #" if i % 5 == 0 else t for i, t in enumerate(out)]
    return out + [rng.choice(out) for _ in range(50)] + [None, None, "", " \n\t", "x", "X", "é É 3"]


def masked(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search("[#$%&*|]", text)), copy]
    return {f for f, failed in zip("ABCDE", fails, strict=True) if failed}


def brute_orders(rows, labels):
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    known, out = {i: (q == 1, t == 1) for i, q, t in labels}, {}
    docs = [(source or "", masked(text or "", i > first[text or ""]), *known.get(i, (False, False))) for i, text, source, *_ in rows]
    for part in {d[0] for d in docs}:
        total, own = Counter(), [d[1:] for d in docs if d[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, start=1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                total[f] += len(gone)
                failing = sum(f in d[0] for d in own)
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(d[0] == {f} for d in own), sum(d[1] for d in gone), sum(d[2] for d in gone), f]
        for key, figures in out.items():
            if key[0] == part:
                figures[-1] = total[figures[-1]]
    return out


def test_filter_orders_follow_late_first_documents(spark, texts):
    rng = random.Random(4)
    rows = [(i, t, rng.choice(["a", "b", "", None]), "m", "f", 1) for i, t in enumerate(texts)]
    rows += [rows[0], rows[61]]  # repeated rows are no copies of each other
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 2)]
    known = spark.createDataFrame(labels, LABELS)
    run = new_run_dir(spark, "audit-test")
    store = VersionedStore(spark, f"{run}/counts")

    def counted(rounds):
        masks = filter_audit.count_masks(spark, f"{run}/docs", known, store, f"{run}/stream", rounds, texts_per_bucket=10)
        return {(r[0], r[1], r[2]): list(r[3:]) for r in filter_audit.order_figures(masks).collect()}

    # The documents that come first by doc_id arrive last, so earlier counts must be taken back.
    late, early = rows[:40] + rows[-2:], rows[40:-2]
    spark.createDataFrame(early, DOCS).repartition(5).write.parquet(f"{run}/docs")
    assert counted(3) == brute_orders(early, labels)
    spark.createDataFrame(late, DOCS).repartition(3).write.mode("append").parquet(f"{run}/docs")
    whole = brute_orders(rows, labels)
    assert counted(2) == whole
    assert counted(2) == whole  # no new files
    assert len(store.versions()) > 4


def test_filter_orders_of_an_empty_table(spark):
    path = f"{new_run_dir(spark, 'audit-test')}/docs"
    spark.createDataFrame([], DOCS).write.parquet(path)
    assert filter_audit.audit_filters(spark, path, spark.createDataFrame([], LABELS)).count() == 0


def brute_ranks(rows, queries, k):
    docs = [(i, Counter(lexical_search.TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))) for i, t in rows]
    held, total = Counter(t for _, c in docs for t in c), sum(c.total() for _, c in docs)
    n_docs, out = sum(bool(c) for _, c in docs), []
    for key, terms in queries.items():
        scores = []
        for i, c in docs:
            slack = 10 + 90 * c.total() * n_docs // total
            weigh = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in terms & c.keys()}
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * slack)) for t, w in weigh.items()), i is None, i or 0, i))
        out += [(key, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], start=1)]
    return out


def test_ranked_documents_match_brute_force(spark, texts, monkeypatch):
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    docs = spark.createDataFrame([(i, t, "s", "m", "f", 1) for i, t in rows], DOCS).repartition(3)
    asked = [(i, t) for i, t in enumerate(texts) if i % 9 == 0] + [(0, "é"), (500, "no such-words"), (501, None), (None, "A")]
    queries = {}
    for i, t in asked:
        queries.setdefault(i, set()).update(lexical_search.query_terms(t))
    want = brute_ranks(rows, queries, 10)
    assert len(want) > 100
    table = spark.createDataFrame(asked, "item long, text string")
    for most in (8192, 150):  # also with one pass for every few queries
        monkeypatch.setattr(lexical_search, "MAX_TERMS", most)
        got = [tuple(r) for r in lexical_search.rank_documents(docs, table, "item").collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)
    assert lexical_search.rank_documents(docs.limit(0), table, "item").count() == 0
    assert lexical_search.rank_documents(docs, table.limit(0), "item").count() == 0


def test_blocks_are_skipped_only_by_their_bounds(monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK", 8)
    rng = np.random.default_rng(1)
    topic = rng.integers(0, 10, 2000)
    held = rng.random((2000, 60)) < np.where(np.arange(60) // 6 == topic[:, None], 0.7, 0.05)
    text, places = np.nonzero(held)
    counts, n = rng.integers(1, 4, len(text)), held.sum(axis=1) * 2
    queries = [np.arange(6 * i, 6 * i + 9) % 60 for i in range(10)]
    search = lexical_search.Search([np.sort(q) for q in queries], held.sum(axis=0), 2000, int(n.sum()), 10)
    impacts = search.impacts(n, text, places, counts)
    measured = 0

    class Counted(np.ndarray):
        def __getitem__(self, at):
            nonlocal measured
            measured += len(at[0]) if isinstance(at, tuple) and len(at) == 2 else 0
            return np.asarray(self)[at]

    shard = lexical_search.Shard(search, impacts, text, places)
    for q in range(60):
        if len(search.companions[q]):
            shard.blocks(q)
    shard.impacts = impacts.view(Counted)
    for terms in search.queries:
        scores, ids = shard.best(terms, np.arange(2000), np.zeros(0), np.zeros(0, dtype=np.int64))
        every = impacts[:, terms].astype(float) @ search.weights[terms]
        top = np.lexsort((np.arange(2000), -every))[:10]
        assert ids.tolist() == top.tolist() and scores.tolist() == every[top].tolist()
    assert measured < 0.7 * sum(held[:, q].any(axis=1).sum() for q in search.queries)


def test_quality_model_finds_held_out_junk(spark):
    """Made-up prose; a fifth of it is spoilt by signs, capitals or repeats."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefg", k=rng.randint(2, 7))) for _ in range(500)]
    spoil = [lambda t: t.replace(" ", "&& "), str.upper, lambda t: " ".join(w for w in t.split() for _ in range(4))]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(20, 90))) + ".", int(i % 5 > 0)) for i in range(800)]
    rows = [(i, t if good else spoil[i // 5 % 3](t), good) for i, t, good in rows]
    docs = spark.createDataFrame([(i, t, "s", "m", "f", None if i % 9 == 0 else len(t)) for i, t, _ in rows] + [(900, None, None, None, None, None), (901, "", None, None, None, 0)], DOCS)
    labels = spark.createDataFrame([(i, good, 0) for i, _, good in rows] + [(902, 1, 0), (903, None, 0)], LABELS)
    scores = {r[0]: r[1] for r in quality_model.score_quality(docs, labels, labels["doc_id"] % 4 != 0, metadata=["n"]).collect()}
    assert len(scores) == 802 and all(0 <= s <= 1 for s in scores.values())
    held = [(scores[i] >= 0.3) == bool(good) for i, _, good in rows if i % 4 == 0]
    assert sum(held) >= 0.97 * len(held)
    for few, want in ((labels.filter("quality = 1"), 1.0), (labels.limit(0), 0.5)):
        assert {r[1] for r in quality_model.score_quality(docs, few).collect()} == {want}
    assert quality_model.score_quality(docs.limit(0), labels).count() == 0
