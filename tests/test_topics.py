"""Topic-model invariants on a made-up corpus with two disjoint vocabularies."""

import math

import numpy as np
from pyspark.sql import functions as F

from codeloom.operators import topics

# Made-up docstrings: group a talks only of plots and charts, group b only of sockets and packets.
GROUP_A = ["plot chart axis", "chart axis legend plot", "legend plot colour", "axis colour chart"]
GROUP_B = ["socket packet frame", "packet frame router socket", "router socket buffer", "frame buffer packet"]


def corpus(spark):
    rows = [(f"o/a{i}", "__init__.py", text) for i, text in enumerate(GROUP_A)]
    rows += [(f"o/b{i}", "__init__.py", text) for i, text in enumerate(GROUP_B)]
    return spark.createDataFrame(rows, "repo_name string, file_path string, docstring string")


def test_tfidf_rows_have_unit_length(spark):
    docs = corpus(spark)
    terms = topics.document_terms(docs)
    matrix = topics.tfidf(docs, terms, topics.vocabulary(terms)).collect()
    sums = {}
    for r in matrix:
        sums[r["repo_name"]] = sums.get(r["repo_name"], 0.0) + r["value"] ** 2
    assert all(abs(s - 1) < 1e-9 for s in sums.values())


def test_nmf_is_non_negative_descends_and_separates(spark):
    docs = corpus(spark)
    terms = topics.document_terms(docs)
    vocab = topics.vocabulary(terms)
    matrix = topics.tfidf(docs, terms, vocab)
    doc_topics, topic_terms, errors = topics.nmf_topics(matrix, vocab, k=2)
    assert all(b <= a + 1e-9 for a, b in zip(errors, errors[1:]))
    weights = topic_terms.collect()
    assert all(r["weight"] >= 0 for r in weights)
    rows = doc_topics.collect()
    assert all(x >= 0 for r in rows for x in r["w"])
    words_a = {w for t in GROUP_A for w in t.split()}
    top = topics.top_terms(topic_terms, 3).collect()
    groups = {}
    for r in top:
        groups.setdefault(r["topic"], set()).add(r["term"] in words_a)
    assert sorted(len(g) for g in groups.values()) == [1, 1]
    assert {next(iter(g)) for g in groups.values()} == {True, False}


def test_lda_mixtures_sum_to_one_and_separate(spark):
    docs = corpus(spark)
    terms = topics.document_terms(docs)
    vocab = topics.vocabulary(terms)
    model, vectors, topic_terms = topics.lda_topics(topics.term_counts(terms, vocab), vocab, k=2)
    assert {round(r[0], 6) for r in topic_terms.groupBy("topic").agg(F.sum("weight")).select("sum(weight)").collect()} == {1.0}
    silent = spark.createDataFrame([("o/silent", "__init__.py", "-")], docs.schema)  # a document without a term
    documents = docs.unionByName(silent).select("repo_name", "file_path")
    assigned = {r["repo_name"]: r for r in topics.topic_assignment(model, vectors, documents).collect()}
    assert len(assigned) == documents.count() and assigned["o/silent"]["mixture"] == [0.5, 0.5]
    for r in assigned.values():
        assert abs(sum(r["mixture"]) - 1) < 1e-6
        assert r["topic"] == int(np.argmax(r["mixture"]))
    a = {assigned[f"o/a{i}"]["topic"] for i in range(len(GROUP_A))}
    b = {assigned[f"o/b{i}"]["topic"] for i in range(len(GROUP_B))}
    assert len(a) == 1 and len(b) == 1 and a != b


def test_least_squares_stay_non_negative_and_optimal():
    rng = np.random.default_rng(3)
    h, x = rng.random((4, 30)), rng.random((50, 30))
    w = topics._fit_non_negative(x @ h.T, h @ h.T, np.zeros((50, 4)))
    slope = w @ (h @ h.T) - x @ h.T  # zero where positive, else upwards
    assert (w >= 0).all() and np.abs(slope[w > 0]).max() < 1e-4 and slope[w == 0].min(initial=0) > -1e-4


def test_digamma_is_the_slope_of_log_gamma():
    for x in (0.01, 0.5, 1.0, 7.3, 400.0):
        slope = (math.lgamma(x * (1 + 1e-5)) - math.lgamma(x * (1 - 1e-5))) / (2e-5 * x)
        assert abs(float(topics._digamma(np.array(x))) - slope) < 1e-4 * max(1, abs(slope))


def test_topics_of_no_documents(spark):
    docs = corpus(spark).limit(0)
    terms = topics.document_terms(docs)
    vocab = topics.vocabulary(terms)
    assert topics.lda_topics(topics.term_counts(terms, vocab), vocab)[2].count() == 0
    assert topics.nmf_topics(topics.tfidf(docs, terms, vocab), vocab)[1].count() == 0
