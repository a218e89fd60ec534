"""Jobs over package docstrings and prototype import names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.operators import extract, topics
from codeloom.sources import stores, tables
from codeloom.workspace import cut_lineage, new_run_dir


def docstrings(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.docstring_corpus(tables.code_files(spark, data_dir))


def docstring_corpus_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and save the docstring table of documented package ``__init__.py`` files."""
    return stores.stage_table(docstrings(spark, data_dir), f"{new_run_dir(spark, 'docstrings')}/table")


def mean_docstring_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.mean_docstring_length(tables.code_files(spark, data_dir))


def _terms(spark: SparkSession, data_dir: str, stop_words=None):
    docs = cut_lineage(docstrings(spark, data_dir))
    return docs, topics.document_terms(docs, stop_words=stop_words)


def docstring_vocabulary(spark: SparkSession, data_dir: str, stop_words=None) -> DataFrame:
    _, terms = _terms(spark, data_dir, stop_words)
    return topics.vocabulary(terms)


def docstring_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, terms = _terms(spark, data_dir)
    terms = cut_lineage(terms)
    return topics.term_counts(terms, topics.vocabulary(terms))


def docstring_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, terms = _terms(spark, data_dir, topics.english_stop_words())
    terms = cut_lineage(terms)
    return topics.tfidf(docs, terms, topics.vocabulary(terms))


def docstring_nmf_topics(spark: SparkSession, data_dir: str, k: int = 8, n: int = 15) -> DataFrame:
    """Eight NMF topics of the TF-IDF matrix, fifteen heaviest terms each."""
    docs, terms = _terms(spark, data_dir, topics.english_stop_words())
    terms = cut_lineage(terms)
    vocab = cut_lineage(topics.vocabulary(terms))
    matrix = cut_lineage(topics.tfidf(docs, terms, vocab))
    _, topic_terms, _ = topics.nmf_topics(matrix, vocab, k=k)
    return topics.top_terms(topic_terms, n)


def _lda(spark: SparkSession, data_dir: str, k: int = 5):
    _, terms = _terms(spark, data_dir)
    terms = cut_lineage(terms)
    vocab = cut_lineage(topics.vocabulary(terms))
    counts = topics.term_counts(terms, vocab)
    return topics.lda_topics(counts, vocab, k=k)


def docstring_lda_topics(spark: SparkSession, data_dir: str, k: int = 5, n: int = 7) -> DataFrame:
    """Five LDA topics of the docstring counts, seven most probable terms each."""
    _, _, topic_terms = _lda(spark, data_dir, k)
    return topics.top_terms(topic_terms, n)


def docstring_topic_assignment(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each documented package's LDA topic mixture and dominant topic."""
    model, vectors, _ = _lda(spark, data_dir, k)
    docs = docstrings(spark, data_dir).select("repo_name", "file_path", "package")
    return topics.topic_assignment(model, vectors, docs).select(
        "repo_name", "file_path", "package", "topic", "mixture"
    )


def package_keywords(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The docstring words most strongly tied to each imported package."""
    files = tables.code_files(spark, data_dir)
    return topics.package_keywords(extract.docstring_corpus(files), extract.file_packages(files), n)


def file_packages_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.file_packages_loose(tables.code_files(spark, data_dir))


def imports_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.imports_by_kind(tables.code_files(spark, data_dir))


# DuckDB SQL over views named after the input tables, stating what the jobs above return; the tests compare each job with it.

CHOSEN_DOCSTRINGS_CTE = r'''
inits AS (
    SELECT DISTINCT ON (id) sample_repo_name AS repo_name, sample_path AS file_path, content
    FROM code_files WHERE regexp_matches(sample_path, '(^|/)__init__\.py$')
),
valued AS (
    SELECT repo_name, file_path,
           CASE WHEN content IS NOT NULL AND regexp_matches(content, '"""(.*)"""')
                THEN regexp_extract(content, '"""(.*)"""', 1) ELSE '0' END AS value
    FROM inits
),
chosen AS (SELECT repo_name, file_path, min(value) AS docstring FROM valued GROUP BY repo_name, file_path)
'''

DOCSTRING_CORPUS_SQL = "WITH " + CHOSEN_DOCSTRINGS_CTE + """
SELECT repo_name, file_path, regexp_extract(repo_name, '[^/]*$') AS package, docstring
FROM chosen WHERE docstring <> '0'
"""

MEAN_DOCSTRING_LENGTH_SQL = "WITH " + CHOSEN_DOCSTRINGS_CTE + """
SELECT CAST(count(*) AS BIGINT) AS files, avg(length(docstring)) AS mean_length FROM chosen
"""

IMPORTS_BY_KIND_SQL = r"""
WITH files AS (SELECT DISTINCT ON (id) id AS file_id, content FROM code_files WHERE content IS NOT NULL),
kinds AS (
    SELECT file_id, 'from' AS kind,
           regexp_extract_all(content, 'from ([\w-]+) import [\w*-]+|import ([\w-]+)', 1) AS names FROM files
    UNION ALL
    SELECT file_id, 'import', regexp_extract_all(content, 'from ([\w-]+) import [\w*-]+|import ([\w-]+)', 2) FROM files
),
named AS (SELECT DISTINCT file_id, kind, unnest(names) AS name FROM kinds)
SELECT file_id, kind, CAST(row_number() OVER (PARTITION BY file_id, kind ORDER BY name) AS INTEGER) AS pos, name
FROM named WHERE name <> ''
"""

DOCUMENT_TOKENS_CTE = CHOSEN_DOCSTRINGS_CTE + r""",
docs AS (SELECT repo_name, file_path, docstring FROM chosen WHERE docstring <> '0'),
tokens AS (
    SELECT repo_name, file_path, unnest(regexp_extract_all(lower(docstring), '[\p{L}\p{N}_]{2,}')) AS term FROM docs
)
"""

DOCSTRING_VOCABULARY_SQL = "WITH " + DOCUMENT_TOKENS_CTE + """,
totals AS (SELECT term, count(*) AS total, count(DISTINCT (repo_name, file_path)) AS docs FROM tokens GROUP BY term)
SELECT term, CAST(row_number() OVER (ORDER BY total DESC, term) AS INTEGER) AS rank,
       CAST(total AS BIGINT) AS total, CAST(docs AS BIGINT) AS docs
FROM totals ORDER BY total DESC, term LIMIT 5000
"""

DOCSTRING_TERM_COUNTS_SQL = "WITH " + DOCUMENT_TOKENS_CTE + """,
vocab AS (SELECT term FROM tokens GROUP BY term ORDER BY count(*) DESC, term LIMIT 5000)
SELECT repo_name, file_path, term, CAST(count(*) AS BIGINT) AS count
FROM tokens WHERE term IN (SELECT term FROM vocab) GROUP BY repo_name, file_path, term
"""

DOCSTRING_TFIDF_SQL = "WITH " + DOCUMENT_TOKENS_CTE + """,
kept AS (SELECT * FROM tokens WHERE term NOT IN ('the', 'for', 'and', 'of', 'to', 'with', 'in', 'on', 'by', 'around')),
vocab AS (SELECT term FROM kept GROUP BY term ORDER BY count(*) DESC, term LIMIT 5000),
tf AS (SELECT repo_name, file_path, term, count(*) AS tf FROM kept WHERE term IN (SELECT term FROM vocab) GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM docs),
raw AS (SELECT tf.repo_name, tf.file_path, tf.term, tf.tf * (ln((1 + n.n) / (1 + df.df)) + 1) AS x FROM tf JOIN df USING (term) CROSS JOIN n)
SELECT repo_name, file_path, term, x / sqrt(sum(x * x) OVER (PARTITION BY repo_name, file_path)) AS value FROM raw
"""

FILE_PACKAGES_LOOSE_SQL = r"""
WITH files AS (SELECT DISTINCT ON (id) id AS file_id, content FROM code_files WHERE content IS NOT NULL),
found AS (
    SELECT file_id, list_filter(list_concat(
        regexp_extract_all(content, 'from ([\w-]+) import [\w*-]+|import ([\w-]+)', 1),
        regexp_extract_all(content, 'from ([\w-]+) import [\w*-]+|import ([\w-]+)', 2)), lambda x: x <> '') AS names
    FROM files
)
SELECT file_id, list_sort(list_distinct(names)) AS packages FROM found WHERE len(names) > 0
"""

PACKAGE_KEYWORDS_SQL = "WITH " + DOCUMENT_TOKENS_CTE + r""",
terms AS (SELECT DISTINCT repo_name, file_path, term FROM tokens),
imported AS (
    SELECT DISTINCT sample_repo_name AS repo_name, sample_path AS file_path, unnest(list_concat(
        regexp_extract_all(content, '(?m)^ *from \.*(\w+)[\w.]* import', 1),
        regexp_extract_all(content, '(?m)^ *import \.*(\w+)[\w.]*', 1))) AS package
    FROM code_files SEMI JOIN docs ON sample_repo_name = docs.repo_name AND sample_path = docs.file_path
),
p AS (SELECT package, count(*) AS p FROM imported GROUP BY package),
t AS (SELECT term, count(*) AS t FROM terms GROUP BY term),
pairs AS (SELECT package, term, count(*) AS count FROM imported JOIN terms USING (repo_name, file_path) GROUP BY package, term),
scored AS (
    SELECT package, term, count, ln(count * n / (p * t)) / -ln(count / n) AS npmi
    FROM pairs JOIN p USING (package) JOIN t USING (term) CROSS JOIN (SELECT count(*) AS n FROM docs)
    WHERE count >= 2 AND count * n > p * t
)
SELECT package, CAST(row_number() OVER (PARTITION BY package ORDER BY round(npmi, 9) DESC, term) AS INTEGER) AS rank,
       term, count, npmi
FROM scored QUALIFY rank <= 15
"""
