"""End-to-end jobs over the corpus tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.llm import filter_audit, grace_dedup, jaccard_join, lexical_search, mixing, packing, quality_model, quality_rules, repeated_phrases, secret_scan, token_files, toxicity
from codeloom.workspace import new_run_dir


TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    """The tokenizer that the jobs use, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether fixed limits and the learned rules keep it."""
    judged = quality_rules.apply_quality_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & F.col("failed_rule").isNull()).alias("kept"), "failed_rule",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with source weights 1, 2, 3 in turn takes."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays in its place, and the size of its group of equal texts."""
    groups = grace_dedup.copy_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, counted by kind and listed as ``kind:start:end``."""
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in secret_scan.PATTERN_KINDS],
        F.sha2(listed(of_kind(*secret_scan.PATTERN_KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def token_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to keyed shards, and read each document back through the index."""
    path = new_run_dir(spark, "token-shards")
    token_files.write_token_shards(_table(spark, data_dir, "documents"), path, tokenizer_file())
    return token_files.read_documents(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 2048 tokens."""
    pieces = packing.cut_documents(_table(spark, data_dir, "documents"), tokenizer_file())
    return packing.pack_pieces(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth of the labels, by a checksum of the id, is held out to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses as repeats of earlier passages, and a digest of what is left."""
    kept = repeated_phrases.remove_repeats(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are linked by at least 90 % similarity of their three-word shingles."""
    return jaccard_join.similar_documents(_table(spark, data_dir, "documents"), percent=90, size=3)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document. A fifth of the labels, by a checksum of the id, is held out to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = quality_model.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), ~held_out, metadata=["n_chars"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from every source, at each step of all orders."""
    return filter_audit.audit_filters(spark, f"{data_dir}/documents.parquet", _table(spark, data_dir, "labels"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find its passages in the corpus."""
    return lexical_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), "item_id")
