"""One job for each operator: it reads a table folder and returns the operator's full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import (decontamination, near_duplicates, personal_data, quality_rules, quality_scores, secrets, sharding,
                            source_mixing, token_counts, toxicity, vector_codes)
from threadlens.session import read_table, written


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Line-first cleaning verdict and the measures behind it, for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality_rules.clean_lines(docs).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def source_mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    placed, pieces = source_mixing.mix_plan(read_table(spark, folder, "documents"))
    return source_mixing.taken_words(placed, pieces).select("doc_id", "size", "source_size", "target", "taken")


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document: 16 shards of nearly equal bytes."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", sharding.byte_size(text).alias("size"), F.crc32(text).alias("text_crc32"), sharding.text_key(text).alias("_key"))
    return sharding.sharded(rows, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by four-word shingle sets that are 80% alike."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), length=4)


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontamination.benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label")).where(~held_out)
    scores = toxicity.toxicity_scores(docs, toxicity.trained_weights(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def _of_kind(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with a digest of those found by pattern."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ratios = secrets.step_ratios(secrets.labelled_samples(spark, docs))
    rows = secrets.secret_spans(docs, ratios)
    counts = [_of_kind(kind) for kind in ("assign", "access", "hex")]
    return rows.select("doc.doc_id", *counts, F.sha2(secrets.span_list(F.col("base")), 256).alias("base_sha256"), secrets.span_list(F.col("spans")).alias("spans"))


def token_count_job(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Token totals of all documents for every context limit.

    ``ranks_file`` is the vocabulary; by default byte_bpe_50k.tiktoken in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, folder, "documents")
    return token_counts.length_histogram(token_counts.encoded_lengths(docs, ranks_file))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with a digest of what is found by pattern."""
    rows = personal_data.personal_spans(read_table(spark, folder, "documents"))
    counts = [_of_kind(kind) for kind in personal_data.KINDS]
    return rows.select("doc_id", *counts, F.sha2(secrets.span_list(F.col("base")), 256).alias("base_sha256"),
                       secrets.span_list(F.col("spans")).alias("spans"))


def quality_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that never saw the labels of the held-out third."""
    statistics = written(quality_scores.text_statistics(read_table(spark, folder, "documents")), "text_statistics")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out)
    scores = quality_scores.quality_scores(statistics, quality_scores.fitted_discriminant(statistics.join(labels, "doc_id")))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_code_job(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-part code for every vector, with its error and that of all vectors with its label."""
    return vector_codes.compressed_vectors(read_table(spark, folder, "embeddings")).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")
