"""Each operator applied to its whole table; every function takes the session and the
folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestream.llm import (benchmark_leaks, exact_copies, language_model, near_copies, near_vectors, quality_rules,
                             secret_spans, source_mix, token_alignment, toxic_spans, window_packing)
from spokestream.sources.tables import read_table


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability and perplexity of every document under a model of the training fold."""
    return language_model.score_texts(read_table(spark, sf_dir, "documents"))


def near_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return near_vectors.vector_classes(read_table(spark, sf_dir, "embeddings"))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near copies and the one that stays."""
    return near_copies.near_copy_classes(read_table(spark, sf_dir, "documents"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's cell, sampling probability and draw."""
    return source_mix.document_draws(read_table(spark, sf_dir, "documents"))


def packed_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training windows."""
    return window_packing.packed_pieces(read_table(spark, sf_dir, "documents"), tokenizer_file())


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score, decision and offending spans of every document."""
    return toxic_spans.toxicity_scores(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_spans.secret_digests(read_table(spark, sf_dir, "documents"))


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of equal texts and the one that stays."""
    groups = exact_copies.copy_groups(read_table(spark, sf_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and decision of every document."""
    return quality_rules.quality_scores(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in how many of its items."""
    return benchmark_leaks.document_overlap(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def token_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document's tokens of two tokenizers stand together."""
    return token_alignment.aligned_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                             tokenizer_file("piece_bpe_32k.model"))
