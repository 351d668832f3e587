"""Run the corpus operators with production parameters on the tables in a corpus directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from tremorlake.llm import corpus
from tremorlake.llm.language_id import fit_text_model, identify_languages
from tremorlake.llm.mixing import mix_sources
from tremorlake.llm.packing import pack_best_fit
from tremorlake.llm.quality_classifier import fit_classifier, score_documents
from tremorlake.llm.quality_rules import apply_rules, fit_rules
from tremorlake.llm.simhash import near_duplicate_groups
from tremorlake.llm.suffix_dedup import remove_repeats
from tremorlake.llm.tokens import tokenize_and_split
from tremorlake.llm.top_k import quantise, top_k_search

SEQUENCE_TOKENS = 2048
GOOD_SCORE = 0.7
NEIGHBOURS = 5
QUERY_STRIDE = 50


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer used for packing, under ``$TOKENIZER_DIR`` by default."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set excluded from classifier training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each web page, using a text model fitted on all documents."""
    model = fit_text_model(corpus.documents(spark, sf_dir))
    return identify_languages(corpus.read_pages(spark, sf_dir), model)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    docs = corpus.documents(spark, sf_dir)
    return apply_rules(docs, fit_rules(docs, corpus.read_labels(spark, sf_dir))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly_score",
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample the corpus at the same size so no source dominates, one row per sampled copy."""
    return mix_sources(corpus.documents(spark, sf_dir)).documents


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 2,048-token sequences and return each chunk's placement."""
    chunks = tokenize_and_split(
        corpus.documents(spark, sf_dir), tokenizer_file(), SEQUENCE_TOKENS
    )
    return pack_best_fit(chunks, SEQUENCE_TOKENS)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint (16 hex digits) and near-duplicate group."""
    groups = near_duplicate_groups(corpus.documents(spark, sf_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's quality, holding out 25% of the labels for evaluation."""
    docs = corpus.documents(spark, sf_dir)
    model = fit_classifier(
        docs, corpus.read_labels(spark, sf_dir).filter(~is_held_out())
    )
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
        "n_passages",
        "top_passage",
        "top_attention",
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the top five matches of each one whose id is divisible by 50."""
    vector = quantise(col("embedding")).alias("vector")
    vectors = corpus.read_embeddings(spark, sf_dir).select("vec_id", vector)
    return top_k_search(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words across the corpus, keeping the first occurrence."""
    return remove_repeats(corpus.documents(spark, sf_dir).select("doc_id", "text"))
