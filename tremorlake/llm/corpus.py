"""Readers for a corpus directory, which stores each table as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read plain-text documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id`` and ``quality`` (1 = good, 0 = bad)."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")


def read_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read crawled web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{corpus_dir}/pages.parquet")


def read_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read embedding vectors: ``vec_id`` and ``embedding``, an array of floats."""
    return spark.read.parquet(f"{corpus_dir}/embeddings.parquet")


def read_conversations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read chat turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{corpus_dir}/conversations.parquet")
