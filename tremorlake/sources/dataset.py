"""Readers for a dataset folder, which stores each input table as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tremorlake import schema
from tremorlake.sources.pages import read_page_table


def _read_parquet(
    spark: SparkSession, folder: str, table_name: str, table_schema: StructType
) -> DataFrame:
    return spark.read.schema(table_schema).parquet(f"{folder}/{table_name}.parquet")


def raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the event catalog written by previous runs, with one row per event id."""
    return _read_parquet(spark, folder, "raw_events", schema.EVENT)


def read_staged_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the backlog of flattened batches waiting to be merged, numbered by ``batch_id``."""
    return _read_parquet(spark, folder, "staged_events", schema.BACKLOG_EVENT)


def read_staged_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Read all staged events as a single batch."""
    return read_staged_events(spark, folder).drop("batch_id")


def feed_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log of decoded features, including all revisions and redeliveries."""
    return _read_parquet(spark, folder, "feed_features", schema.DELIVERY)


def read_feed_deletions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed deliveries that mark events as deleted."""
    return _read_parquet(spark, folder, "feed_deletions", schema.DELIVERY)


def read_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the saved feed responses."""
    return read_page_table(spark, f"{folder}/feed_pages.parquet")


def run_scopes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw run requests as entered by users."""
    return _read_parquet(spark, folder, "run_scopes", schema.RUN_REQUEST)
