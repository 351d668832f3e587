"""Individual load steps as standalone queries over a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tremorlake.operators.filters import (
    has_magnitude,
    in_bounding_box,
    in_time_window,
    meets_min_magnitude,
)
from tremorlake.operators.upsert import INSERT, UPDATE, is_change, plan_upsert
from tremorlake.schema import EVENT
from tremorlake.scope import DEFAULT_SCOPE, Scope
from tremorlake.sources import dataset


def filter_time_window(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the raw events within the scope's date window."""
    return dataset.raw_events(spark, data_dir).filter(in_time_window(*scope.window))


def filter_min_magnitude(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the raw events at or above the scope's minimum magnitude."""
    return dataset.raw_events(spark, data_dir).filter(
        meets_min_magnitude(scope.min_magnitude)
    )


def filter_bounding_box(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the raw events inside the scope's bounding box."""
    return dataset.raw_events(spark, data_dir).filter(in_bounding_box(*scope.box))


def filter_mag_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events with a non-null magnitude, which are the ones the model includes."""
    return dataset.raw_events(spark, data_dir).filter(has_magnitude())


def _backlog_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_upsert(
        dataset.raw_events(spark, data_dir), dataset.read_staged_batch(spark, data_dir)
    )


def merge_update_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged versions that would update an existing row."""
    return (
        _backlog_plan(spark, data_dir)
        .filter(col("action") == UPDATE)
        .select(*EVENT.names)
    )


def merge_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged versions that would be inserted."""
    return (
        _backlog_plan(spark, data_dir)
        .filter(col("action") == INSERT)
        .select(*EVENT.names)
    )


def merge_affected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids that merging the staged batch would insert or update."""
    return _backlog_plan(spark, data_dir).agg(count_if(is_change()).alias("affected"))
