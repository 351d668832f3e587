"""Audit queries that run against a dataset folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tremorlake.analytics.daily_model import build_model
from tremorlake.audits import columns, feed, layers, revisions
from tremorlake.operators.upsert import apply_upsert
from tremorlake.scope import DEFAULT_SCOPE, Scope
from tremorlake.scratch import create_scratch_folder, materialize_to
from tremorlake.sources import dataset
from tremorlake.sources.deliveries import flatten_deliveries

REPORTING_DATES = (date(2018, 5, 15), date(2018, 6, 1), date(2018, 7, 1))


def paging_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find fetches with missing pages or results that shifted between page requests."""
    return feed.audit_paging(dataset.read_feed_pages(spark, folder))


def property_drift_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile schema drift: the feed's properties, their value types and when they were seen."""
    return feed.profile_properties(dataset.read_feed_pages(spark, folder))


def merge_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the merge action and its reason for each id in the staged batch."""
    batch = dataset.read_staged_batch(spark, folder)
    return layers.preview_merge(dataset.raw_events(spark, folder), batch)


def stale_model_audit(
    spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find model rows left stale by merging staged events and rebuilding only the scope's dates."""
    catalog = dataset.raw_events(spark, folder)
    merged = apply_upsert(catalog, dataset.read_staged_batch(spark, folder))
    stale_rows = layers.find_stale_model_rows(build_model(catalog), merged)
    return stale_rows.filter(~col("event_date").between(*scope.window))


def feed_raw_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the raw table with the feed, reporting missing, outdated or stuck events by date."""
    feed_events = flatten_deliveries(dataset.feed_features(spark, folder))
    return layers.reconcile(dataset.raw_events(spark, folder), feed_events)


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find date ranges missing from the raw table, with the feed's event count for each."""
    feed_events = flatten_deliveries(dataset.feed_features(spark, folder))
    return layers.find_gaps(dataset.raw_events(spark, folder), feed_events)


def event_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the event version history table, write it to a scratch folder and read it back."""
    history = revisions.build_version_history(dataset.feed_features(spark, folder))
    return materialize_to(
        history, f"{create_scratch_folder(spark, 'history')}/event_versions"
    ).frame


def model_as_of(
    spark: SparkSession, folder: str, dates: Sequence[date] = REPORTING_DATES
) -> DataFrame:
    """Build point-in-time snapshots of the daily model for the given dates."""
    return revisions.build_models_as_of(dataset.feed_features(spark, folder), dates)


def bucket_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how revisions move events between magnitude buckets and dates."""
    return revisions.count_bucket_transitions(dataset.feed_features(spark, folder))


def late_revision_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lookback days a daily run needs to capture a share of each network's versions."""
    return revisions.publication_lags(dataset.feed_features(spark, folder))


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column of the raw table by month."""
    return columns.profile_columns(dataset.raw_events(spark, folder))
