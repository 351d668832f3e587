"""Entry points that run each streaming job by replaying a dataset folder in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.plans.workspace import create_seeded_warehouse
from tremorlake.scratch import create_scratch_folder
from tremorlake.sources import dataset
from tremorlake.streaming.changes import ChangeFeed, StrongEventAlerts
from tremorlake.streaming.ingest import PageIngest
from tremorlake.streaming.job import replay
from tremorlake.streaming.monitoring import FeedHealth, ReprocessQueue
from tremorlake.streaming.reviews import ReviewLatency
from tremorlake.streaming.routing import DistinctVersions, ScopeRouting
from tremorlake.streaming.swarms import SwarmSessions
from tremorlake.streaming.withdrawals import DeliveryIngest


def incremental_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all saved pages into the raw table and return the daily model."""
    job = PageIngest(create_seeded_warehouse(spark, folder, with_model=True))
    return replay(job, dataset.read_feed_pages(spark, folder))


def stream_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all deliveries and deletions into the raw table and return the daily model."""
    job = DeliveryIngest(create_seeded_warehouse(spark, folder, with_model=True))
    deliveries = dataset.feed_features(spark, folder).union(
        dataset.read_feed_deletions(spark, folder)
    )
    return replay(job, deliveries)


def stream_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts and updates that the deliveries apply to the event catalog."""
    job = ChangeFeed(
        spark,
        create_scratch_folder(spark, "changes"),
        dataset.raw_events(spark, folder),
    )
    return replay(job, dataset.feed_features(spark, folder))


def stream_distinct_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the delivered event versions with duplicates removed."""
    job = DistinctVersions(spark, create_scratch_folder(spark, "versions"))
    return replay(job, dataset.feed_features(spark, folder))


def stream_hourly_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivery counts, malformed feature counts and delay per hour and network."""
    job = FeedHealth(spark, create_scratch_folder(spark, "health"))
    return replay(job, dataset.feed_features(spark, folder))


def stream_strong_event_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts raised and withdrawn as events enter and leave the top magnitude bucket."""
    job = StrongEventAlerts(spark, create_scratch_folder(spark, "alerts"))
    return replay(job, dataset.feed_features(spark, folder))


def stream_review_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each automatic solution with its review, if one arrived within a week."""
    job = ReviewLatency(spark, create_scratch_folder(spark, "reviews"))
    return replay(job, dataset.feed_features(spark, folder))


def stream_swarm_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sessions with at least three events in each one-degree grid cell."""
    job = SwarmSessions(spark, create_scratch_folder(spark, "swarms"))
    return replay(job, dataset.feed_features(spark, folder))


def stream_scope_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row for each delivery and requested scope that it matches."""
    job = ScopeRouting(
        spark,
        create_scratch_folder(spark, "routing"),
        dataset.run_scopes(spark, folder),
    )
    return replay(job, dataset.feed_features(spark, folder))


def stream_reprocess_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates that need a backfill because data arrived after their daily run."""
    job = ReprocessQueue(spark, create_scratch_folder(spark, "queue"))
    return replay(job, dataset.feed_features(spark, folder))
