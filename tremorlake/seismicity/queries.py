"""Entry points for running the seismicity analyses on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.operators.filters import meets_min_magnitude
from tremorlake.plans.workspace import create_model_table
from tremorlake.seismicity import (
    aftershocks,
    chains,
    clusters,
    declustering,
    magnitudes,
)
from tremorlake.sources import dataset


def magnitude_frequency_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the completeness magnitude and b-value of each one-degree cell with enough data."""
    return magnitudes.fit_magnitude_frequency(dataset.raw_events(spark, folder))


def aftershock_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the foreshocks and aftershocks of each strong event."""
    return aftershocks.count_companions(dataset.raw_events(spark, folder))


def aftershock_decay_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the aftershock decay rate of each strong event."""
    return aftershocks.fit_decay(dataset.raw_events(spark, folder))


def space_time_clusters(
    spark: SparkSession, folder: str, min_magnitude: float = 3.0
) -> DataFrame:
    """Assign each event to its dense space-time cluster, if any."""
    events = dataset.raw_events(spark, folder)
    return clusters.find_clusters(events.filter(meets_min_magnitude(min_magnitude)))


def window_declustering(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each event as a mainshock, foreshock or aftershock."""
    return declustering.decluster(dataset.raw_events(spark, folder))


def trigger_chains(
    spark: SparkSession, folder: str, min_magnitude: float = 3.0
) -> DataFrame:
    """Return each event's likely trigger and the root event of its chain."""
    events = dataset.raw_events(spark, folder)
    return chains.trace_triggers(events.filter(meets_min_magnitude(min_magnitude)))


def declustered_daily_model(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize a daily model of mainshocks only, whose trends reflect background seismicity."""
    mainshocks = declustering.filter_mainshocks(dataset.raw_events(spark, folder))
    return create_model_table(mainshocks, "daily_mainshocks").read()
