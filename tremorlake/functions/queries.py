"""Queries that apply each column function to a dataset folder, to trace values to their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tremorlake.functions.geojson import COORDINATES, coordinate_at, json_property
from tremorlake.functions.measures import mag_bucket, percentage, round_measure
from tremorlake.functions.times import epoch_ms_to_timestamp, utc_date, window_bounds
from tremorlake.schema import CAPTURED_PROPERTIES
from tremorlake.sources import dataset
from tremorlake.sources.deliveries import feature_struct


def delivered_instants(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery's event time as epoch milliseconds and as a timestamp."""
    time_ms = col("properties.time")
    return dataset.feed_features(spark, folder).select(
        "delivery_id",
        time_ms.alias("time_ms"),
        epoch_ms_to_timestamp(time_ms).alias("event_time"),
    )


def delivered_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each delivery's longitude, latitude and depth, with null for missing values."""
    feature = feature_struct()
    columns = [
        coordinate_at(feature, index).alias(name)
        for index, name in enumerate(COORDINATES)
    ]
    return dataset.feed_features(spark, folder).select("delivery_id", *columns)


def delivered_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each delivery's captured properties, with null for missing values."""
    columns = [
        json_property(feature_struct(), k).alias(k) for k in CAPTURED_PROPERTIES.names
    ]
    return dataset.feed_features(spark, folder).select("delivery_id", *columns)


def event_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's UTC date, which is used for partitioning and aggregation."""
    events = dataset.raw_events(spark, folder)
    return events.select("id", "event_time", utc_date("event_time").alias("event_date"))


def event_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's magnitude bucket, or null if its magnitude is null."""
    events = dataset.raw_events(spark, folder)
    return events.select("id", "mag", mag_bucket(col("mag")).alias("mag_bucket"))


def rounded_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's depth before and after rounding to the model's precision."""
    rounded_depth = round_measure(col("depth_km"), 2).alias("rounded_km")
    return dataset.raw_events(spark, folder).select("id", "depth_km", rounded_depth)


def batch_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged batch's date range and its half-open timestamp bounds."""
    event_date = utc_date("event_time")
    start_inclusive, end_exclusive = window_bounds(col("start_date"), col("end_date"))
    return (
        dataset.read_staged_events(spark, folder)
        .groupBy("batch_id")
        .agg(F.min(event_date).alias("start_date"), F.max(event_date).alias("end_date"))
        .withColumns(
            {"first_instant": start_inclusive, "after_last_instant": end_exclusive}
        )
    )
