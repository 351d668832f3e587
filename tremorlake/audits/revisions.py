"""Audits of the event versions that upserts overwrite, and their effect on the daily model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tremorlake.analytics.daily_model import build_model
from tremorlake.functions.measures import mag_bucket
from tremorlake.functions.text import or_unknown
from tremorlake.functions.times import utc_date
from tremorlake.operators.running import min_after, sum_before, with_running_aggregates
from tremorlake.operators.upsert import version_struct
from tremorlake.scratch import save
from tremorlake.sources.deliveries import flatten_deliveries


def _filter_versioned_deliveries(deliveries: DataFrame) -> DataFrame:
    """Flatten valid deliveries and keep those with a non-null ``updated`` timestamp."""
    network = or_unknown("properties.net").alias("net")
    flattened = flatten_deliveries(deliveries, "delivery_id", "received_at", network)
    return flattened.filter(isnotnull("updated"))


def build_version_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 event history from the first delivery of each version."""
    value_columns = ["event_time", "mag", "place", "status"]
    versions = save(
        _filter_versioned_deliveries(deliveries)
        .groupBy("id", col("updated").alias("valid_from"))
        .agg(
            F.min(struct("received_at", "delivery_id", *value_columns)).alias("first"),
            count_distinct("delivery_id").alias("deliveries"),
        )
        .select(
            "id",
            "valid_from",
            *[f"first.{name}" for name in value_columns],
            "deliveries",
        )
    )
    return with_running_aggregates(
        versions.frame,
        ["id"],
        ["valid_from"],
        rows=versions.rows,
        earlier=sum_before(lit(1)),
        valid_to=min_after(col("valid_from")),
    ).select(
        "id",
        (col("earlier") + 1).alias("version_number"),
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
        *value_columns,
        "deliveries",
    )


def build_models_as_of(deliveries: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Build a daily model snapshot for each of ``dates`` from the deliveries received before it.

    A single aggregation selects each id's latest version for all dates, so the log is shuffled
    once. Versions that tie on the columns below contribute identically to the model.
    """
    version = version_struct(["event_time", "mag", "depth_km"])
    received_on = col("received_on")
    as_of_structs = [
        struct(
            lit(day).alias("as_of"),
            F.max(when(received_on < day, version)).alias("version"),
        )
        for day in sorted(set(dates))
    ]
    latest_versions = (
        flatten_deliveries(deliveries, utc_date("received_at").alias("received_on"))
        .filter(received_on < max(dates))
        .groupBy("id")
        .agg(array(*as_of_structs).alias("known"))
        .select(inline("known"))
    )
    return build_model(latest_versions.select("as_of", "version.*"), "as_of")


def count_bucket_transitions(deliveries: DataFrame) -> DataFrame:
    """Count bucket transitions and date changes between each event's first and latest version."""
    version = struct(
        "updated", "delivery_id", "mag", utc_date("event_time").alias("event_date")
    )
    return (
        _filter_versioned_deliveries(deliveries)
        .groupBy("id")
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
        .groupBy(
            or_unknown(mag_bucket(col("first.mag"))).alias("first_bucket"),
            or_unknown(mag_bucket(col("last.mag"))).alias("last_bucket"),
        )
        .agg(
            count("*").alias("events"),
            count_if(col("first.event_date") != col("last.event_date")).alias(
                "moved_day"
            ),
            avg(F.abs(col("last.mag") - col("first.mag"))).alias("mean_abs_change"),
        )
    )


def publication_lags(deliveries: DataFrame) -> DataFrame:
    """Compute each network's cumulative distribution of days from event to version publication."""
    lag_days = datediff(utc_date("updated"), utc_date("event_time"))
    window = Window.partitionBy("net")
    share = F.sum("versions").over(window.orderBy("lag_days")) / F.sum("versions").over(
        window
    )
    return (
        _filter_versioned_deliveries(deliveries)
        .select("id", "net", "event_time", "updated")
        .distinct()
        .groupBy("net", lag_days.alias("lag_days"))
        .agg(count("*").alias("versions"))
        .withColumn("cumulative_share", share)
    )
