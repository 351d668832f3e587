"""Summaries of the catalog by month, scope, region and place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping_id,
    isnotnull,
    lit,
    row_number,
    try_divide,
    unix_millis,
    when,
)

from tremorlake.analytics.daily_model import build_model, totals_by_bucket
from tremorlake.functions.measures import mag_bucket, percentage
from tremorlake.functions.text import or_all, or_unknown, region_of
from tremorlake.functions.times import DAY_MS, month_label, utc_date
from tremorlake.operators.filters import has_magnitude, match_scopes
from tremorlake.operators.running import max_before, sum_before, with_running_aggregates
from tremorlake.scope import resolve_requests


def rollup_with_labels(
    df: DataFrame, dimensions: list[str], **measures: Column
) -> DataFrame:
    """Roll up ``df``, labelling rolled-up dimensions ``all``; ``level`` counts the grouped ones."""
    level = len(dimensions) - bit_count(grouping_id())
    totals = df.rollup(*dimensions).agg(
        level.alias("level"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return totals.select(
        "level", *[or_all(name).alias(name) for name in dimensions], *measures
    )


def summarize_months(events: DataFrame) -> DataFrame:
    """Aggregate events by month, type and magnitude bucket, with subtotals and a grand total.

    A rollup duplicates its input once per level, so events are pre-aggregated by day.
    """
    daily_stats = events.groupBy(
        utc_date("event_time").alias("event_date"),
        or_unknown("type").alias("type"),
        or_unknown(mag_bucket(col("mag"))).alias("mag_bucket"),
    ).agg(
        count("*").alias("events"),
        F.max("mag").alias("max_mag"),
        F.sum("depth_km").alias("depth_sum"),
        count("depth_km").alias("depths"),
    )
    return rollup_with_labels(
        daily_stats.withColumn("month", month_label("event_date")),
        ["month", "type", "mag_bucket"],
        events=F.sum("events"),
        active_days=count_distinct("event_date"),
        max_mag=F.max("max_mag"),
        mean_depth_km=try_divide(F.sum("depth_sum"), F.sum("depths")),
    )


def bucket_shares_by_scope(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the magnitude bucket distribution per valid run request in one pass over events."""
    model = build_model(match_scopes(events, resolve_requests(requests)), "run_id")
    share = percentage(
        col("events"), F.sum("events").over(Window.partitionBy("run_id"))
    )
    return totals_by_bucket(model, "run_id").withColumn("pct_of_scope", share)


def strongest_by_region(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` events by magnitude per region, breaking ties by earliest event time.

    Spark also applies the rank limit before the shuffle, so even a skewed region shuffles few rows.
    """
    rank_window = Window.partitionBy("region").orderBy(desc("mag"), "event_time", "id")
    return (
        events.filter(has_magnitude())
        .withColumn("region", region_of("place"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .select("region", "rank", "id", "event_time", "mag", "place")
    )


def build_place_timeline(events: DataFrame) -> DataFrame:
    """Compute each event's sequence number, gap, 24-hour count and record-magnitude flag by place.

    A sliding 24-hour window frame would be quadratic in a place's event count. Instead, each event
    emits marker rows at the start and end of its trailing 24 hours, and its count is the
    difference between the running counts at those markers.
    """
    start_marker, event_marker, end_marker = range(3)
    df = events.filter(isnotnull("place")).select("id", "place", "mag", "event_time")
    markers = df.withColumn(
        "mark", explode(lit([start_marker, event_marker, end_marker]))
    )
    is_event = col("mark") == event_marker
    at_ms = unix_millis("event_time") - when(
        col("mark") == start_marker, DAY_MS
    ).otherwise(0)
    running_stats = with_running_aggregates(
        markers.withColumn("at_ms", at_ms).drop("event_time"),
        ["place"],
        ["at_ms", "mark", "id"],
        rows=3 * events.count(),
        earlier=sum_before(is_event.cast("int")),
        previous_ms=max_before(when(is_event, col("at_ms"))),
        record_mag=max_before(when(is_event, col("mag"))),
    )
    is_record = coalesce(col("mag") > col("record_mag"), has_magnitude())
    return running_stats.groupBy("id", "place").agg(
        F.max(when(is_event, col("earlier") + 1)).alias("sequence_number"),
        F.max(when(is_event, col("at_ms") - col("previous_ms"))).alias("gap_ms"),
        (F.max("earlier") - F.min("earlier")).alias("events_24h"),
        F.max(is_event & is_record).alias("is_record"),
    )
