"""Reconcile the stored layers against a batch, the feed and each other."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    equal_null,
    isnull,
    lead,
    lit,
    when,
)

from tremorlake.analytics.daily_model import MODEL_KEY, build_model
from tremorlake.functions.times import utc_date
from tremorlake.operators.date_ranges import join_date_ranges
from tremorlake.operators.filters import in_coverage
from tremorlake.operators.upsert import (
    UPDATE,
    latest_versions,
    merge_action,
    stored_keys,
    version_struct,
)
from tremorlake.scope import DEFAULT_SCOPE, Scope
from tremorlake.scratch import save


def preview_merge(raw: DataFrame, batch: DataFrame) -> DataFrame:
    """Dry-run the upsert, returning the merge action and changed columns for each staged id."""
    candidates = latest_versions(batch, count("*").alias("staged_rows"))
    stored = stored_keys(raw, version_struct(batch.columns).alias("stored"))
    diff_exprs = [
        when(~col(name).eqNullSafe(col("stored")[name]), name)
        for name in batch.columns
        if name != "id"
    ]
    changed_columns = when(col("action") == UPDATE, concat_ws(",", *diff_exprs))
    return (
        candidates.join(stored, "id", "left")
        .withColumn("action", merge_action())
        .select(
            "id",
            "staged_rows",
            "action",
            "stored_date",
            utc_date("event_time").alias("staged_date"),
            changed_columns.alias("changed_columns"),
        )
    )


def find_stale_model_rows(model: DataFrame, raw: DataFrame) -> DataFrame:
    """Find the dates and buckets where ``model`` differs from a model rebuilt from ``raw``."""
    stored = model.select(
        *MODEL_KEY,
        col("event_count").alias("stored_count"),
        col("avg_depth_km").alias("stored_avg_km"),
    )
    expected = build_model(raw).toDF(*MODEL_KEY, "true_count", "true_avg_km")
    counts_match = equal_null("stored_count", "true_count")
    means_match = equal_null("stored_avg_km", "true_avg_km")
    return (
        stored.join(expected, MODEL_KEY, "full")
        .filter(~(counts_match & means_match))
        .fillna(0, ["stored_count", "true_count"])
        .select(
            *MODEL_KEY, "stored_count", "true_count", "stored_avg_km", "true_avg_km"
        )
    )


def reconcile(
    raw: DataFrame, feed_events: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare ``raw`` with the feed's latest versions and count ids per date and state.

    ``stuck`` rows differ from the feed but will never be replaced by an upsert. ``left_scope``
    counts events that a revision moved out of ``scope``; a scoped fetch misses that revision.
    """
    version = version_struct(feed_events.columns)
    is_covered = coalesce(in_coverage(scope), lit(False))
    stored = raw.select("id", version.alias("stored"), is_covered.alias("was_covered"))
    latest_feed = latest_versions(feed_events).select(
        "id", version.alias("served"), is_covered.alias("is_covered")
    )
    state = (
        when(isnull("stored"), "missing")
        .when(isnull("served"), "unseen")
        .when(col("stored") == col("served"), "equal")
        .when(col("served.updated") > col("stored.updated"), "outdated")
        .when(col("served.updated") < col("stored.updated"), "ahead")
        .otherwise("stuck")
    )
    event_date = utc_date(coalesce("stored.event_time", "served.event_time"))
    return (
        stored.join(latest_feed, "id", "full")
        .groupBy(event_date.alias("event_date"), state.alias("state"))
        .agg(
            count("*").alias("events"),
            count_if(col("was_covered") & ~col("is_covered")).alias("left_scope"),
        )
    )


def find_missing_dates(raw: DataFrame, feed_events: DataFrame) -> list[date]:
    """Return the dates to backfill: those with events in the feed but none in ``raw``."""
    feed_dates, raw_dates = (
        df.select(utc_date("event_time")).distinct() for df in (feed_events, raw)
    )
    # Safe to collect to the driver: there is only one row per date.
    return sorted(row[0] for row in feed_dates.subtract(raw_dates).collect())


def find_gaps(raw: DataFrame, feed_events: DataFrame) -> DataFrame:
    """Find date ranges with no stored events and count the distinct feed ids in each."""
    # An unpartitioned window is safe here: there is only one row per date.
    next_loaded_date = lead("event_date").over(Window.orderBy("event_date"))
    gaps = save(
        raw.select(utc_date("event_time").alias("event_date"))
        .distinct()
        .select(
            date_add("event_date", 1).alias("gap_start"),
            date_sub(next_loaded_date, 1).alias("gap_end"),
        )
        .filter(col("gap_start") <= col("gap_end"))
    ).frame
    feed_counts = (
        join_date_ranges(
            feed_events, utc_date("event_time"), gaps, "gap_start", "gap_end"
        )
        .groupBy("gap_start")
        .agg(count_distinct("id").alias("feed_events"))
    )
    return (
        gaps.withColumn("days", datediff("gap_end", "gap_start") + 1)
        .join(feed_counts, "gap_start", "left")
        .fillna(0, ["feed_events"])
    )
