"""Entry points for running the analytics queries on a dataset folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tremorlake.analytics import daily_model, maps, sampling, sketches, summaries
from tremorlake.operators.filters import in_time_window, meets_min_magnitude
from tremorlake.plans.workspace import create_model_table
from tremorlake.scope import DEFAULT_SCOPE
from tremorlake.scratch import create_scratch_folder, materialize_to
from tremorlake.sources import dataset

DateRange = tuple[date, date]
MAY_2018 = DEFAULT_SCOPE.window


def _build_window_model(
    spark: SparkSession, folder: str, window: DateRange
) -> DataFrame:
    """Build the daily model for a date range, since a dataset folder does not store one."""
    return daily_model.build_model(
        dataset.raw_events(spark, folder).filter(in_time_window(*window))
    )


def daily_mag_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full catalog's daily model, partitioned by date, and read it back."""
    return create_model_table(dataset.raw_events(spark, folder)).read()


def daily_weighted_depth(
    spark: SparkSession, folder: str, window: DateRange = MAY_2018
) -> DataFrame:
    """Return daily event totals and the count-weighted mean depth."""
    return daily_model.weighted_depth(_build_window_model(spark, folder, window))


def bucket_mix(
    spark: SparkSession, folder: str, window: DateRange = MAY_2018
) -> DataFrame:
    """Return the event count, active days and share of all events per magnitude bucket."""
    return daily_model.bucket_shares(_build_window_model(spark, folder, window))


def rolling_7d_events(
    spark: SparkSession, folder: str, window: DateRange = MAY_2018
) -> DataFrame:
    """Return daily event totals with a rolling sum over the last seven dates that have events."""
    return daily_model.rolling_events(_build_window_model(spark, folder, window))


def daily_totals(
    spark: SparkSession, folder: str, window: DateRange = MAY_2018
) -> DataFrame:
    """Count events per date."""
    return daily_model.totals_by_date(_build_window_model(spark, folder, window))


def bucket_totals(
    spark: SparkSession, folder: str, window: DateRange = MAY_2018
) -> DataFrame:
    """Count events and active days per magnitude bucket."""
    return daily_model.totals_by_bucket(_build_window_model(spark, folder, window))


def catalog_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per date across the full catalog, sorted by date ascending."""
    model = daily_model.build_model(dataset.raw_events(spark, folder))
    return daily_model.sort_by_date(daily_model.totals_by_date(model))


def catalog_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per magnitude bucket across the full catalog, sorted by count descending."""
    model = daily_model.build_model(dataset.raw_events(spark, folder))
    return daily_model.sort_by_events_desc(daily_model.totals_by_bucket(model))


def calendar_rolling_counts(
    spark: SparkSession, folder: str, window: DateRange = MAY_2018
) -> DataFrame:
    """Return gap-filled daily counts per bucket, rolling 7-day sums and week-over-week change."""
    start, end = window
    model = _build_window_model(
        spark, folder, (daily_model.trend_history_start(start), end)
    )
    return daily_model.calendar_trend(model, start, end)


def multi_scope_bucket_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the magnitude bucket distribution for each valid run request."""
    requests = dataset.run_scopes(spark, folder)
    return summaries.bucket_shares_by_scope(dataset.raw_events(spark, folder), requests)


def monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the catalog by month, type and magnitude bucket, with subtotals."""
    return summaries.summarize_months(dataset.raw_events(spark, folder))


def strongest_events_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten events by magnitude for each region."""
    return summaries.strongest_by_region(dataset.raw_events(spark, folder))


def place_event_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event with running statistics over the event history of its place."""
    return summaries.build_place_timeline(dataset.raw_events(spark, folder))


def grid_activity_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return event count, max magnitude, median depth and seismic moment on a 0.1-degree grid."""
    return maps.build_activity_map(dataset.raw_events(spark, folder))


def daily_rate_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find dates when a grid cell had at least four times its baseline daily event count."""
    return maps.detect_rate_anomalies(dataset.raw_events(spark, folder))


def smoothed_density_map(
    spark: SparkSession, folder: str, min_magnitude: float = 3.0
) -> DataFrame:
    """Return a kernel density estimate of events on a 0.1-degree grid."""
    events = dataset.raw_events(spark, folder)
    return maps.estimate_kernel_density(
        events.filter(meets_min_magnitude(min_magnitude))
    )


def approx_distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct delivered ids per month and network from materialized daily sketches."""
    daily_sketches = sketches.build_daily_id_sketches(
        dataset.feed_features(spark, folder)
    )
    stored = materialize_to(
        daily_sketches, f"{create_scratch_folder(spark, 'sketches')}/daily_ids"
    )
    return sketches.estimate_distinct_events(stored.frame)


def approx_depth_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate depth percentiles per month and magnitude bucket."""
    return sketches.estimate_depth_quantiles(dataset.raw_events(spark, folder))


def frequent_places(spark: SparkSession, folder: str) -> DataFrame:
    """Find places that account for at least 0.5% of events with a non-null place."""
    return sketches.find_frequent_places(dataset.raw_events(spark, folder))


def stratified_review_sample(
    spark: SparkSession, folder: str, seed: int = 42
) -> DataFrame:
    """Return a reproducible, weighted sample of unreviewed events per network and bucket."""
    return sampling.sample_for_review(dataset.raw_events(spark, folder), seed=seed)
