"""Build and query the daily aggregate model.

The model has at most three rows per date regardless of catalog size, so unpartitioned window
functions are safe to use on it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    unix_date,
)

from tremorlake.functions.measures import (
    MAG_BUCKETS,
    mag_bucket,
    percentage,
    round_measure,
    rounded_ratio,
)
from tremorlake.functions.times import utc_date
from tremorlake.operators.date_ranges import calendar
from tremorlake.operators.filters import has_magnitude

MODEL_KEY = ["event_date", "mag_bucket"]
WEEK_DAYS = 7


def build_model(events: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate event count and mean depth by ``group_cols``, UTC date and magnitude bucket.

    All events with a magnitude are included, regardless of type or location. Events with a null
    depth are counted but excluded from the mean.
    """
    if "event_date" not in events.columns:
        events = events.withColumn("event_date", utc_date("event_time"))
    return (
        events.filter(has_magnitude())
        .groupBy(*group_cols, "event_date", mag_bucket(col("mag")).alias("mag_bucket"))
        .agg(
            count("*").alias("event_count"),
            round_measure(avg("depth_km"), 2).alias("avg_depth_km"),
        )
    )


def sort_by_date(df: DataFrame) -> DataFrame:
    """Sort by event date in ascending order."""
    return df.orderBy("event_date")


def sort_by_events_desc(bucket_totals: DataFrame) -> DataFrame:
    """Sort by event count in descending order, breaking ties by bucket label."""
    return bucket_totals.orderBy(desc("events"), "mag_bucket")


def totals_by_date(model: DataFrame) -> DataFrame:
    """Return the total event count for each date that has events."""
    return model.groupBy("event_date").agg(F.sum("event_count").alias("events"))


def totals_by_bucket(model: DataFrame, *group_cols: str) -> DataFrame:
    """Count events and distinct event dates by ``group_cols`` and magnitude bucket."""
    return model.groupBy(*group_cols, "mag_bucket").agg(
        F.sum("event_count").alias("events"),
        count_distinct("event_date").alias("days_present"),
    )


def weighted_depth(model: DataFrame) -> DataFrame:
    """Return each date's event count and the count-weighted mean of its rounded bucket depths.

    A bucket with a null depth is excluded from the numerator but included in the denominator.
    """
    depth_hundredths = F.round(col("avg_depth_km") * 100).cast("decimal(18,0)")
    total_events = F.sum("event_count")
    mean_depth = rounded_ratio(
        F.sum(depth_hundredths * col("event_count")), total_events * 100, 2
    )
    return sort_by_date(
        model.groupBy("event_date").agg(
            total_events.alias("total_events"),
            mean_depth.alias("depth_weighted_avg_km"),
        )
    )


def bucket_shares(model: DataFrame) -> DataFrame:
    """Return each bucket's event count, number of active days and percentage of all events."""
    share = percentage(col("events"), F.sum("events").over(Window.partitionBy()))
    return sort_by_events_desc(
        totals_by_bucket(model).withColumn("pct_of_all_events", share)
    )


def rolling_events(model: DataFrame) -> DataFrame:
    """Return daily totals with a rolling sum over the last seven dates that have events.

    Dates without events have no row, so the window may span more than a week; see
    ``calendar_trend``.
    """
    rolling_window = Window.orderBy("event_date").rowsBetween(1 - WEEK_DAYS, 0)
    rolling_sum = F.sum("events").over(rolling_window)
    return sort_by_date(
        totals_by_date(model).withColumn("rolling_7d_events", rolling_sum)
    )


def trend_history_start(start: date) -> date:
    """Return the earliest date ``calendar_trend`` needs for its week-over-week comparison."""
    return start - timedelta(days=2 * WEEK_DAYS - 1)


def calendar_trend(model: DataFrame, start: date, end: date) -> DataFrame:
    """Compute the rolling seven-calendar-day event count and its week-over-week change.

    The result has a row for every bucket on every date from ``start`` to ``end``.
    """
    history_start = trend_history_start(start)
    date_spine = calendar(model.sparkSession, start, end).withColumns(
        {"mag_bucket": explode(lit(list(MAG_BUCKETS))), "event_count": lit(0)}
    )
    counts = model.filter(col("event_date").between(history_start, end)).select(
        *date_spine.columns
    )
    bucket_window = Window.partitionBy("mag_bucket").orderBy(unix_date("event_date"))
    sum_7d = F.sum("events").over(bucket_window.rangeBetween(1 - WEEK_DAYS, 0))
    sum_14d = F.sum("events").over(bucket_window.rangeBetween(1 - 2 * WEEK_DAYS, 0))
    return (
        counts.unionByName(date_spine)
        .groupBy(*MODEL_KEY)
        .agg(F.sum("event_count").alias("events"))
        .withColumns(
            {"rolling_7d_events": sum_7d, "week_change": sum_7d - (sum_14d - sum_7d)}
        )
        .filter(col("event_date") >= start)
    )
