"""Scope predicates for flattened events. Bounds are inclusive, and nulls never match.

They compare untransformed columns with the bounds to allow Parquet predicate pushdown.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tremorlake.functions.times import utc_date, window_bounds
from tremorlake.operators.date_ranges import join_date_ranges
from tremorlake.scope import Scope

Bound = Column | float


def in_time_window(start: date, end: date) -> Column:
    """Match events whose UTC date is between ``start`` and ``end``, inclusive."""
    start_inclusive, end_exclusive = window_bounds(start, end)
    return (col("event_time") >= start_inclusive) & (col("event_time") < end_exclusive)


def has_magnitude() -> Column:
    """Match events with a magnitude. Others stay in the raw table but are excluded from the model."""
    return col("mag").isNotNull()


def meets_min_magnitude(min_magnitude: Bound) -> Column:
    """Match events at or above ``min_magnitude``."""
    return col("mag") >= min_magnitude


def in_bounding_box(south: Bound, north: Bound, west: Bound, east: Bound) -> Column:
    """Match events inside or on the edge of a bounding box given in degrees."""
    return col("latitude").between(south, north) & col("longitude").between(west, east)


def in_coverage(scope: Scope) -> Column:
    """Match events by the scope's minimum magnitude and bounding box, regardless of date."""
    return meets_min_magnitude(scope.min_magnitude) & in_bounding_box(*scope.box)


def in_scope(scope: Scope) -> Column:
    """Match events by the scope's date window, minimum magnitude and bounding box."""
    return in_time_window(*scope.window) & in_coverage(scope)


def match_scopes(events: DataFrame, scopes: DataFrame) -> DataFrame:
    """Join each event to every valid scope it matches, keeping the columns of both.

    ``scopes`` comes from ``resolve_requests``. ``events`` is read once, and may be a stream.
    """
    bbox_cols = ("min_latitude", "max_latitude", "min_longitude", "max_longitude")
    joined = join_date_ranges(
        events,
        utc_date("event_time"),
        scopes.filter("is_valid"),
        "start_date",
        "end_date",
    )
    return joined.filter(
        meets_min_magnitude(col("min_magnitude"))
        & in_bounding_box(*map(col, bbox_cols))
    )
