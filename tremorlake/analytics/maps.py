"""Seismic activity aggregated on a latitude/longitude grid."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    floor,
    isnotnull,
    lit,
    unix_date,
    when,
)

from tremorlake.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    GRID_CELL,
    grid_cell,
    has_position,
    squared_chord,
    unit_vector,
)
from tremorlake.functions.measures import seismic_moment
from tremorlake.functions.times import utc_date
from tremorlake.operators.proximity import Grid, pair_up, within_km
from tremorlake.operators.running import sum_after, sum_before, with_running_aggregates
from tremorlake.scratch import save
from tremorlake.session import shuffle_width

# Relative error tolerances for the kernel density estimate.
_CUTOFF_TOLERANCE = 0.005
_PATCH_TOLERANCE = 0.04


def build_activity_map(events: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Compute event count, max magnitude, exact median depth and total seismic moment per cell.

    The median uses cumulative counts per depth, so a cell's values are never collected in memory.
    """
    depth_stats = save(
        events.filter(has_position())
        .groupBy(*grid_cell(cells_per_degree), "depth_km")
        .agg(
            count("*").alias("events"),
            count("depth_km").alias("known"),
            F.max("mag").alias("max_mag"),
            F.sum(seismic_moment(col("mag"))).alias("moment_nm"),
        )
    )
    ranked = with_running_aggregates(
        depth_stats.frame,
        GRID_CELL,
        ["depth_km"],
        rows=depth_stats.rows,
        shallower=sum_before(col("known")),
        deeper=sum_after(col("known")),
    )
    is_median_row = F.abs(col("shallower") - col("deeper")) <= col("known")
    return ranked.groupBy(*GRID_CELL).agg(
        F.sum("events").alias("events"),
        F.max("max_mag").alias("max_mag"),
        avg(when(is_median_row, col("depth_km"))).alias("median_depth_km"),
        F.sum("moment_nm").alias("moment_nm"),
    )


def detect_rate_anomalies(
    events: DataFrame,
    *,
    factor: int = 4,
    min_events: int = 5,
    lookback_days: int = 28,
    min_baseline_days: int = 7,
) -> DataFrame:
    """Find dates when a one-degree cell had at least ``factor`` times its baseline daily count.

    The baseline only includes dates with at least one event anywhere in the catalog, so an
    ingestion gap is not mistaken for low activity.
    """
    # Group events without coordinates under a null cell so their dates still count as loaded.
    cell_cols = [
        when(has_position(), c).alias(name) for c, name in zip(grid_cell(), GRID_CELL)
    ]
    grouped = events.groupBy(*cell_cols, utc_date("event_time").alias("event_date"))
    daily_counts = save(grouped.agg(count("*").alias("events"))).frame

    lookback_window = Window.orderBy(unix_date("event_date")).rangeBetween(
        -lookback_days, -1
    )
    loaded_dates = (
        daily_counts.select("event_date")
        .distinct()
        .withColumn("baseline_days", count("*").over(lookback_window).cast("int"))
    )
    baseline_events = F.sum("events").over(lookback_window.partitionBy(*GRID_CELL))
    return (
        daily_counts.filter(isnotnull("cell_lat"))
        .withColumn("baseline_events", coalesce(baseline_events, lit(0)))
        # Safe to broadcast: there is only one row per date.
        .join(broadcast(loaded_dates), "event_date")
        .filter(
            (col("events") >= min_events) & (col("baseline_days") >= min_baseline_days)
        )
        .filter(col("events") * col("baseline_days") >= factor * col("baseline_events"))
        .select(*GRID_CELL, "event_date", "events", "baseline_days", "baseline_events")
    )


def estimate_kernel_density(
    events: DataFrame, cells_per_degree: int = 10, bandwidth_km: float = 20.0
) -> DataFrame:
    """Estimate the Gaussian kernel density at the centre of each non-empty cell, to within 5%.

    Events are binned into small patches, each represented by its centroid, and each cell sums the
    patches within a cutoff distance. The cost is therefore bounded by map area, not event count.
    Patch size and cutoff are derived from the error tolerances and hold for any event distribution.
    """
    located_events = events.filter(has_position())
    cell_diagonal_km = math.radians(math.sqrt(2) / cells_per_degree) * EARTH_RADIUS_KM
    cutoff_km = _cutoff_km(located_events.count(), bandwidth_km, cell_diagonal_km)
    patch_diagonal_km = _patch_diagonal_km(bandwidth_km, cutoff_km)
    subdivisions = math.ceil(cell_diagonal_km / patch_diagonal_km)

    patches_per_degree = cells_per_degree * subdivisions
    patch_cols = [
        floor(col(name) * patches_per_degree) for name in ("latitude", "longitude")
    ]
    patches = save(
        located_events.withColumns(unit_vector())
        .groupBy(*grid_cell(cells_per_degree), *patch_cols)
        .agg(
            count("*").alias("events"),
            *[avg(name).alias(name) for name in ("latitude", "longitude", *AXES)],
        )
        .select(*GRID_CELL, "events", "latitude", "longitude", *AXES)
    ).frame
    cell_centres = (
        patches.groupBy(*GRID_CELL)
        .agg(F.sum("events").alias("events"))
        .withColumn("latitude", (col("cell_lat") + 0.5) / cells_per_degree)
        .withColumn("longitude", (col("cell_lon") + 0.5) / cells_per_degree)
        .withColumns(unit_vector())
    )

    grid = Grid(cell_km=cutoff_km / 2)
    radius_km = cutoff_km + patch_diagonal_km
    # This join has a high fan-out, so set the partition count instead of relying on input size.
    num_partitions = shuffle_width(events.sparkSession)
    probe_side = grid.reached(cell_centres, radius_km).repartition(
        num_partitions, *grid.keys
    )
    build_side = (
        grid.home(patches).repartition(num_partitions, *grid.keys).hint("shuffle_hash")
    )
    pairs = pair_up(probe_side, build_side, grid.keys).filter(within_km(radius_km))
    exponent = squared_chord("origin", "other") * (
        -((EARTH_RADIUS_KM / bandwidth_km) ** 2) / 2
    )
    return pairs.groupBy("origin.cell_lat", "origin.cell_lon", "origin.events").agg(
        F.sum(col("other.events") * exp(exponent)).alias("density")
    )


def _cutoff_km(event_count: int, bandwidth_km: float, cell_diagonal_km: float) -> float:
    """Return the distance beyond which total kernel weight is negligible vs. one in-cell event."""
    ratio = max(event_count, 1) / _CUTOFF_TOLERANCE
    return math.sqrt(
        2 * bandwidth_km**2 * math.log(ratio) + (cell_diagonal_km / 2) ** 2
    )


def _patch_diagonal_km(bandwidth_km: float, cutoff_km: float) -> float:
    """Return the largest patch diagonal that keeps the centroid approximation within tolerance.

    Over a patch of diagonal w, the kernel's exponent varies by up to s = w * cutoff / bandwidth^2.
    By Hoeffding's lemma, the approximate sum is then off by a factor of at most exp(s^2 / 8).
    """
    return math.sqrt(8 * math.log1p(_PATCH_TOLERANCE)) * bandwidth_km**2 / cutoff_km
