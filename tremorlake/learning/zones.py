"""Cluster event locations into compact geographic zones, replacing hand-drawn bounding boxes.

Uses k-means on unit vectors. The catalog is scanned once and pre-aggregated to weighted centroids
of cells much smaller than a zone, so the cost per iteration is independent of the event count.
MLlib's k-means is unsuitable for these cells: its initialisation ignores weights, so it wastes
centres on outliers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    expr,
    floor,
    get,
    lit,
)

from tremorlake.errors import ConvergenceError
from tremorlake.functions.geo import (
    AXES,
    GRID_CELL,
    grid_cell,
    has_position,
    unit_vector,
)
from tremorlake.scratch import save
from tremorlake.session import create_small_dataframe

CENTER_COLUMNS = [f"center_{axis}" for axis in AXES]
CELLS_PER_DEGREE = 4

# Initial centres are sampled from two-degree blocks, of which there are fewer than 17,000 globally.
_CELLS_PER_BLOCK = 2 * CELLS_PER_DEGREE
_CANDIDATES_PER_CENTER = 32

# Training converges when no centre moves further than this on the unit sphere (about 30 km).
_CONVERGENCE_TOLERANCE = 0.005
MAX_PASSES = 300

_CENTER_SCHEMA = "zone int, center_x double, center_y double, center_z double"


def train_zone_model(
    events: DataFrame, path: str, zones: int = 32, seed: int = 42
) -> None:
    """Fit at most ``zones`` cluster centres, and save them to a new folder.

    Raises ``ConvergenceError`` if the centres have not converged after ``MAX_PASSES`` iterations.
    """
    points = _to_unit_vectors(events).withColumn("events", lit(1))
    cells = save(_centroids(points, *grid_cell(CELLS_PER_DEGREE))).frame
    blocks = _centroids(
        cells, *[floor(col(name) / _CELLS_PER_BLOCK) for name in GRID_CELL]
    )
    centers = _init_centers(_as_array(blocks), zones, np.random.default_rng(seed))
    for _ in range(MAX_PASSES):
        previous = centers
        centers = _as_array(_centroids(_with_zone(cells, centers), "zone"))[:, :3]
        if centers.shape == previous.shape and np.allclose(
            centers, previous, 0, _CONVERGENCE_TOLERANCE
        ):
            break
    else:
        raise ConvergenceError(f"the zones still move after {MAX_PASSES} passes")
    rows = [(zone, *center) for zone, center in enumerate(centers.tolist())]
    create_small_dataframe(events.sparkSession, rows, _CENTER_SCHEMA).coalesce(
        1
    ).write.parquet(path)


def assign_zones(events: DataFrame, path: str) -> DataFrame:
    """Assign each event that has a position to the nearest saved centre, without a shuffle."""
    center_rows = sorted(
        events.sparkSession.read.schema(_CENTER_SCHEMA).parquet(path).collect()
    )
    centers = np.reshape(center_rows, (-1, 4))[:, 1:]
    coordinates = [
        get(lit(values).cast("array<double>"), "zone").alias(name)
        for name, values in zip(CENTER_COLUMNS, centers.T.tolist())
    ]
    return _with_zone(_to_unit_vectors(events), centers).select(
        "id", "zone", *coordinates
    )


def _to_unit_vectors(events: DataFrame) -> DataFrame:
    return events.filter(has_position()).withColumns(unit_vector())


def _centroids(points: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute each group's mean position, weighted by ``events``, and its total weight."""
    means = [
        (F.sum(col(axis) * col("events")) / F.sum("events")).alias(axis)
        for axis in AXES
    ]
    return points.groupBy(*keys).agg(*means, F.sum("events").alias("events"))


def _as_array(centroids: DataFrame) -> np.ndarray:
    """Collect a bounded number of centroids as (x, y, z, weight) rows, sorted by key."""
    return np.reshape([row[-4:] for row in sorted(centroids.collect())], (-1, 4))


def _init_centers(
    blocks: np.ndarray, zones: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialise the centres with greedy k-means++.

    Each round samples candidate blocks by weighted squared distance and keeps the lowest-cost one.
    """
    positions, weights = blocks[:, :3], blocks[:, 3]
    costs, center_indices = 4 * weights, []
    while len(center_indices) < zones and costs.any():
        candidates = rng.choice(
            len(blocks), _CANDIDATES_PER_CENTER, p=costs / costs.sum()
        )
        squared_distances = ((positions - positions[candidates, None]) ** 2).sum(axis=2)
        candidate_costs = np.minimum(costs, weights * squared_distances)
        best = candidate_costs.sum(axis=1).argmin()
        costs = candidate_costs[best]
        center_indices.append(candidates[best])
    return positions[center_indices]


def _with_zone(points: DataFrame, centers: np.ndarray) -> DataFrame:
    """Add ``zone``, the index of the centre c nearest to point p, by maximising p.c - c.c / 2."""
    scores_sql = ", ".join(
        f"x * {x!r}D + y * {y!r}D + z * {z!r}D - {(x * x + y * y + z * z) / 2!r}D"
        for x, y, z in centers.tolist()
    )
    nearest = array_position("scores", array_max("scores")) - 1
    return (
        # Non-nullable columns need no null checks, keeping generated code small enough to compile.
        points.withColumns({axis: coalesce(axis, lit(0.0)) for axis in AXES})
        .withColumn("scores", expr(f"array({scores_sql})").cast("array<double>"))
        .withColumn("zone", nearest.cast("int"))
    )
