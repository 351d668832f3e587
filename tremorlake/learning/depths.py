"""Impute missing depths from nearby events of the same type (quarry blast or not).

The model is a lookup table of median depths at several grid resolutions. Each event is assigned
the median of the finest cell with enough training examples. Medians are robust to the long-tailed
depth distribution, and they minimise the absolute error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    percentile,
    rint,
    shiftleft,
    when,
)

from tremorlake.operators.skew import broadcast_if_small

# Cell sizes in degrees, finest first.
CELL_DEGREES = (0.25, 1.0, 4.0, 16.0)
MIN_EXAMPLES = 10

# Depths are rounded to this step to bound the number of distinct values in each cell's median.
DEPTH_STEP_KM = 0.25

# The depth that networks assign when they cannot resolve one. Used when there is no training data.
DEFAULT_DEPTH_KM = 10.0

_GLOBAL_CELL = -1
_BYTES_PER_CELL = 48


def _cell(level: int) -> Column:
    """Encode the grid cell, grid level and quarry blast flag as a single integer join key."""
    lat_index = floor(col("latitude") / CELL_DEGREES[level])
    lon_index = floor(col("longitude") / CELL_DEGREES[level])
    is_blast = col("type").eqNullSafe("quarry blast")
    return (
        shiftleft(lat_index, 32)
        + shiftleft(lon_index, 8)
        + 2 * level
        + is_blast.cast("int")
    )


def train_depth_model(events: DataFrame, path: str) -> None:
    """Train on events that have a position and a depth, and save the model to a new folder."""
    cell_keys = array(*map(_cell, range(len(CELL_DEGREES))), lit(_GLOBAL_CELL))
    depth_km = rint(col("depth_km") / DEPTH_STEP_KM) * DEPTH_STEP_KM
    (
        events.select(explode(cell_keys).alias("cell"), depth_km.alias("depth_km"))
        .groupBy("cell", "depth_km")
        .count()
        .groupBy("cell")
        .agg(
            F.sum("count").alias("examples"),
            percentile("depth_km", 0.5, col("count")).alias("median_km"),
        )
        .filter((col("examples") >= MIN_EXAMPLES) | (col("cell") == _GLOBAL_CELL))
        .write.parquet(path)
    )


@dataclass(frozen=True)
class DepthModel:
    """A trained depth model. ``overall_median`` is the fallback and the evaluation baseline."""

    medians: DataFrame
    overall_median: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DepthModel:
        """Load a model saved by ``train_depth_model``."""
        model_df = spark.read.parquet(path)
        global_median = F.max(when(col("cell") == _GLOBAL_CELL, col("median_km")))
        fallback = coalesce(global_median, lit(DEFAULT_DEPTH_KM))
        num_cells, overall_median = model_df.agg(count("*"), fallback).first()
        medians = model_df.select("cell", "median_km")
        return cls(
            broadcast_if_small(medians, num_cells * _BYTES_PER_CELL), overall_median
        )

    def predict(self, events: DataFrame) -> DataFrame:
        """Add ``predicted_depth_km`` to events that have a position."""
        joined, median_cols = events, []
        for level in range(len(CELL_DEGREES)):
            cell_col = f"_cell_{level}"
            median_col = f"_median_{level}"
            medians = self.medians.toDF(cell_col, median_col)
            joined = joined.join(medians, _cell(level) == col(cell_col), "left")
            median_cols.append(median_col)
        predicted = coalesce(*median_cols, lit(self.overall_median))
        return joined.select(*events.columns, predicted.alias("predicted_depth_km"))
