"""Fit the Gutenberg-Richter magnitude-frequency relation per one-degree grid cell."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, floor, when

from tremorlake.functions.geo import GRID_CELL, grid_cell, has_position
from tremorlake.functions.measures import PLAUSIBLE_MAGNITUDES

BINS_PER_MAGNITUDE = 10


def fit_magnitude_frequency(
    events: DataFrame, min_complete_events: int = 30
) -> DataFrame:
    """Estimate the magnitude of completeness and the b-value above it for each grid cell.

    The magnitude of completeness is the most populated bin (maximum curvature method). The b-value
    is Aki's maximum-likelihood estimate, with a half-bin correction for binning.
    """
    is_valid_earthquake = (col("type") == "earthquake") & col("mag").between(
        *PLAUSIBLE_MAGNITUDES
    )
    bin_counts = (
        events.filter(is_valid_earthquake & has_position())
        .groupBy(*grid_cell(), floor(col("mag") * BINS_PER_MAGNITUDE).alias("bin"))
        .count()
    )
    peak_bin = first("bin").over(
        Window.partitionBy(*GRID_CELL).orderBy(desc("count"), "bin")
    )
    bins_above_peak = col("bin") - col("peak")
    complete_count = when(bins_above_peak >= 0, col("count"))
    mean_above_peak = F.sum(complete_count * bins_above_peak) / F.sum(complete_count)
    return (
        bin_counts.withColumn("peak", peak_bin)
        .groupBy(*GRID_CELL)
        .agg(
            F.sum("count").alias("events"),
            (F.min("peak") / BINS_PER_MAGNITUDE).alias("completeness_mag"),
            F.sum(complete_count).alias("complete_events"),
            (BINS_PER_MAGNITUDE * math.log10(math.e) / (mean_above_peak + 0.5)).alias(
                "b_value"
            ),
        )
        .filter(col("complete_events") >= min_complete_events)
    )
