"""Forecast the event count of each one-degree cell, one day ahead.

The forecast is a weighted sum of three rates, fitted by Poisson regression: the cell's background
rate, yesterday's count and the mean of the six days before that. Counts on burst days are capped
in the background rate, because a finished sequence is a poor predictor of the following months.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lag,
    least,
    lit,
    log,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from tremorlake.functions.geo import GRID_CELL, grid_cell, has_position
from tremorlake.functions.times import utc_date
from tremorlake.operators.filters import in_time_window
from tremorlake.scratch import save

RATE_FEATURES = ("background", "yesterday", "past_week")

# A minimum weight on the background rate keeps every forecast positive.
_MIN_WEIGHTS = (0.1, 0.0, 0.0)
_BACKGROUND_ONLY_WEIGHTS = (1.0, 0.0, 0.0)
_BURST_SIGMAS = 3


def forecast_rates(
    events: DataFrame, start: date, train_end: date, end: date
) -> DataFrame:
    """Train on ``start`` through ``train_end``, then forecast each later day through ``end``.

    Returns one row per forecast day for each cell that was active during training, with the actual
    ``events``, the ``expected_events``, and the cell's uncapped daily training mean as
    ``baseline``. Each forecast uses only data from earlier days.
    """
    is_train = col("event_date") <= train_end
    is_example = is_train & (col("background") > 0)
    features = _with_rates(_daily_counts(events, start, train_end, end), is_train)
    panel = save(features, examples=count_if(is_example))
    weights = (
        _fit_weights(panel.frame.filter(is_example))
        if panel.metrics["examples"]
        else _BACKGROUND_ONLY_WEIGHTS
    )
    expected = sum(col(rate) * weight for rate, weight in zip(RATE_FEATURES, weights))
    return panel.frame.filter(~is_train).select(
        *GRID_CELL,
        "event_date",
        "events",
        expected.alias("expected_events"),
        "baseline",
    )


def poisson_loss(forecast_col: str) -> Column:
    """Aggregate the Poisson negative log-likelihood of ``events``, up to a constant."""
    return F.sum(col(forecast_col) - col("events") * log(forecast_col))


def _daily_counts(
    events: DataFrame, start: date, train_end: date, end: date
) -> DataFrame:
    """Return zero-filled daily event counts for each cell that was active during training."""
    counts = (
        events.filter(has_position() & in_time_window(start, end))
        .groupBy(*grid_cell(), utc_date("event_time").alias("event_date"))
        .count()
    )
    counts_by_date = map_from_entries(collect_list(struct("event_date", "count")))
    return (
        counts.groupBy(*GRID_CELL)
        .agg(counts_by_date.alias("by_date"), F.min("event_date").alias("first_active"))
        .filter(col("first_active") <= train_end)
        .withColumn("event_date", explode(sequence(lit(start), lit(end))))
        .withColumn("events", coalesce(col("by_date")[col("event_date")], lit(0)))
        .select(*GRID_CELL, "event_date", "events")
    )


def _with_rates(daily_counts: DataFrame, is_train: Column) -> DataFrame:
    cell_window = Window.partitionBy(*GRID_CELL)
    date_window = cell_window.orderBy("event_date")
    trimmed = col("trimmed")
    baseline = col("baseline")
    # Use a leave-one-out mean on training days to avoid target leakage.
    other_days_sum = F.sum(when(is_train, trimmed)).over(cell_window) - trimmed
    background = when(
        is_train, try_divide(other_days_sum, count_if(is_train).over(cell_window) - 1)
    ).otherwise(
        avg(trimmed).over(date_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    burst_threshold = ceil(baseline + _BURST_SIGMAS * sqrt(baseline) + 1)
    return (
        daily_counts.withColumn(
            "baseline", avg(when(is_train, col("events"))).over(cell_window)
        )
        .withColumn("trimmed", least("events", burst_threshold))
        .withColumn("background", background)
        .withColumn("yesterday", lag("events").over(date_window))
        .withColumn("past_week", avg("events").over(date_window.rowsBetween(-7, -2)))
        .fillna(0, list(RATE_FEATURES))
    )


def _fit_weights(examples: DataFrame) -> list[float]:
    regression = GeneralizedLinearRegression(
        family="poisson",
        link="identity",
        fitIntercept=False,
        labelCol="events",
        regParam=1e-6,
        tol=1e-3,
    )
    model = regression.fit(
        examples.withColumn("features", array_to_vector(array(*RATE_FEATURES)))
    )
    return [
        max(float(weight), minimum)
        for weight, minimum in zip(model.coefficients, _MIN_WEIGHTS)
    ]
