"""A space-time event triggering model (ETAS), fitted by expectation-maximisation (EM).

The rate at a location is its cell's constant background rate plus a contribution from every earlier
event, with no magnitude, time or distance cutoff. As in Marsan and Lengliné (2008), the kernel
is piecewise constant, here in the trigger's magnitude class, the delay and the distance. This
avoids a pairwise self-join: each event's history reduces to a few differences of cumulative sums,
computed on equal-area grids from a few kilometres up to the whole globe. Each EM iteration is a
single scan.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    floor,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tremorlake.errors import ConvergenceError
from tremorlake.functions.geo import EARTH_RADIUS_KM
from tremorlake.functions.measures import (
    MIDDLE_BUCKET_FROM,
    PLAUSIBLE_MAGNITUDES,
    TOP_BUCKET_FROM,
)
from tremorlake.functions.times import DAY_MS, MINUTE_MS
from tremorlake.learning.history import HistoryBins, aggregate_history
from tremorlake.operators.proximity import Grid, locate
from tremorlake.operators.skew import join_skewed
from tremorlake.scratch import MaterializedResult, save
from tremorlake.session import register_pickle_by_value

log = logging.getLogger(__name__)

# Width of a background cell. Rates are in events per day per background cell.
CELL_KM = 20.0

# Lower bounds of the delay bins. The last bin extends to the end of the catalog.
DELAYS_MS = (
    1,
    MINUTE_MS,
    15 * MINUTE_MS,
    150 * MINUTE_MS,
    DAY_MS,
    10 * DAY_MS,
    100 * DAY_MS,
)

# For each radius, a fraction of a trigger's offspring is distributed uniformly over the cells in
# range (about four, each twice as wide as the radius). The remainder is distributed globally.
RADII_KM = (3.0, 25.0, 100.0, 500.0)

# Lower bounds of the magnitude classes above class 0, which holds small and missing magnitudes.
CLASS_LOWER_BOUNDS = (3.0, MIDDLE_BUCKET_FROM, TOP_BUCKET_FROM)

_AREAS_KM2 = (
    *[(4 * radius) ** 2 for radius in RADII_KM],
    4 * math.pi * EARTH_RADIUS_KM**2,
)
_HISTORY_BINS = HistoryBins(RADII_KM, DELAYS_MS, len(CLASS_LOWER_BOUNDS) + 1)
_SHAPE = _HISTORY_BINS.shape
_BYTES_PER_CELL = 48

# Each iteration sums one term per history bin, indexed from 0, plus these two special terms.
_BACKGROUND, _LOG_RATES = -2, -1


@dataclass(frozen=True)
class TriggerFunction:
    """The triggering kernel: offspring per unit of potency, distributed by delay and radius."""

    productivity: np.ndarray
    delay_shares: np.ndarray
    reach_shares: np.ndarray
    delay_edges_days: np.ndarray

    def rates(self) -> np.ndarray:
        """Return each bin's rate per unit of potency, in events per cell per day."""
        per_day = self.delay_shares / np.diff(self.delay_edges_days)
        per_cell = self.reach_shares * CELL_KM**2 / _AREAS_KM2
        return np.einsum("r,d,m->rdm", per_cell, per_day, self.productivity)

    def refitted(self, offspring: np.ndarray, exposure: np.ndarray) -> TriggerFunction:
        """Run the M-step: return a kernel refitted to the expected ``offspring`` in each bin."""
        productivity = _safe_divide(
            offspring.sum(axis=(0, 1)), exposure @ self.delay_shares
        )
        delay_weights = _safe_divide(
            offspring.sum(axis=(0, 2)), productivity @ exposure
        )
        return replace(
            self,
            productivity=productivity * delay_weights.sum(),
            delay_shares=_safe_divide(delay_weights, delay_weights.sum()),
            reach_shares=_safe_divide(offspring.sum(axis=(1, 2)), offspring.sum()),
        )


@dataclass(frozen=True)
class TriggeringFit:
    """The fitted kernel, the log-likelihood before each iteration, and the scored events."""

    trigger: TriggerFunction
    log_likelihoods: list[float]
    events: DataFrame


def fit_triggering(
    events: DataFrame, tolerance: float = 1e-3, max_passes: int = 500
) -> TriggeringFit:
    """Run EM until the log-likelihood per event improves by less than ``tolerance``.

    Every event with a position is scored with its cell's ``background_rate`` and ``triggered_rate``
    at the event time, in events per day, and its ``background_probability``. Raises
    ``ConvergenceError`` if the fit has not converged after ``max_passes`` iterations.
    """
    points = save(_with_potency(events))
    num_events = points.rows
    observed_days, delay_edges, exposure = _compute_exposure(points.frame)
    history = aggregate_history(_HISTORY_BINS, points)

    # Initialise with half of all events as background and the rest split evenly across the bins.
    num_radii, num_delays, num_classes = _SHAPE
    delay_weights = _safe_divide(
        np.full(num_delays, num_events / 2 / num_delays), exposure.sum(axis=0)
    )
    shares = _safe_divide(delay_weights, delay_weights.sum()), np.full(
        num_radii, 1 / num_radii
    )
    trigger = TriggerFunction(
        np.full(num_classes, delay_weights.sum()), *shares, delay_edges
    )
    cells = save(history.frame.groupBy("cell").agg((count("*") / 2).alias("value")))
    background_count = num_events / 2

    register_pickle_by_value()
    log_likelihoods: list[float] = []
    while (
        num_events
        and not (np.diff(log_likelihoods[-2:]) < tolerance * num_events).any()
    ):
        if len(log_likelihoods) == max_passes:
            raise ConvergenceError(
                f"the triggering model still improves after {max_passes} passes"
            )
        cells = _expectation_step(
            _with_background(history, cells, observed_days), trigger
        )
        log_rate_sum, *bin_sums = [value for _, value in sorted(cells.metrics["sums"])]
        triggered_count = trigger.productivity @ exposure @ trigger.delay_shares
        log_likelihoods.append(float(log_rate_sum - background_count - triggered_count))
        background_count = cells.metrics["background"]
        trigger = trigger.refitted(
            trigger.rates() * np.reshape(bin_sums, _SHAPE), exposure
        )
    log.info(
        "%.0f of %d events are background; %s", background_count, num_events, trigger
    )
    scored = _score_events(_with_background(history, cells, observed_days), trigger)
    return TriggeringFit(trigger, log_likelihoods, scored)


def _with_background(
    history: MaterializedResult, cells: MaterializedResult, observed_days: int
) -> DataFrame:
    rates = cells.frame.select(
        "cell", (col("value") / observed_days).alias("background_rate")
    )
    size_bytes = cells.rows * _BYTES_PER_CELL
    return join_skewed(
        history.frame, rates, ["cell"], rows=history.rows, other_bytes=size_bytes
    )


def _expectation_step(
    history: DataFrame, trigger: TriggerFunction
) -> MaterializedResult:
    """Run the E-step: attribute each event proportionally to the background and its history bins.

    Returns each cell's expected background count as ``value``, and the other sums as metrics.
    """
    bin_rates = trigger.rates().ravel()

    def compute_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            potency = _HISTORY_BINS.unpack(batch["past"])
            background_rate = batch["background_rate"].to_numpy()
            total_rate = background_rate + potency @ bin_rates
            sums = np.concatenate(
                [[np.log(total_rate).sum()], 1 / total_rate @ potency]
            )
            for cell, term, value in (
                (
                    batch["cell"],
                    np.full(len(total_rate), _BACKGROUND),
                    background_rate / total_rate,
                ),
                (
                    pa.nulls(len(sums), pa.int64()),
                    np.arange(_LOG_RATES, len(bin_rates)),
                    sums,
                ),
            ):
                yield pa.record_batch({"cell": cell, "term": term, "value": value})

    terms = history.drop("id").mapInArrow(
        compute_terms, "cell long, term long, value double"
    )
    is_background = col("term") == _BACKGROUND
    return save(
        terms.groupBy("cell", "term").agg(F.sum("value").alias("value")),
        background=F.sum(when(is_background, col("value"))),
        sums=collect_list(when(~is_background, struct("term", "value"))),
    )


def _score_events(history: DataFrame, trigger: TriggerFunction) -> DataFrame:
    bin_rates = trigger.rates().ravel()

    def compute_triggered_rate(packed_history: pa.Array) -> pa.Array:
        return pa.array(_HISTORY_BINS.unpack(packed_history) @ bin_rates)

    with_rates = history.withColumn(
        "triggered_rate", arrow_udf(compute_triggered_rate, "double")("past")
    )
    probability = col("background_rate") / (
        col("background_rate") + col("triggered_rate")
    )
    return with_rates.select(
        "id",
        "background_rate",
        "triggered_rate",
        probability.alias("background_probability"),
    )


def _with_potency(events: DataFrame) -> DataFrame:
    """Add each event's background ``cell``, ``mag_class`` and ``potency``.

    Potency grows by a factor of 10^0.8 per magnitude unit, and the fitted per-class productivities
    correct that slope. It is an integer so that differences of long cumulative sums stay exact.
    """
    mag = least(greatest("mag", lit(0.0)), lit(PLAUSIBLE_MAGNITUDES[1]))
    mag_class = sum(
        (mag >= lower_bound).cast("int") for lower_bound in CLASS_LOWER_BOUNDS
    )
    potency = ceil(F.pow(10.0, 0.8 * mag))
    with_cell = Grid(CELL_KM).home(locate(events)).withColumnRenamed("_cell", "cell")
    points = with_cell.withColumns({"mag_class": mag_class, "potency": potency})
    return points.select(
        "id", "cell", "time_ms", "latitude", "longitude", "mag_class", "potency"
    )


def _compute_exposure(points: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the number of dates with events, the delay bin edges in days, and the exposure.

    Exposure is the potency whose offspring are observable on those dates, per magnitude class and
    delay bin. It excludes delays that fall in gaps in the catalog or after its end. Only one row
    per date is collected to the driver.
    """
    potency_by_class = [
        F.sum(when(col("mag_class") == class_idx, col("potency")).otherwise(0))
        for class_idx in range(_HISTORY_BINS.classes)
    ]
    rows = sorted(
        points.groupBy(floor(col("time_ms") / DAY_MS)).agg(*potency_by_class).collect()
    )
    daily_totals = np.array(rows or [[0] * (1 + len(potency_by_class))], dtype=float)
    days = daily_totals[:, :1]
    potency = daily_totals[:, 1:]
    lower_edges = np.array(DELAYS_MS) / DAY_MS
    edges = np.append(lower_edges, max(np.ptp(days) + 1, 2 * lower_edges[-1]))
    day_bounds = days + [0, 1]
    observed_days = np.arange(len(days))[:, None] + [0, 1]
    # Assume each date's triggers are uniformly distributed over its 24 hours.
    hours = (np.arange(24)[:, None, None] + 0.5) / 24
    observed_by_edge = np.interp(
        days + hours + edges, day_bounds.ravel(), observed_days.ravel()
    ).mean(axis=0)
    return len(days), edges, potency.T @ (np.diff(observed_by_edge) / np.diff(edges))


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray | float) -> np.ndarray:
    return np.divide(
        numerator,
        denominator,
        out=np.zeros_like(numerator),
        where=np.greater(denominator, 0),
    )
