"""Count the foreshocks and aftershocks of strong events and fit their aftershock decay."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expm1, least, lit, sequence, when

from tremorlake.functions.times import DAY_MS
from tremorlake.operators.filters import has_magnitude, meets_min_magnitude
from tremorlake.operators.proximity import Sites, locate
from tremorlake.seismicity.companions import CompanionSearch

STRONG_MAGNITUDE = 6.0
RADIUS_KM = 50.0
SPAN_DAYS = 7
SPAN_MS = SPAN_DAYS * DAY_MS

# The Omori-Utsu law: the aftershock rate t days after a mainshock is K / (t + c)^p.
OMORI_C_DAYS = 0.05
OMORI_P_RANGE = (0.2, 3.0)
_LOG_SPAN = math.log((SPAN_DAYS + OMORI_C_DAYS) / OMORI_C_DAYS)
_BISECTION_STEPS = 60


def count_companions(
    events: DataFrame, strong_from: float = STRONG_MAGNITUDE
) -> DataFrame:
    """Count smaller events within 50 km in the week before and the week after each strong event."""
    mainshocks = Sites(events.filter(meets_min_magnitude(strong_from)))
    search = CompanionSearch(
        strong_from, RADIUS_KM, before_ms=SPAN_MS, after_ms=SPAN_MS
    )
    is_later = col("is_later")
    counts = (
        search.parcels(mainshocks.distinct, locate(events.filter(has_magnitude())))
        .groupBy("id")
        .agg(
            F.sum(when(~is_later, col("events"))).alias("foreshocks"),
            F.sum(when(is_later, col("events"))).alias("aftershocks"),
            F.max(when(is_later, col("max_mag"))).alias("max_aftershock_mag"),
        )
    )
    with_counts = mainshocks.distinct.frame.select("id", "mag").join(
        counts, "id", "left"
    )
    return mainshocks.share(with_counts.fillna(0, ["foreshocks", "aftershocks"]))


def fit_decay(
    events: DataFrame, strong_from: float = STRONG_MAGNITUDE, min_aftershocks: int = 20
) -> DataFrame:
    """Fit the Omori exponent and productivity to the week after each strong event.

    Uses maximum likelihood. A sequence's count and mean log delay are sufficient statistics, so
    its individual events never need to be collected.
    """
    mainshocks = Sites(events.filter(meets_min_magnitude(strong_from)))
    search = CompanionSearch(
        strong_from,
        RADIUS_KM,
        before_ms=0,
        after_ms=SPAN_MS,
        log_scale_ms=OMORI_C_DAYS * DAY_MS,
    )
    log_delay = F.sum("log_delays") / F.sum("events") / _LOG_SPAN
    sequences = (
        search.parcels(mainshocks.distinct, locate(events.filter(has_magnitude())))
        .groupBy("id")
        .agg(F.sum("events").alias("aftershocks"), log_delay.alias("log_delay"))
        .filter(col("aftershocks") >= min_aftershocks)
    )
    fitted = sequences.select(
        "id", "aftershocks", _fit_omori_p(col("log_delay")).alias("decay_p")
    )
    productivity = col("aftershocks") / _omori_integral(col("decay_p"))
    return mainshocks.share(fitted.withColumn("productivity", productivity))


def _expected_log_delay(p: Column) -> Column:
    """Return the Omori law's expected ln(1 + t/c), scaled to 0..1. It decreases as ``p`` grows."""
    x = (1 - p) * _LOG_SPAN
    return when(F.abs(x) < 1e-3, 0.5 + x / 12).otherwise(-1 / expm1(-x) - 1 / x)


def _fit_omori_p(observed_log_delay: Column) -> Column:
    """Bisect for the maximum-likelihood exponent, where expected and observed log delay match."""
    min_p, max_p = OMORI_P_RANGE

    def bisect_step(low: Column, step: Column) -> Column:
        midpoint = low + (max_p - min_p) / F.pow(2.0, step)
        return when(
            _expected_log_delay(midpoint) >= observed_log_delay, midpoint
        ).otherwise(low)

    steps = sequence(lit(1), lit(_BISECTION_STEPS))
    return least(aggregate(steps, lit(min_p), bisect_step), lit(max_p))


def _omori_integral(p: Column) -> Column:
    """Return the integral of (t + c)^-p from 0 to ``SPAN_DAYS``."""
    scaled_integral = when(p == 1, _LOG_SPAN).otherwise(
        expm1((1 - p) * _LOG_SPAN) / (1 - p)
    )
    return F.pow(OMORI_C_DAYS, 1 - p) * scaled_integral
