"""Magnitude bucketing and rounding of reported metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, rint, when

# Magnitude bucket labels, and the inclusive lower bounds of the middle and top buckets.
MAG_BUCKETS = ("<3.5", "3.5-4.4", ">=4.5")
MIDDLE_BUCKET_FROM, TOP_BUCKET_FROM = 3.5, 4.5

# Values outside this range are sentinels, such as -9.99, rather than measurements.
PLAUSIBLE_MAGNITUDES = (-2.0, 10.0)

# Digits beyond this precision depend on the floating-point summation order across tasks.
_DENOISE_DECIMALS = 10


def mag_bucket(mag: Column) -> Column:
    """Return the magnitude's bucket label, or null if the magnitude is null."""
    low, middle, top = MAG_BUCKETS
    return (
        when(mag >= TOP_BUCKET_FROM, top)
        .when(mag >= MIDDLE_BUCKET_FROM, middle)
        .when(mag.isNotNull(), low)
    )


def seismic_moment(mag: Column) -> Column:
    """Convert a magnitude to seismic moment in newton metres."""
    return F.pow(10.0, 1.5 * mag + 9.1)


def is_whole(value: Column) -> Column:
    """Check that a double has no fractional part."""
    return value == rint(value)


def round_measure(value: Column, digits: int) -> Column:
    """Round to ``digits`` decimal places, with ties away from zero.

    Floating-point summation error is removed first. Otherwise the mean of 10.12 and 10.13 could
    round either way, and a rerun with different partitioning could change the result.
    """
    return F.round(F.round(value, _DENOISE_DECIMALS), digits)


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide an integer by a positive integer and round exactly, with ties away from zero.

    Uses 38-digit integer arithmetic so that overflow and floating-point error cannot affect how
    ties are rounded.
    """
    scale = 10**digits
    dividend = numerator.cast("decimal(38,0)")
    divisor = denominator.cast("decimal(38,0)")
    scaled_quotient = call_function(
        "div", F.abs(dividend) * (2 * scale) + divisor, divisor * 2
    )
    return when(dividend < 0, -scaled_quotient).otherwise(scaled_quotient) / scale


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded to one decimal place."""
    return rounded_ratio(count * 100, total, 1)
