"""Aggregations based on bounded-size sketches that are built per task and then merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from tremorlake.analytics.summaries import rollup_with_labels
from tremorlake.functions.measures import mag_bucket
from tremorlake.functions.text import or_unknown
from tremorlake.functions.times import month_label, utc_date, utc_month
from tremorlake.operators.filters import has_magnitude

# 2^14 registers: about 8 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

DEPTH_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_daily_id_sketches(deliveries: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the delivered ids per arrival date and network."""
    # HLL sketches ignore empty strings, which are valid ids, so prefix every id.
    sketch = hll_sketch_agg(concat(lit("#"), "id"), SKETCH_BITS)
    return (
        deliveries.filter(isnotnull("id"))
        .groupBy(
            utc_date("received_at").alias("arrival_date"),
            or_unknown("properties.net").alias("net"),
        )
        .agg(sketch.alias("ids"))
    )


def estimate_distinct_events(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids per month and network, per month and overall, from daily sketches."""
    return rollup_with_labels(
        sketches.withColumn("month", month_label("arrival_date")),
        ["month", "net"],
        approx_events=hll_sketch_estimate(hll_union_agg("ids")),
    )


def estimate_depth_quantiles(events: DataFrame) -> DataFrame:
    """Estimate depth percentiles per month and magnitude bucket, without interpolation."""
    quantiles = percentile_approx(
        "depth_km", list(DEPTH_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        events.filter(has_magnitude() & isnotnull("depth_km"))
        .groupBy(
            utc_month("event_time").alias("month"),
            mag_bucket(col("mag")).alias("mag_bucket"),
        )
        .agg(
            count("*").alias("depths"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(DEPTH_QUANTILES)
            ],
        )
    )


def find_frequent_places(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find places that account for at least ``min_share`` of events with a non-null place.

    A heavy-hitter sketch yields a few hundred candidates with no false negatives. A second pass
    computes exact counts for those candidates, so the long tail of rare places is never shuffled.
    """
    places = events.select("place").dropna()
    candidates = places.freqItems(["place"], min_share / 2).first()[0]
    # Group non-candidates under a null key so the same small aggregate also gives the total.
    grouped = places.groupBy(
        when(col("place").isin(candidates), col("place")).alias("place")
    )
    return (
        grouped.agg(
            count("*").alias("approx_events"),
            expr("sum(count(*)) OVER ()").alias("total_events"),
        )
        .filter(isnotnull("place"))
        .filter(col("approx_events") / col("total_events") >= min_share)
    )
