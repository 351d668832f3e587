"""Stratified sampling of unreviewed events for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number, xxhash64

from tremorlake.functions.measures import mag_bucket
from tremorlake.functions.text import is_automatic, network_of, or_unknown

STRATUM_COLUMNS = ["network", "mag_bucket"]


def sample_for_review(
    events: DataFrame, max_per_stratum: int = 50, seed: int = 42
) -> DataFrame:
    """Sample up to ``max_per_stratum`` automatic events per network and bucket, with weights.

    Rows are ranked by a seeded hash of the id, so the sample is independent of input order and
    partitioning. Spark applies the rank limit within each task before the shuffle.
    """
    population = events.filter(is_automatic(col("status"))).select(
        "id",
        network_of("id").alias("network"),
        or_unknown(mag_bucket(col("mag"))).alias("mag_bucket"),
    )
    rank_window = Window.partitionBy(*STRATUM_COLUMNS).orderBy(
        xxhash64(lit(seed), "id"), "id"
    )
    ranked = population.withColumn("draw", row_number().over(rank_window))
    stratum_sizes = population.groupBy(*STRATUM_COLUMNS).agg(
        count("*").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(max_per_stratum))
    return (
        ranked.filter(col("draw") <= max_per_stratum)
        .join(stratum_sizes, STRATUM_COLUMNS)
        .select("id", *STRATUM_COLUMNS, "stratum_size", weight.alias("weight"))
    )
