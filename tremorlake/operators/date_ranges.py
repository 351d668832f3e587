"""Date range generation, and range joins that avoid a nested loop join."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    floor,
    lit,
    sequence,
    unix_date,
)

from tremorlake.operators.skew import broadcast_if_small

BLOCK_DAYS = 16
_BYTES_PER_COLUMN = 16


def calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one ``event_date`` row per day from ``start`` to ``end``, inclusive."""
    days = spark.range((end - start).days + 1, numPartitions=1)
    return days.select(date_add(lit(start), col("id").cast("int")).alias("event_date"))


def _date_block(date_col: Column | str) -> Column:
    return floor(unix_date(date_col) / BLOCK_DAYS)


def join_date_ranges(
    df: DataFrame, date_col: Column, ranges: DataFrame, start: str, end: str
) -> DataFrame:
    """Join each row to every range whose ``start``..``end`` columns include its ``date_col``.

    Each range is exploded into the date blocks it overlaps, which turns the range condition into an
    equi-join. ``ranges`` must have only fixed-width columns; ``df`` may be a streaming DataFrame.
    """
    exploded = ranges.withColumn(
        "_block", explode(sequence(_date_block(start), _date_block(end)))
    )
    size_bytes = exploded.count() * len(exploded.columns) * _BYTES_PER_COLUMN
    return (
        df.withColumn("_block", _date_block(date_col))
        .join(broadcast_if_small(exploded, size_bytes), "_block")
        .filter(date_col.between(col(start), col(end)))
        .drop("_block")
    )
