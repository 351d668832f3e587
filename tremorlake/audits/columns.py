"""Monthly column profiling for monitoring data quality and planning schema changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, TimestampType

from tremorlake.functions.measures import is_whole
from tremorlake.functions.times import utc_month


def profile_columns(events: DataFrame) -> DataFrame:
    """Compute null, exact distinct and fractional counts and max length per month and column.

    Value counts for all columns are computed in one aggregation. Frequent values are combined
    before the shuffle, and each month's distinct values are distributed across all tasks.
    """
    unpivoted = events.select(
        utc_month("event_time").alias("month"),
        inline(array(*map(_cell, events.schema))),
    )
    is_null = isnull("text") & isnull("number") & isnull("ordinal")
    double_cols = [
        field.name for field in events.schema if field.dataType == DoubleType()
    ]
    num_fractional = F.sum(when(~is_whole(col("number")), col("count")).otherwise(0))
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("month", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            when(col("column_name").isin(double_cols), num_fractional).alias(
                "fractional_count"
            ),
            F.max(length("text")).alias("max_length"),
        )
    )


def _cell(field: StructField) -> Column:
    """Build a struct of a column's name and value, stored losslessly as string, double or long."""
    value = col(field.name)
    typed_cols = {
        "text": lit(None).cast("string"),
        "number": lit(None).cast("double"),
        "ordinal": lit(None).cast("long"),
    }
    if field.dataType == StringType():
        typed_cols["text"] = value
    elif field.dataType == DoubleType():
        typed_cols["number"] = value
    elif field.dataType == TimestampType():
        typed_cols["ordinal"] = unix_micros(value)
    else:
        typed_cols["ordinal"] = value.cast("long")
    aliased_cols = [column.alias(name) for name, column in typed_cols.items()]
    return struct(lit(field.name).alias("column_name"), *aliased_cols)
