"""Type widening for captured numeric properties whose values no longer fit their column type.

These properties are decoded as strings, so that no value can cause its page to fail parsing. Each
batch is then cast to the narrowest type that fits all its values, starting from the stored type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnull, when
from pyspark.sql.types import StructType

from tremorlake.errors import UnsafeSchemaChangeError
from tremorlake.schema import WIDER_TYPES, drifting_fields


def _try_cast_number(column_name: str, data_type: str) -> Column:
    """Cast a JSON number, or return null if it won't fit an integer type. 45.0 counts as 45."""
    raw_value = col(column_name)
    if data_type in ("float", "double"):
        return raw_value.try_cast(data_type)
    decimal_value = raw_value.try_cast("decimal(38, 18)")
    int_value = decimal_value.try_cast(data_type)
    return when(
        (int_value == decimal_value) & (int_value == raw_value.try_cast("double")),
        int_value,
    )


def is_castable(column_name: str, data_type: str) -> Column:
    """Return whether a decoded property is null or can be cast to ``data_type``."""
    return isnull(column_name) | _try_cast_number(column_name, data_type).isNotNull()


def cast_numeric_columns(events: DataFrame, event_schema: StructType) -> DataFrame:
    """Cast decoded strings to numbers. Raise ``UnsafeSchemaChangeError`` on non-numeric values."""
    for field in drifting_fields(event_schema):
        stored_type = field.dataType.simpleString()
        candidate_types = [stored_type, *WIDER_TYPES[stored_type]]
        failure_counts = events.agg(
            *[
                count_if(~is_castable(field.name, data_type))
                for data_type in candidate_types
            ]
        ).first()
        if all(failure_counts):
            raise UnsafeSchemaChangeError(
                f"{failure_counts[-1]} values of {field.name} are not numbers"
            )
        events = events.withColumn(
            field.name,
            _try_cast_number(field.name, candidate_types[failure_counts.index(0)]),
        )
    return events
