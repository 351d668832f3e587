"""Validate and flatten the delivery log, in which each row is a GeoJSON feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from tremorlake.functions.geojson import rejection_reason, event_columns
from tremorlake.schema import EVENT


def feature_struct() -> Column:
    """Return the current row as a feature struct. Spark still prunes unused nested fields."""
    return struct("id", "properties", "geometry")


def is_malformed() -> Column:
    """Return whether the delivery lacks an id, a time or two coordinate entries."""
    return rejection_reason(feature_struct()).isNotNull()


def flatten_deliveries(
    deliveries: DataFrame,
    *passthrough_columns: Column | str,
    event_schema: StructType = EVENT,
) -> DataFrame:
    """Flatten valid deliveries to events, with ``passthrough_columns`` first. Keep duplicates."""
    flat_columns = event_columns(feature_struct(), event_schema)
    return deliveries.filter(~is_malformed()).select(
        *passthrough_columns, *flat_columns
    )


def count_malformed(deliveries: DataFrame) -> int:
    """Count the distinct malformed deliveries, which ``flatten_deliveries`` drops."""
    return deliveries.filter(is_malformed()).select("delivery_id").distinct().count()
