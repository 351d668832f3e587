"""Conversions between nested GeoJSON features and flat event rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    size,
    struct,
    to_json,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from tremorlake.functions.times import epoch_ms_to_timestamp
from tremorlake.schema import EVENT

# Column names for the elements of a feature's coordinate array, in array order.
COORDINATES = ("longitude", "latitude", "depth_km")

# Maps each timestamp column to the property that stores it as epoch milliseconds.
EPOCH_PROPERTIES = {"event_time": "time", "updated": "updated"}


def coordinate_at(feature: Column, index: int) -> Column:
    """Return the coordinate at a zero-based index, or null if the array is missing or too short."""
    return get(feature["geometry"]["coordinates"], index)


def json_property(feature: Column, key: str) -> Column:
    """Return a feature property, or null if it or the ``properties`` object is missing."""
    return feature["properties"][key]


def rejection_reason(feature: Column) -> Column:
    """Return a feature's first validation failure, or null if it is valid.

    Null elements count toward the coordinate array's length, and an empty id is valid.
    """
    coordinates = feature["geometry"]["coordinates"]
    return (
        when(feature["id"].isNull(), "missing_id")
        .when(json_property(feature, "time").isNull(), "missing_time")
        .when(coordinates.isNull() | (size(coordinates) < 2), "bad_coordinates")
    )


def _event_value(feature: Column, name: str) -> Column:
    if name == "id":
        return feature["id"]
    if name in COORDINATES:
        return coordinate_at(feature, COORDINATES.index(name))
    if name in EPOCH_PROPERTIES:
        return epoch_ms_to_timestamp(json_property(feature, EPOCH_PROPERTIES[name]))
    return json_property(feature, name)


def event_columns(feature: Column, event_schema: StructType = EVENT) -> list[Column]:
    """Flatten a feature to the ``event_schema`` columns, including any added by schema evolution."""
    return [_event_value(feature, name).alias(name) for name in event_schema.names]


def feature_json() -> Column:
    """Serialize an event row as a GeoJSON feature; the inverse of ``event_columns``."""
    properties = struct(
        *[unix_millis(column).alias(key) for column, key in EPOCH_PROPERTIES.items()],
        "mag",
        "place",
        "type",
        "status",
    )
    coordinate_count = when(col("depth_km").isNull(), 2).otherwise(3)
    geometry = struct(
        lit("Point").alias("type"),
        F.slice(array(*COORDINATES), 1, coordinate_count).alias("coordinates"),
    )
    feature = struct(
        lit("Feature").alias("type"),
        "id",
        properties.alias("properties"),
        geometry.alias("geometry"),
    )
    return to_json(feature, {"ignoreNullFields": "false"})
