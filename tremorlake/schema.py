"""Explicit schemas for the feed and the stored tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def field_with_comment(
    name: str, data_type: DataType, comment: str, required: bool = False
) -> StructField:
    """Create a field with a column comment, as shown by ``DESCRIBE``."""
    return StructField(
        name, data_type, nullable=not required, metadata={"comment": comment}
    )


def _struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


EVENT = StructType(
    [
        field_with_comment(
            "id", StringType(), "Event key; revisions keep it", required=True
        ),
        field_with_comment(
            "event_time", TimestampType(), "When the event began", required=True
        ),
        field_with_comment(
            "updated", TimestampType(), "When this version was published"
        ),
        field_with_comment("mag", DoubleType(), "Magnitude"),
        field_with_comment("depth_km", DoubleType(), "Kilometres below sea level"),
        field_with_comment("latitude", DoubleType(), "Degrees north"),
        field_with_comment("longitude", DoubleType(), "Degrees east"),
        field_with_comment("place", StringType(), "Location in words"),
        field_with_comment(
            "type", StringType(), "Kind of source, such as an earthquake or a blast"
        ),
        field_with_comment(
            "status", StringType(), "Whether a person has reviewed the solution"
        ),
    ]
)

EVENT_DATE = field_with_comment(
    "event_date", DateType(), "UTC date of the event; the partition column"
)

# An optional property that can be added to the raw table. The feed originally sent integers.
GAP = field_with_comment(
    "gap", LongType(), "Widest angle without a station, in degrees"
)

RAW_TABLE = StructType([*EVENT, EVENT_DATE])

MODEL_TABLE = StructType(
    [
        EVENT_DATE,
        field_with_comment("mag_bucket", StringType(), "Magnitude class"),
        field_with_comment("event_count", LongType(), "Events of that date and class"),
        field_with_comment(
            "avg_depth_km", DoubleType(), "Mean of their known depths, to two decimals"
        ),
    ]
)

# The feature properties stored in every raw table.
CAPTURED_PROPERTIES = _struct(
    time=LongType(),
    updated=LongType(),
    mag=DoubleType(),
    place=StringType(),
    type=StringType(),
    status=StringType(),
)

# One parsed feature as delivered by the feed.
DELIVERY = _struct(
    delivery_id=LongType(),
    received_at=TimestampType(),
    id=StringType(),
    type=StringType(),
    properties=StructType(
        [
            *CAPTURED_PROPERTIES,
            *_struct(
                net=StringType(),
                magtype=StringType(),
                nst=LongType(),
                ids=StringType(),
                felt=LongType(),
                tsunami=LongType(),
            ),
        ]
    ),
    geometry=_struct(type=StringType(), coordinates=ArrayType(DoubleType())),
)

# One saved feed response. A fetch is a series of paginated requests.
SAVED_PAGE = _struct(
    page_id=LongType(),
    fetch_id=LongType(),
    fetched_at=TimestampType(),
    page_offset=LongType(),
    page_limit=LongType(),
    body=StringType(),
)

# One flattened event in a numbered batch that has not been merged yet.
BACKLOG_EVENT = StructType([*EVENT, StructField("batch_id", LongType())])

# One run request as entered by a user; null means use the default.
RUN_REQUEST = _struct(
    run_id=LongType(),
    start_date=StringType(),
    end_date=StringType(),
    min_magnitude=DoubleType(),
    min_latitude=DoubleType(),
    max_latitude=DoubleType(),
    min_longitude=DoubleType(),
    max_longitude=DoubleType(),
    page_limit=LongType(),
    reset_flag=BooleanType(),
)

# The types that each numeric type can be widened to without loss, narrowest first.
WIDER_TYPES = {
    "int": ("bigint", "double"),
    "bigint": ("double",),
    "float": ("double",),
    "double": (),
}


def added_fields(event_schema: StructType) -> list[StructField]:
    """Return the fields beyond the standard ten. Each maps to the property of the same name."""
    return [field for field in event_schema if field.name not in RAW_TABLE.names]


def drifting_fields(event_schema: StructType) -> list[StructField]:
    """Return the added numeric fields, whose types may widen as the feed's schema drifts."""
    return [
        f
        for f in added_fields(event_schema)
        if f.dataType.simpleString() in WIDER_TYPES
    ]


def feature_schema(event_schema: StructType = EVENT) -> StructType:
    """Return the subset of the GeoJSON feature schema needed to populate ``event_schema``.

    The ``drifting_fields`` are parsed as strings; ``sources.drift`` casts them to numeric types.
    """
    drifting = drifting_fields(event_schema)
    added = [
        StructField(field.name, StringType()) if field in drifting else field
        for field in added_fields(event_schema)
    ]
    return _struct(
        id=StringType(),
        properties=StructType([*CAPTURED_PROPERTIES, *added]),
        geometry=_struct(coordinates=ArrayType(DoubleType())),
    )
