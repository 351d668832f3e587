"""Helpers for building small test inputs and collecting results. All test events are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorlake.schema import EVENT

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)


def utc_timestamp(value: str | datetime | None) -> datetime | None:
    """Parse an ISO string as UTC, defaulting the year to 2018. Non-strings are returned as is."""
    if not isinstance(value, str):
        return value
    text = f"2018-{value}" if value[2] == "-" else value
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def parse_date(value: str) -> date:
    """Parse a date string in the format accepted by ``utc_timestamp``."""
    return utc_timestamp(value).date()


def epoch_ms(timestamp: datetime | None) -> int | None:
    """Convert a timestamp to epoch milliseconds, the format used by the feed."""
    return None if timestamp is None else (timestamp - EPOCH) // MILLISECOND


def event(
    key, time="05-14 12:00", updated="05-14 13:00", mag=3.0, depth_km=10.0, **more
) -> dict:
    """Build a flat event record whose default values fall within the default scope."""
    return {
        "id": key,
        "event_time": utc_timestamp(time),
        "updated": utc_timestamp(updated),
        "mag": mag,
        "depth_km": depth_km,
        "latitude": 36.0,
        "longitude": -120.0,
        "place": "test",
        "type": "earthquake",
        "status": "reviewed",
        **more,
    }


def feature(row: dict, **more_properties) -> dict:
    """Convert a flat event record to a GeoJSON feature."""
    depth = [] if row["depth_km"] is None else [row["depth_km"]]
    return {
        "type": "Feature",
        "id": row["id"],
        "properties": {
            "time": epoch_ms(row["event_time"]),
            "updated": epoch_ms(row["updated"]),
            **{key: row[key] for key in ("mag", "place", "type", "status")},
            **more_properties,
        },
        "geometry": {
            "type": "Point",
            "coordinates": [row["longitude"], row["latitude"], *depth],
        },
    }


def page_body(*entries: dict) -> str:
    """Serialise flat events or prebuilt features as a GeoJSON page body."""
    features = [feature(entry) if "event_time" in entry else entry for entry in entries]
    return json.dumps({"type": "FeatureCollection", "features": features})


def page(page_id: int, text: str | None, fetch_id: int | None = None, **more) -> dict:
    """Build a saved page record. By default, the fetch id and time derive from ``page_id``."""
    return {
        "page_id": page_id,
        "fetch_id": page_id if fetch_id is None else fetch_id,
        "fetched_at": utc_timestamp("07-01") + timedelta(minutes=page_id),
        "page_offset": 1,
        "page_limit": 20000,
        "body": text,
        **more,
    }


def delivery(delivery_id: int, received_at, row: dict, **more_properties) -> dict:
    """Build a delivery log record."""
    metadata = {"delivery_id": delivery_id, "received_at": utc_timestamp(received_at)}
    return {**metadata, **feature(row, **more_properties)}


def frame(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str = EVENT
) -> DataFrame:
    """Create a DataFrame from rows, making every column nullable."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    return [tuple(record.values()) for record in collect_dicts(df)]


def collect_by_id(df: DataFrame) -> dict[str, dict]:
    """Collect rows into a dictionary keyed by ``id``, asserting that ids are unique."""
    records = collect_dicts(df)
    records_by_id = {record["id"]: record for record in records}
    assert len(records_by_id) == len(records), "an id occurs twice"
    return records_by_id


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
