"""DuckDB reference SQL for the expected results of the column functions."""

from tremorlake.expected_sql import bucket, day, timestamp_from_ms, rounded

DELIVERED_TIMESTAMPS = f"""
    SELECT delivery_id, properties.time AS time_ms, {timestamp_from_ms("properties.time")} AS event_time
    FROM feed_features"""

DELIVERED_COORDINATES = """
    SELECT delivery_id, geometry.coordinates[1] AS longitude, geometry.coordinates[2] AS latitude,
        geometry.coordinates[3] AS depth_km
    FROM feed_features"""

DELIVERED_PROPERTIES = """
    SELECT delivery_id, properties.time, properties.updated, properties.mag, properties.place,
        properties.type, properties.status
    FROM feed_features"""

EVENT_DATES = f"SELECT id, event_time, {day()} AS event_date FROM raw_events"

EVENT_BUCKETS = (
    f"SELECT id, mag, nullif({bucket()}, 'unknown') AS mag_bucket FROM raw_events"
)

ROUNDED_DEPTHS = (
    f"SELECT id, depth_km, {rounded('depth_km', 2)} AS rounded_km FROM raw_events"
)

BATCH_WINDOWS = f"""
    SELECT batch_id, min({day()}) AS start_date, max({day()}) AS end_date,
        start_date::TIMESTAMP AT TIME ZONE 'UTC' AS first_instant,
        (end_date + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS after_last_instant
    FROM staged_events GROUP BY batch_id"""

REVIEWED_SHARES = f"""
    SELECT {day()} AS event_date, count(*) AS events,
        count(*) FILTER (lower(status) = 'reviewed') AS reviewed,
        {rounded("100 * reviewed / events", 1)} AS pct_reviewed
    FROM raw_events GROUP BY 1"""
