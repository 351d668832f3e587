"""Shared fragments for the DuckDB reference SQL that defines each query's expected result.

Each package keeps reference SQL for its queries in its own ``expected_sql`` module, and the tests
compare the results. This SQL favors clarity over scalability and never runs on Spark.
"""

from __future__ import annotations

EVENT_COLUMNS = (
    "id, event_time, updated, mag, depth_km, latitude, longitude, place, type, status"
)
IN_MAY_2018 = "BETWEEN DATE '2018-05-01' AND DATE '2018-05-31'"
CALIFORNIA_FILTER = (
    "mag >= 3.0 AND latitude BETWEEN 32 AND 42 AND longitude BETWEEN -125 AND -114"
)
HAS_POSITION = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
LATEST_VERSION_ORDER = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in "updated event_time mag depth_km latitude longitude place type status".split()
)


def day(timestamp: str = "event_time") -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


def timestamp_from_ms(milliseconds: str) -> str:
    """Return SQL that converts epoch milliseconds to a timestamp."""
    return f"(epoch_ms({milliseconds}) AT TIME ZONE 'UTC')"


def bucket(mag: str = "mag") -> str:
    """Return SQL that maps a magnitude to its bucket label."""
    return f"""CASE WHEN {mag} IS NULL THEN 'unknown' WHEN {mag} >= 4.5 THEN '>=4.5'
        WHEN {mag} >= 3.5 THEN '3.5-4.4' ELSE '<3.5' END"""


def rounded(value: str, digits: int) -> str:
    """Return SQL that rounds a double as a decimal, with ties away from zero."""
    return f"round(({value})::DECIMAL(28, 10), {digits})::DOUBLE"


def distance_km(a: str, b: str) -> str:
    """Return SQL for the haversine distance between the rows of two relations."""
    return f"""2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
        * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2))))"""


def daily_model_sql(events: str) -> str:
    """Return SQL that aggregates ``events`` into the daily model."""
    return f"""(SELECT {day()} AS event_date, {bucket()} AS mag_bucket, count(*) AS event_count,
        {rounded("avg(depth_km)", 2)} AS avg_depth_km
        FROM {events} WHERE mag IS NOT NULL GROUP BY ALL)"""


def latest_versions_sql(events: str, *tie_breakers: str, per: str = "id") -> str:
    """Return SQL that deduplicates ``events`` to the latest version for each ``per`` key."""
    order_by = ", ".join(
        [LATEST_VERSION_ORDER, *[f"{name} DESC NULLS LAST" for name in tie_breakers]]
    )
    return f"(FROM {events} QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY {order_by}) = 1)"


def upsert_changes_sql(target: str, batch: str, *extra_columns: str) -> str:
    """Return SQL for the batch rows that an upsert applies as inserts or updates."""
    columns = ", ".join([EVENT_COLUMNS, *extra_columns])
    return f"""(SELECT {columns} FROM {latest_versions_sql(batch, *extra_columns)} AS new
        WHERE id NOT IN (SELECT id FROM {target})
        OR EXISTS (FROM {target} AS old WHERE old.id = new.id AND old.updated < new.updated))"""


def upsert_sql(target: str, batch: str, *extra_columns: str) -> str:
    """Return SQL for the result of upserting ``batch`` into ``target``."""
    return f"""(WITH accepted AS {upsert_changes_sql(target, batch, *extra_columns)}
        FROM {target} WHERE id NOT IN (SELECT id FROM accepted) UNION ALL BY NAME FROM accepted)"""


def sequential_changes_sql(incoming_rows: str) -> str:
    """Return SQL for the incoming rows that change the raw table when upserted in ``turn`` order."""
    return f"""(WITH offered AS {incoming_rows},
        seen AS (SELECT id, updated, 0 AS turn FROM raw_events
                 UNION ALL SELECT id, updated, turn FROM offered),
        opening AS (SELECT id, min(turn) AS turn, first(updated ORDER BY turn) AS updated
                    FROM seen GROUP BY id)
        SELECT o.* FROM offered AS o JOIN opening USING (id)
        WHERE o.turn = opening.turn OR (opening.updated IS NOT NULL AND o.updated IS NOT NULL
            AND NOT EXISTS (FROM seen AS s
                WHERE s.id = o.id AND s.turn < o.turn AND s.updated >= o.updated)))"""


PAGES = """(SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN
        CASE WHEN json_type(body, '$.features') = 'ARRAY' THEN body -> '$.features[*]' END
    END AS features FROM feed_pages)"""

PAGE_ENTRIES = f"""(SELECT page_id, fetch_id, fetched_at, position::INTEGER AS position, feature,
        feature ->> '$.id' AS id,
        (feature ->> '$.properties.time')::BIGINT AS time_ms,
        (feature ->> '$.properties.updated')::BIGINT AS updated_ms,
        {timestamp_from_ms("time_ms")} AS event_time, {timestamp_from_ms("updated_ms")} AS updated,
        (feature ->> '$.properties.mag')::DOUBLE AS mag,
        (feature ->> '$.geometry.coordinates[2]')::DOUBLE AS depth_km,
        (feature ->> '$.geometry.coordinates[1]')::DOUBLE AS latitude,
        (feature ->> '$.geometry.coordinates[0]')::DOUBLE AS longitude,
        feature ->> '$.properties.place' AS place,
        feature ->> '$.properties.type' AS type,
        feature ->> '$.properties.status' AS status,
        (feature ->> '$.properties.gap')::DOUBLE AS gap,
        CASE WHEN id IS NULL THEN 'missing_id' WHEN time_ms IS NULL THEN 'missing_time'
            WHEN coalesce(json_array_length(feature, '$.geometry.coordinates'), 0) < 2
            THEN 'bad_coordinates' END AS reason
    FROM (SELECT page_id, fetch_id, fetched_at, generate_subscripts(features, 1) AS position,
            unnest(features) AS feature FROM {PAGES}))"""

REJECTS = f"""(SELECT page_id, position, fetch_id, id, reason FROM {PAGE_ENTRIES}
        WHERE reason IS NOT NULL
    UNION ALL SELECT page_id, 0, fetch_id, NULL, 'bad_page' FROM {PAGES} WHERE features IS NULL)"""


def fetched(condition: str) -> str:
    """Return SQL for the features matching ``condition``, excluding fetches with any rejects."""
    return f"""(FROM {PAGE_ENTRIES}
        WHERE fetch_id NOT IN (SELECT fetch_id FROM {REJECTS}) AND {condition})"""


IS_VALID_FEATURE = """(id IS NOT NULL AND properties.time IS NOT NULL
    AND coalesce(len(geometry.coordinates), 0) >= 2)"""


def valid_deliveries_sql(delivery_log: str) -> str:
    """Return SQL that flattens and deduplicates the valid deliveries in a log."""
    return f"""(SELECT DISTINCT delivery_id, received_at, id,
        {timestamp_from_ms("properties.time")} AS event_time, {timestamp_from_ms("properties.updated")} AS updated,
        properties.mag AS mag, geometry.coordinates[3] AS depth_km,
        geometry.coordinates[2] AS latitude, geometry.coordinates[1] AS longitude,
        properties.place AS place, properties.type AS type, properties.status AS status,
        coalesce(properties.net, 'unknown') AS net,
        properties.felt AS felt, properties.tsunami AS tsunami
    FROM {delivery_log} WHERE {IS_VALID_FEATURE})"""


VALID_DELIVERIES = valid_deliveries_sql("feed_features")

VALID_SCOPES = """(SELECT run_id, first_day, last_day, floor_mag, south, north, west, east, resets
    FROM (SELECT run_id,
            coalesce(start_date, '2018-05-01') AS first_text,
            coalesce(end_date, '2018-05-31') AS last_text,
            try_cast(first_text AS DATE) AS first_day, try_cast(last_text AS DATE) AS last_day,
            coalesce(min_magnitude, 3.0) AS floor_mag,
            coalesce(min_latitude, 32) AS south, coalesce(max_latitude, 42) AS north,
            coalesce(min_longitude, -125) AS west, coalesce(max_longitude, -114) AS east,
            coalesce(page_limit, 20000) AS page_size, coalesce(reset_flag, false) AS resets
        FROM run_scopes)
    WHERE first_day::VARCHAR = first_text AND last_day::VARCHAR = last_text
        AND first_day <= last_day AND south <= north AND west <= east
        AND page_size BETWEEN 1 AND 20000)"""

MEETS_SCOPE = f"""{day()} BETWEEN first_day AND last_day AND mag >= floor_mag
    AND latitude BETWEEN south AND north AND longitude BETWEEN west AND east"""

CATALOG_MODEL = daily_model_sql("raw_events")
MERGED_BACKLOG = upsert_sql("raw_events", "staged_events")
