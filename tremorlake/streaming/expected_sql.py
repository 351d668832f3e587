"""DuckDB queries for the expected results of the streaming jobs after all input is processed."""

from tremorlake.expected_sql import (
    CALIFORNIA_FILTER,
    VALID_DELIVERIES,
    EVENT_COLUMNS,
    IS_VALID_FEATURE,
    HAS_POSITION,
    MEETS_SCOPE,
    PAGE_ENTRIES,
    REJECTS,
    VALID_SCOPES,
    sequential_changes_sql,
    latest_versions_sql,
    day,
    valid_deliveries_sql,
    daily_model_sql,
)

_LOADABLE_ENTRIES = f"""(FROM {PAGE_ENTRIES}
    WHERE page_id NOT IN (SELECT page_id FROM {REJECTS}) AND {CALIFORNIA_FILTER})"""
_DEDUPLICATED_PAGE_EVENTS = f"""(SELECT {EVENT_COLUMNS},
        dense_rank() OVER (ORDER BY fetched_at, page_id) AS turn
    FROM {latest_versions_sql(_LOADABLE_ENTRIES, per="id, page_id")})"""
_ORDERED_DELIVERIES = f"""(SELECT *, row_number() OVER (ORDER BY received_at, delivery_id) AS turn
    FROM {VALID_DELIVERIES})"""
_FULL_DELIVERY_LOG = "(FROM feed_features UNION ALL FROM feed_deletions)"

MODEL_AFTER_STREAM = f"""
    WITH held AS (SELECT *, 0 AS turn FROM raw_events
            UNION ALL FROM {sequential_changes_sql(_DEDUPLICATED_PAGE_EVENTS)}),
        latest AS (FROM held QUALIFY turn = max(turn) OVER (PARTITION BY id))
    FROM {daily_model_sql("latest")}"""

MODEL_AFTER_DELIVERIES = f"""
    WITH versions AS (SELECT *, 0 AS turn FROM raw_events
            UNION ALL SELECT {EVENT_COLUMNS}, row_number() OVER (ORDER BY received_at, delivery_id)
            FROM {valid_deliveries_sql(_FULL_DELIVERY_LOG)}
            WHERE updated IS NOT NULL AND lower(status) IS DISTINCT FROM 'deleted'),
        held AS (FROM versions QUALIFY row_number()
            OVER (PARTITION BY id ORDER BY updated DESC NULLS FIRST, turn) = 1),
        remaining AS (FROM held WHERE NOT EXISTS (FROM {_FULL_DELIVERY_LOG} AS d
            WHERE d.id = held.id AND lower(d.properties.status) = 'deleted'
                AND d.properties.updated > epoch_ms(held.updated)))
    FROM {daily_model_sql("remaining")}"""

CHANGES = f"""
    SELECT delivery_id, id, if(lag(id) OVER in_turn IS NULL, 'insert', 'update') AS action,
        lag({day()}) OVER in_turn AS old_date, {day()} AS new_date,
        lag(mag) OVER in_turn AS old_mag, mag AS new_mag
    FROM (SELECT *, 0 AS turn FROM raw_events UNION ALL BY NAME FROM {sequential_changes_sql(_ORDERED_DELIVERIES)})
    WINDOW in_turn AS (PARTITION BY id ORDER BY turn)
    QUALIFY turn > 0"""

DISTINCT_VERSIONS = f"SELECT DISTINCT {EVENT_COLUMNS} FROM {VALID_DELIVERIES}"

HOURLY_HEALTH = f"""
    SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
        coalesce(properties.net, 'unknown') AS net, count(*) AS deliveries,
        count(*) FILTER (NOT {IS_VALID_FEATURE}) AS broken,
        max(epoch_ms(received_at) - properties.updated) AS max_delay_ms,
        avg(epoch_ms(received_at) - properties.updated) AS mean_delay_ms
    FROM (SELECT DISTINCT * FROM feed_features) GROUP BY ALL"""

ALERTS = f"""
    WITH usable AS (FROM {_ORDERED_DELIVERIES} WHERE mag IS NOT NULL AND updated IS NOT NULL),
        counted AS (FROM usable AS d WHERE NOT EXISTS (
            FROM usable AS e WHERE e.id = d.id AND e.turn < d.turn AND e.updated >= d.updated))
    SELECT delivery_id, id, if(mag >= 4.5, 'raised', 'withdrawn') AS action, received_at, mag
    FROM counted
    QUALIFY (mag >= 4.5) <> lag(mag >= 4.5, 1, false) OVER (PARTITION BY id ORDER BY turn)"""

REVIEW_LATENCIES = f"""
    SELECT a.id, automatic_at, min(r.received_at) AS reviewed_at,
        epoch_ms(reviewed_at) - epoch_ms(automatic_at) AS wait_ms
    FROM (SELECT id, min(received_at) AS automatic_at FROM {VALID_DELIVERIES}
        WHERE lower(status) = 'automatic' GROUP BY id) AS a
    LEFT JOIN {VALID_DELIVERIES} AS r ON r.id = a.id AND lower(r.status) = 'reviewed'
        AND epoch_ms(r.received_at) - epoch_ms(automatic_at) BETWEEN 0 AND 168 * 3600000
    GROUP BY 1, 2"""

SWARMS = f"""
    SELECT cell_lat, cell_lon, min(event_time) AS first_time, max(event_time) AS last_time,
        count(DISTINCT id) AS events, max(mag) AS max_mag
    FROM (SELECT *, count(*) FILTER (pause_ms > 3 * 3600000)
            OVER (PARTITION BY cell_lat, cell_lon ORDER BY event_time) AS session
        FROM (SELECT id, event_time, mag, floor(latitude)::INTEGER AS cell_lat,
                floor(longitude)::INTEGER AS cell_lon,
                epoch_ms(event_time) - lag(epoch_ms(event_time))
                    OVER (PARTITION BY cell_lat, cell_lon ORDER BY event_time) AS pause_ms
            FROM {VALID_DELIVERIES} WHERE {HAS_POSITION}))
    GROUP BY cell_lat, cell_lon, session HAVING events >= 3"""

ROUTED_DELIVERIES = f"""
    SELECT run_id, delivery_id, id, event_time, mag
    FROM {VALID_DELIVERIES} JOIN {VALID_SCOPES} ON {MEETS_SCOPE}"""

LATE_DATES = f"""
    SELECT {day()} AS event_date, count(*) AS late_deliveries, count(DISTINCT id) AS events,
        max({day("received_at")} - {day()})::INTEGER AS max_days_late,
        max(received_at) AS last_received_at
    FROM {VALID_DELIVERIES} WHERE {CALIFORNIA_FILTER} AND {day("received_at")} > {day()} GROUP BY 1"""
