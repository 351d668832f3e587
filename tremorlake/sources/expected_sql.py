"""DuckDB reference queries that define the expected results of decoding, validation and export."""

from tremorlake.expected_sql import VALID_DELIVERIES, EVENT_COLUMNS, PAGE_ENTRIES, PAGES

PAGE_FEATURES = f"""
    SELECT page_id, position, id, time_ms, updated_ms, mag, place, type, status,
        longitude, latitude, depth_km
    FROM {PAGE_ENTRIES}"""

FETCH_VALIDATION_RESULTS = f"""
    SELECT fetch_id, pages, broken_pages, coalesce(entries, 0) AS features,
        coalesce(broken, 0) AS broken_features,
        CASE WHEN broken_pages > 0 OR broken > 0 THEN 'failed'
            WHEN entries IS NULL THEN 'empty' ELSE 'ok' END AS verdict
    FROM (SELECT fetch_id, count(*) AS pages, count(*) - count(features) AS broken_pages
        FROM {PAGES} GROUP BY ALL)
    LEFT JOIN (SELECT fetch_id, count(*) AS entries, count(reason) AS broken
        FROM {PAGE_ENTRIES} GROUP BY ALL) USING (fetch_id)"""

FLAT_DELIVERIES = f"SELECT delivery_id, {EVENT_COLUMNS} FROM {VALID_DELIVERIES}"

FIRST_PAGE = "FROM raw_events ORDER BY event_time, id LIMIT 20000"

EXPORTED_EVENTS = f"""
    SELECT earlier // 20000 * 20000 + 1 AS page_offset, (earlier % 20000 + 1)::INTEGER AS position,
        {EVENT_COLUMNS}
    FROM (SELECT *, row_number() OVER (ORDER BY event_time, id) - 1 AS earlier FROM raw_events)"""
