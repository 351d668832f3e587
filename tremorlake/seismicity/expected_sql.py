"""DuckDB reference queries that define the expected results of the seismicity analyses."""

from tremorlake.expected_sql import HAS_POSITION, distance_km, daily_model_sql

_POINTS = f"""(SELECT id, mag, latitude, longitude, epoch_ms(event_time) AS ms
    FROM raw_events WHERE {HAS_POSITION})"""
_DISTANCE_KM = distance_km("a", "b")
_WEEK_MS = 168 * 3_600_000

ALIAS_GROUPS = """
    WITH RECURSIVE named AS (
            SELECT id, unnest(list_append(list_filter(
                string_split(coalesce(properties.ids, ''), ','), lambda p: p <> ''), id)) AS alias
            FROM feed_features WHERE id IS NOT NULL),
        links AS (FROM named UNION SELECT alias, id FROM named),
        reachable (id, member) AS (SELECT id, id FROM links
            UNION SELECT r.id, l.alias FROM reachable AS r JOIN links AS l ON l.id = r.member)
    SELECT id, min(member) AS canonical_id, count(*) AS group_size FROM reachable GROUP BY id"""

LIKELY_DUPLICATES = f"""
    SELECT a.id AS id_a, b.id AS id_b, abs(a.ms - b.ms) AS gap_ms, {_DISTANCE_KM} AS distance_km
    FROM {_POINTS} AS a JOIN {_POINTS} AS b ON b.ms BETWEEN a.ms - 16000 AND a.ms + 16000
    WHERE least(a.id, b.id) = a.id AND a.id[:2] <> b.id[:2] AND distance_km <= 50"""

MAGNITUDE_FREQUENCY = f"""
    WITH binned AS (SELECT floor(latitude)::INTEGER AS cell_lat,
                floor(longitude)::INTEGER AS cell_lon, floor(10 * mag) AS bin
            FROM raw_events WHERE type = 'earthquake' AND mag BETWEEN -2 AND 10 AND {HAS_POSITION}),
        peaks AS (SELECT cell_lat, cell_lon, first(bin ORDER BY members DESC, bin) AS peak
            FROM (SELECT *, count(*) AS members FROM binned GROUP BY ALL) GROUP BY ALL)
    SELECT cell_lat, cell_lon, count(*) AS events, peak / 10 AS completeness_mag,
        count(*) FILTER (bin >= peak) AS complete_events,
        10 * log10(exp(1)) / (avg(bin) FILTER (bin >= peak) - peak + 0.5) AS b_value
    FROM binned JOIN peaks USING (cell_lat, cell_lon)
    GROUP BY cell_lat, cell_lon, peak HAVING complete_events >= 30"""

COMPANION_COUNTS = f"""
    WITH strong AS (FROM {_POINTS} WHERE mag >= 6.0),
        companions AS (SELECT a.id, b.ms - a.ms AS delay_ms, b.mag AS companion_mag
            FROM strong AS a JOIN {_POINTS} AS b ON abs(b.ms - a.ms) <= {_WEEK_MS}
            WHERE b.mag < a.mag AND {_DISTANCE_KM} <= 50)
    SELECT id, mag, count(*) FILTER (delay_ms < 0) AS foreshocks,
        count(*) FILTER (delay_ms > 0) AS aftershocks,
        max(companion_mag) FILTER (delay_ms > 0) AS max_aftershock_mag
    FROM strong LEFT JOIN companions USING (id) GROUP BY ALL"""

TRIGGER_CHAINS = f"""
    WITH RECURSIVE points AS (FROM {_POINTS} WHERE mag >= 3.0),
        parents AS (SELECT a.id, first(b.id ORDER BY b.ms DESC, b.id) AS parent_id
            FROM points AS a JOIN points AS b ON b.ms BETWEEN a.ms - 6 * 3600000 AND a.ms - 1
            WHERE b.mag >= a.mag AND {_DISTANCE_KM} <= 10 GROUP BY a.id),
        lineage (id, parent_id, root_id, generation) AS (
            SELECT id, NULL::VARCHAR, id, 0 FROM points ANTI JOIN parents USING (id)
            UNION ALL SELECT p.id, p.parent_id, l.root_id, l.generation + 1
                FROM parents AS p JOIN lineage AS l ON l.id = p.parent_id)
    SELECT *, count(*) OVER (PARTITION BY root_id) AS family_size FROM lineage"""

DECLUSTERED_DAILY_MODEL = f"""
    WITH RECURSIVE pairs AS (SELECT id, canonical_id AS alias FROM ({ALIAS_GROUPS})
            UNION SELECT id_a, id_b FROM ({LIKELY_DUPLICATES})),
        ties AS (FROM pairs UNION SELECT alias, id FROM pairs),
        joined (id, member) AS (SELECT id, id FROM raw_events
            UNION SELECT j.id, t.alias FROM joined AS j JOIN ties AS t ON t.id = j.member),
        chosen AS (FROM raw_events
            JOIN (SELECT id, min(member) AS shock FROM joined GROUP BY id) USING (id)
            WHERE mag IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY shock ORDER BY updated DESC NULLS LAST, id) = 1)
    FROM {daily_model_sql("chosen")}"""
