"""DuckDB SQL that computes the expected results of the analytics queries."""

from tremorlake.expected_sql import (
    CATALOG_MODEL,
    HAS_POSITION,
    IN_MAY_2018,
    MEETS_SCOPE,
    VALID_SCOPES,
    bucket,
    day,
    distance_km,
    rounded,
)

_BUCKETED_EVENTS = f"""(SELECT {day()} AS event_date, {bucket()} AS mag_bucket
    FROM raw_events WHERE mag IS NOT NULL)"""

DAILY_MODEL = f"FROM {CATALOG_MODEL}"

WEIGHTED_DEPTH = f"""
    SELECT event_date, sum(event_count)::BIGINT AS total_events,
        {rounded("sum(event_count * avg_depth_km) / total_events", 2)} AS depth_weighted_avg_km
    FROM {CATALOG_MODEL} WHERE event_date {IN_MAY_2018} GROUP BY 1 ORDER BY 1"""

DAILY_TOTALS = f"""
    SELECT event_date, count(*) AS events FROM {_BUCKETED_EVENTS} WHERE event_date {IN_MAY_2018}
    GROUP BY ALL ORDER BY 1"""

BUCKET_TOTALS = f"""
    SELECT mag_bucket, count(*) AS events, count(DISTINCT event_date) AS days_present
    FROM {_BUCKETED_EVENTS} WHERE event_date {IN_MAY_2018} GROUP BY ALL ORDER BY 2 DESC, 1"""

CATALOG_BY_DATE = f"SELECT event_date, count(*) AS events FROM {_BUCKETED_EVENTS} GROUP BY ALL ORDER BY 1"

CATALOG_BY_BUCKET = f"""
    SELECT mag_bucket, count(*) AS events, count(DISTINCT event_date) AS days_present
    FROM {_BUCKETED_EVENTS} GROUP BY ALL ORDER BY 2 DESC, 1"""

BUCKET_SHARES = f"""
    WITH totals AS ({BUCKET_TOTALS})
    SELECT *, {rounded("100 * events / (SELECT sum(events) FROM totals)", 1)} AS pct_of_all_events
    FROM totals ORDER BY 2 DESC, 1"""

ROLLING_EVENTS = f"""
    SELECT *, (sum(events) OVER (ORDER BY event_date ROWS 6 PRECEDING))::BIGINT AS rolling_7d_events
    FROM ({DAILY_TOTALS}) ORDER BY 1"""

CALENDAR_TREND = f"""
    SELECT d.event_date, d.mag_bucket,
        count(*) FILTER (d.event_date = e.event_date) AS events,
        count(*) FILTER (d.event_date - e.event_date BETWEEN 0 AND 6) AS rolling_7d_events,
        rolling_7d_events - count(*) FILTER (d.event_date - e.event_date BETWEEN 7 AND 13)
            AS week_change
    FROM (SELECT DATE '2018-05-01' + range::INTEGER AS event_date,
            unnest(['<3.5', '3.5-4.4', '>=4.5']) AS mag_bucket FROM range(31)) AS d
    LEFT JOIN {_BUCKETED_EVENTS} AS e USING (mag_bucket) GROUP BY 1, 2"""

BUCKET_SHARES_BY_SCOPE = f"""
    SELECT *, {rounded("100 * events / sum(events) OVER (PARTITION BY run_id)", 1)} AS pct_of_scope
    FROM (SELECT run_id, {bucket()} AS mag_bucket, count(*) AS events,
            count(DISTINCT {day()}) AS days_present
        FROM raw_events JOIN {VALID_SCOPES} ON {MEETS_SCOPE} GROUP BY ALL)"""

MONTHLY_SUMMARY = f"""
    SELECT level, if(level >= 1, strftime({day()}, '%Y-%m'), 'all') AS month,
        if(level >= 2, coalesce(type, 'unknown'), 'all') AS type,
        if(level >= 3, {bucket()}, 'all') AS mag_bucket,
        count(*) AS events, count(DISTINCT {day()}) AS active_days, max(mag) AS max_mag,
        avg(depth_km) AS mean_depth_km
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS level FROM raw_events) GROUP BY 1, 2, 3, 4"""

STRONGEST_BY_REGION = """
    SELECT region, (row_number() OVER strongest_first)::INTEGER AS rank, id, event_time, mag, place
    FROM (SELECT *, lower(trim(string_split(place, ',')[-1], ' ')) AS last_part,
            coalesce(nullif(last_part, ''), 'unknown') AS region
        FROM raw_events WHERE mag IS NOT NULL)
    WINDOW strongest_first AS (PARTITION BY region ORDER BY mag DESC, event_time, id)
    QUALIFY rank <= 10"""

PLACE_TIMELINE = """
    SELECT id, place, row_number() OVER in_order AS sequence_number,
        ms - lag(ms) OVER in_order AS gap_ms,
        count(*) OVER (PARTITION BY place ORDER BY ms RANGE 86400000 PRECEDING) AS events_24h,
        mag IS NOT NULL AND coalesce(
            mag > max(mag) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
            AS is_record
    FROM (SELECT *, epoch_ms(event_time) AS ms FROM raw_events WHERE place IS NOT NULL)
    WINDOW in_order AS (PARTITION BY place ORDER BY ms, id)"""

ACTIVITY_MAP = f"""
    SELECT floor(10 * latitude)::INTEGER AS cell_lat, floor(10 * longitude)::INTEGER AS cell_lon,
        count(*) AS events, max(mag) AS max_mag, median(depth_km) AS median_depth_km,
        sum(pow(10, 1.5 * mag + 9.1)) AS moment_nm
    FROM raw_events WHERE {HAS_POSITION} GROUP BY ALL"""

RATE_ANOMALIES = f"""
    WITH counts AS (SELECT floor(latitude)::INTEGER AS cell_lat,
                floor(longitude)::INTEGER AS cell_lon, {day()} AS event_date, count(*) AS events
            FROM raw_events WHERE {HAS_POSITION} GROUP BY ALL),
        loaded AS (SELECT DISTINCT {day()} AS event_date FROM raw_events)
    FROM (SELECT *,
            (SELECT count(*) FROM loaded AS l
                WHERE c.event_date - l.event_date BETWEEN 1 AND 28)::INTEGER AS baseline_days,
            (SELECT coalesce(sum(b.events), 0) FROM counts AS b
                WHERE b.cell_lat = c.cell_lat AND b.cell_lon = c.cell_lon
                    AND c.event_date - b.event_date BETWEEN 1 AND 28)::BIGINT AS baseline_events
        FROM counts AS c WHERE events >= 5)
    WHERE baseline_days >= 7 AND events * baseline_days >= 4 * baseline_events"""

FREQUENT_PLACES = """
    SELECT place, count(*) AS approx_events, (SELECT count(place) FROM raw_events) AS total_events
    FROM raw_events WHERE place IS NOT NULL
    GROUP BY place HAVING 200 * count(*) >= (SELECT count(place) FROM raw_events)"""

# Exact reference values that the approximate queries must match within a tolerance.

EXACT_DENSITY = f"""
    WITH used AS (FROM raw_events WHERE mag >= 3.0 AND {HAS_POSITION}),
        cells AS (SELECT floor(10 * latitude)::INTEGER AS cell_lat,
            floor(10 * longitude)::INTEGER AS cell_lon, count(*) AS events FROM used GROUP BY ALL)
    SELECT cell_lat, cell_lon, events,
        (SELECT sum(exp(-pow({distance_km("centre", "used")}, 2) / 800)) FROM used) AS density
    FROM (SELECT *, (cell_lat + 0.5) / 10 AS latitude, (cell_lon + 0.5) / 10 AS longitude
        FROM cells) AS centre"""

EXACT_DISTINCT_EVENTS = f"""
    SELECT level, if(level >= 1, strftime({day("received_at")}, '%Y-%m'), 'all') AS month,
        if(level >= 2, coalesce(properties.net, 'unknown'), 'all') AS net,
        count(DISTINCT id) AS approx_events
    FROM (SELECT *, unnest([0, 1, 2]) AS level FROM feed_features WHERE id IS NOT NULL)
    GROUP BY ALL"""

SORTED_DEPTHS = f"""
    SELECT date_trunc('month', {day()})::DATE AS month, {bucket()} AS mag_bucket,
        list(depth_km ORDER BY depth_km) AS depths
    FROM raw_events WHERE mag IS NOT NULL AND depth_km IS NOT NULL GROUP BY ALL"""
