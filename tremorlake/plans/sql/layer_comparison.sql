-- Per date: the events in raw, those of them with a magnitude, and those that the model counts.
-- The last two differ only where the model is due for a rebuild.
WITH stored AS (
    SELECT event_date, count(*) AS raw_events, count(mag) AS with_magnitude
    FROM raw_events
    WHERE event_date BETWEEN :start_date AND :end_date
    GROUP BY event_date
),
modelled AS (
    SELECT event_date, sum(event_count) AS model_events
    FROM daily_mag_buckets
    WHERE event_date BETWEEN :start_date AND :end_date
    GROUP BY event_date
)
SELECT
    event_date,
    coalesce(raw_events, 0) AS raw_events,
    coalesce(with_magnitude, 0) AS with_magnitude,
    coalesce(model_events, 0) AS model_events
FROM stored FULL JOIN modelled USING (event_date)
ORDER BY event_date
