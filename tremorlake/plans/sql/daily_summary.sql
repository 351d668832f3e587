-- Per date: its events, the count-weighted mean of its buckets' depths, and the events of the
-- last seven dates that have any. Decimal arithmetic keeps rounding ties exact.
SELECT
    event_date,
    sum(event_count) AS total_events,
    round(
        sum(avg_depth_km::DECIMAL(18, 2) * event_count)::DECIMAL(26, 2) / sum(event_count), 2
    )::DOUBLE AS depth_weighted_avg_km,
    sum(sum(event_count)) OVER (ORDER BY event_date ROWS 6 PRECEDING) AS rolling_7d_events
FROM daily_mag_buckets
WHERE event_date BETWEEN :start_date AND :end_date
GROUP BY event_date
ORDER BY event_date
