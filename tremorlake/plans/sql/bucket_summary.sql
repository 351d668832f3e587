-- Per magnitude bucket: its events, its active days and its percentage of the window's events.
FROM daily_mag_buckets
|> WHERE event_date BETWEEN :start_date AND :end_date
|> AGGREGATE sum(event_count) AS events, count(DISTINCT event_date) AS days_present
   GROUP BY mag_bucket
|> EXTEND round(events * 100.0 / sum(events) OVER (), 1)::DOUBLE AS pct_of_all_events
|> ORDER BY events DESC, mag_bucket
