"""DuckDB reference queries that define the expected output of the load jobs."""

from tremorlake.expected_sql import (
    CALIFORNIA_FILTER,
    CATALOG_MODEL,
    VALID_DELIVERIES,
    EVENT_COLUMNS,
    IN_MAY_2018,
    MEETS_SCOPE,
    MERGED_BACKLOG,
    PAGE_ENTRIES,
    PAGES,
    REJECTS,
    VALID_SCOPES,
    sequential_changes_sql,
    latest_versions_sql,
    upsert_changes_sql,
    day,
    fetched,
    upsert_sql,
    daily_model_sql,
    rounded,
)


def _load_cte(condition: str) -> str:
    return f"WITH batch AS {fetched(condition)}, loaded AS {upsert_sql('raw_events', 'batch')}"


_DEFAULT_LOAD = _load_cte(f"{day()} {IN_MAY_2018} AND {CALIFORNIA_FILTER}")
_HAWAII = f"""{day()} BETWEEN DATE '2020-01-01' AND DATE '2020-01-31' AND mag >= 2.5
    AND latitude BETWEEN 18 AND 23 AND longitude BETWEEN -160 AND -154"""
_ONE_DAY = "= DATE '2018-05-14'"
_LAST_INTERVAL = "BETWEEN DATE '2018-05-31' AND DATE '2018-06-01'"
_ALL_INTERVALS = "BETWEEN DATE '2018-05-01' AND DATE '2018-06-01'"
_BACKFILLED = f"""IN (SELECT unnest([missing, missing + 1])
    FROM (SELECT {day()} AS missing FROM {VALID_DELIVERIES} EXCEPT SELECT {day()} FROM raw_events))"""
_BEST_VERSIONS_PER_BATCH = f"""(SELECT *, dense_rank() OVER (ORDER BY batch_id) AS turn
    FROM {latest_versions_sql("staged_events", per="id, batch_id")})"""

MODEL_AFTER_RUN = f"""{_DEFAULT_LOAD}
    FROM {daily_model_sql("loaded")} WHERE event_date {IN_MAY_2018} AND EXISTS (FROM batch)"""

RERUN_COUNTS = f"""{_DEFAULT_LOAD}
    SELECT run_number, (SELECT count(*) FROM batch) AS fetched,
        (SELECT count(DISTINCT id) FROM batch) AS staged_ids,
        CASE run_number WHEN 1 THEN (SELECT count(*) FROM {upsert_changes_sql("raw_events", "batch")})
            ELSE (SELECT count(*) FROM {upsert_changes_sql("loaded", "batch")}) END AS affected,
        (SELECT count(*) FROM loaded) AS raw_total,
        (SELECT count(*) FROM {daily_model_sql("loaded")}
            WHERE event_date {IN_MAY_2018} AND EXISTS (FROM batch)) AS model_total
    FROM (VALUES (1), (2)) AS runs (run_number)"""

FIRST_RUN_COUNTS = f"""{_DEFAULT_LOAD}
    SELECT count(*) AS fetched, count(*) AS staged, count(DISTINCT id) AS raw_total,
        (SELECT count(*) FROM {daily_model_sql(latest_versions_sql("batch"))}) AS model_total
    FROM batch"""

MODEL_AFTER_ONE_DAY = f"""{_load_cte(f"{day()} {_ONE_DAY} AND {CALIFORNIA_FILTER}")}
    FROM {daily_model_sql("loaded")} WHERE event_date {_ONE_DAY}
    UNION ALL FROM {CATALOG_MODEL} WHERE NOT event_date {_ONE_DAY}"""

RAW_AFTER_OTHER_REGION = (
    f"{_load_cte(_HAWAII)} SELECT *, {day()} AS event_date FROM loaded"
)

RAW_AFTER_RESET = f"""{_DEFAULT_LOAD}
    SELECT *, {day()} AS event_date FROM (
        SELECT {EVENT_COLUMNS} FROM {latest_versions_sql("batch")}
        UNION ALL FROM raw_events WHERE NOT EXISTS (FROM batch))"""

MODEL_AFTER_INTERVAL = f"""{_load_cte(f"{day()} {_LAST_INTERVAL} AND {CALIFORNIA_FILTER}")}
    FROM {daily_model_sql("loaded")} WHERE event_date {_LAST_INTERVAL}"""

INTERVAL_COUNTS = f"""{_load_cte(f"{day()} {_ALL_INTERVALS} AND {CALIFORNIA_FILTER}")}
    SELECT interval_start,
        (SELECT count(*) FROM batch WHERE {day()} - interval_start IN (0, 1)) AS fetched,
        (SELECT count(mag) FROM loaded WHERE {day()} - interval_start IN (0, 1)) AS model_events
    FROM (SELECT DATE '2018-05-01' + range::INTEGER AS interval_start FROM range(31))"""

MODEL_AFTER_BACKFILL = f"""{_load_cte(f"{day()} {_BACKFILLED} AND {CALIFORNIA_FILTER}")}
    FROM {daily_model_sql("loaded")} WHERE event_date {_BACKFILLED}"""

DAILY_SUMMARY_AFTER_MERGE = f"""
    SELECT *, (sum(total_events) OVER (ORDER BY event_date ROWS 6 PRECEDING))::BIGINT
        AS rolling_7d_events
    FROM (SELECT event_date, sum(event_count)::BIGINT AS total_events,
            {rounded("sum(event_count * avg_depth_km) / total_events", 2)} AS depth_weighted_avg_km
        FROM {daily_model_sql(MERGED_BACKLOG)} WHERE event_date {IN_MAY_2018} GROUP BY event_date)"""

RUN_OUTCOMES = f"""
    WITH hits AS (SELECT run_id, resets, id, updated
            FROM {latest_versions_sql(VALID_DELIVERIES)} JOIN {VALID_SCOPES} ON {MEETS_SCOPE}),
        runs AS (SELECT run_id,
            (SELECT max(h.run_id) FROM hits AS h WHERE resets AND h.run_id <= r.run_id) AS reset_at
            FROM run_scopes AS r),
        held AS (SELECT r.run_id, id, updated FROM runs AS r JOIN hits AS h
                ON h.run_id < r.run_id AND h.run_id >= coalesce(reset_at, h.run_id)
            UNION ALL SELECT run_id, id, updated FROM runs JOIN raw_events ON reset_at IS NULL)
    SELECT run_id,
        CASE WHEN run_id NOT IN (SELECT run_id FROM {VALID_SCOPES}) THEN 'invalid'
            WHEN run_id IN (SELECT run_id FROM hits) THEN 'loaded' ELSE 'empty' END AS outcome,
        (SELECT count(*) FROM hits AS h WHERE h.run_id = r.run_id) AS fetched,
        (SELECT count(*) FROM hits AS h WHERE h.run_id = r.run_id AND NOT EXISTS (
            FROM held WHERE held.run_id = h.run_id AND held.id = h.id
                AND (h.updated > held.updated) IS NOT TRUE)) AS affected,
        (SELECT count(DISTINCT id)
            FROM (SELECT run_id, id FROM held UNION ALL SELECT run_id, id FROM hits) AS kept
            WHERE kept.run_id = r.run_id) AS raw_total
    FROM runs AS r"""

RAW_AFTER_MERGE = f"SELECT *, {day()} AS event_date FROM {MERGED_BACKLOG}"

BATCH_COUNTS = f"""
    WITH effects AS (SELECT batch_id,
            id NOT IN (SELECT id FROM raw_events) AND turn = min(turn) OVER (PARTITION BY id)
                AS is_insert
        FROM {sequential_changes_sql(_BEST_VERSIONS_PER_BATCH)})
    SELECT batch_id, staged_rows,
        (SELECT count(*) FROM effects AS e WHERE e.batch_id = b.batch_id AND is_insert) AS inserted,
        (SELECT count(*) FROM effects AS e WHERE e.batch_id = b.batch_id AND NOT is_insert)
            AS replaced,
        (SELECT count(*) FROM effects AS e WHERE e.batch_id <= b.batch_id AND is_insert)
            + (SELECT count(*) FROM raw_events) AS raw_total
    FROM (SELECT batch_id, count(*) AS staged_rows FROM staged_events GROUP BY ALL) AS b"""

MODEL_AFTER_WINDOW_REBUILD = f"""
    FROM {daily_model_sql(MERGED_BACKLOG)} WHERE event_date {IN_MAY_2018}
    UNION ALL FROM {CATALOG_MODEL} WHERE event_date NOT {IN_MAY_2018}"""

MODEL_AFTER_REFRESH = f"""
    WITH changed AS {upsert_changes_sql("raw_events", "staged_events")}
    SELECT *, event_date IN (SELECT {day()} FROM changed
        UNION SELECT {day()} FROM raw_events SEMI JOIN changed USING (id)) AS refreshed
    FROM {daily_model_sql(MERGED_BACKLOG)}"""

QUARANTINED = f"FROM {REJECTS}"

MODEL_AFTER_WITHDRAWALS = f"""
    WITH log AS (SELECT id, properties.updated AS ms,
                coalesce(lower(properties.status) = 'deleted', false) AS is_deletion
            FROM (FROM feed_features UNION ALL FROM feed_deletions)),
        standing AS (FROM log AS d WHERE is_deletion AND NOT EXISTS (
            FROM log AS l WHERE l.id = d.id AND NOT l.is_deletion AND l.ms >= d.ms)),
        remaining AS (FROM raw_events AS r WHERE NOT EXISTS (
            FROM standing AS s WHERE s.id = r.id AND s.ms > epoch_ms(r.updated)))
    FROM {daily_model_sql("remaining")}"""

RETRIED_FETCHES = f"""
    WITH RECURSIVE saved AS (SELECT fetch_id, page_offset, page_limit, len(features) AS entries,
                CASE WHEN features IS NULL OR page_limit < 1 THEN 'bad_page'
                    WHEN page_id IN (SELECT page_id FROM {REJECTS}) THEN 'bad_feature'
                    WHEN entries < page_limit THEN 'complete' ELSE 'open' END AS state,
                row_number() OVER (same ORDER BY fetched_at, page_id) AS turn,
                count(*) OVER same AS turns
            FROM {PAGES} WINDOW same AS (PARTITION BY fetch_id, page_offset)),
        walk (fetch_id, attempt, asked, upcoming, total, state) AS (
            SELECT DISTINCT fetch_id, attempt, 0::BIGINT, 1::BIGINT, 0::BIGINT, 'open'
            FROM feed_pages, range(1, 4) AS attempts(attempt)
            UNION ALL SELECT w.fetch_id, attempt, upcoming, upcoming + page_limit, total + entries,
                coalesce(s.state, 'no_response')
            FROM walk AS w LEFT JOIN saved AS s ON s.fetch_id = w.fetch_id
                AND page_offset = upcoming AND turn = least(attempt, turns)
            WHERE w.state = 'open'),
        made AS (FROM walk WHERE state <> 'open' QUALIFY attempt <= coalesce(
            min(attempt) FILTER (state = 'complete') OVER (PARTITION BY fetch_id), 3))
    SELECT fetch_id, max(attempt)::INTEGER AS attempts,
        CASE sign(max(total) FILTER (state = 'complete'))
            WHEN 1 THEN 'loaded' WHEN 0 THEN 'empty' ELSE 'failed' END AS outcome,
        coalesce(max(total) FILTER (state = 'complete'), 0) AS fetched,
        arg_max(asked, attempt) FILTER (state <> 'complete') AS failed_offset,
        arg_max(state, attempt) FILTER (state <> 'complete') AS reason
    FROM made GROUP BY fetch_id"""

GAP_AFTER_EACH_MONTH = f"""
    WITH fetches AS (SELECT *, dense_rank() OVER (ORDER BY load_month) AS turn,
                fetch_id IN (SELECT fetch_id FROM {REJECTS}) AS has_failed
            FROM (SELECT fetch_id, date_trunc('month', min({day("fetched_at")}))::DATE AS load_month
                FROM feed_pages GROUP BY fetch_id)),
        sent AS (FROM {PAGE_ENTRIES} JOIN fetches USING (fetch_id) WHERE NOT has_failed),
        taken AS {sequential_changes_sql(latest_versions_sql("sent", "gap", per="id, turn"))},
        months AS (SELECT load_month, turn, count(*) FILTER (has_failed) AS failed_fetches
            FROM fetches GROUP BY ALL),
        held AS (SELECT m.turn, id, last(gap ORDER BY t.turn) AS gap,
                id NOT IN (SELECT id FROM raw_events) AS is_new
            FROM months AS m JOIN taken AS t ON t.turn <= m.turn GROUP BY m.turn, id)
    SELECT load_month, failed_fetches,
        if(turn >= (SELECT min(turn) FROM sent WHERE gap <> floor(gap) OR abs(gap) >= 2 ** 63),
            'double', 'bigint') AS gap_type,
        (SELECT count(*) FROM raw_events) + count(*) FILTER (is_new) AS raw_total,
        count(gap) AS gap_rows, coalesce(sum(gap), 0) AS gap_sum
    FROM months LEFT JOIN held USING (turn) GROUP BY load_month, failed_fetches, turn"""
