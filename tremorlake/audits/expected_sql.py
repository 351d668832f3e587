"""DuckDB SQL that computes the expected results of the audits."""

from tremorlake.expected_sql import (
    CALIFORNIA_FILTER,
    CATALOG_MODEL,
    VALID_DELIVERIES,
    EVENT_COLUMNS,
    IN_MAY_2018,
    MERGED_BACKLOG,
    PAGE_ENTRIES,
    PAGES,
    latest_versions_sql,
    bucket,
    day,
    daily_model_sql,
)

_COLUMN_NAMES = EVENT_COLUMNS.split(", ")
_DOUBLE_COLUMNS = ("mag", "depth_km", "latitude", "longitude")
_STRING_COLUMNS = ("id", "place", "type", "status")
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(old.{n} IS DISTINCT FROM new.{n}, '{n}', NULL)" for n in _COLUMN_NAMES
)
_VERSIONED_DELIVERIES = f"(FROM {VALID_DELIVERIES} WHERE updated IS NOT NULL)"


def _model_as_of(as_of: str) -> str:
    source_sql = (
        f"(FROM {VALID_DELIVERIES} WHERE {day('received_at')} < DATE '{as_of}')"
    )
    return f"SELECT DATE '{as_of}' AS as_of, * FROM {daily_model_sql(latest_versions_sql(source_sql))}"


def _column_profile_sql(name: str) -> str:
    num_fractional = (
        f"count(*) FILTER ({name} <> floor({name}))"
        if name in _DOUBLE_COLUMNS
        else "NULL"
    )
    max_length = f"max(length({name}))" if name in _STRING_COLUMNS else "NULL"
    return f"""SELECT date_trunc('month', {day()})::DATE AS month, '{name}' AS column_name,
        count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count, ({num_fractional})::BIGINT AS fractional_count,
        ({max_length})::INTEGER AS max_length FROM raw_events GROUP BY 1"""


PAGING_FINDINGS = f"""
    WITH kept AS (FROM {PAGES} WHERE features IS NOT NULL QUALIFY row_number() OVER (
            PARTITION BY fetch_id, page_offset ORDER BY fetched_at DESC, page_id DESC) = 1),
        repeats AS (SELECT fetch_id, id FROM {PAGE_ENTRIES} SEMI JOIN kept USING (page_id)
            WHERE id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT page_id) > 1),
        lost AS (SELECT fetch_id, 1 FROM feed_pages
            UNION SELECT fetch_id, page_offset + page_limit FROM kept
                WHERE len(features) >= page_limit
            EXCEPT SELECT fetch_id, page_offset FROM kept)
    SELECT *, missing_pages = 0 AS complete
    FROM (SELECT fetch_id,
            (SELECT count(*) FROM kept WHERE kept.fetch_id = f.fetch_id) AS pages,
            (SELECT coalesce(sum(len(features)), 0) FROM kept
                WHERE kept.fetch_id = f.fetch_id)::BIGINT AS features,
            (SELECT count(*) FROM repeats WHERE repeats.fetch_id = f.fetch_id) AS repeated_ids,
            (SELECT count(*) FROM lost WHERE lost.fetch_id = f.fetch_id) AS missing_pages
        FROM (SELECT DISTINCT fetch_id FROM feed_pages) AS f)"""

PROPERTY_TYPES = f"""
    SELECT property,
        CASE coalesce(json_type(value), 'NULL')
            WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            ELSE if(value::DOUBLE = floor(value::DOUBLE), 'integer', 'fraction') END AS kind,
        count(*) AS occurrences, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
        property IN ('time', 'updated', 'mag', 'place', 'type', 'status') AS captured
    FROM (SELECT fetched_at, unnest(map_keys(pairs)) AS property, unnest(map_values(pairs)) AS value
        FROM (SELECT fetched_at, (feature -> '$.properties')::MAP(VARCHAR, JSON) AS pairs
            FROM {PAGE_ENTRIES}))
    GROUP BY ALL"""

MERGE_PREVIEW = f"""
    SELECT id, staged_rows,
        CASE WHEN old.event_time IS NULL THEN 'insert'
            WHEN old.updated IS NULL OR new.updated IS NULL THEN 'skip_unversioned'
            WHEN new.updated > old.updated THEN 'update'
            WHEN new.updated = old.updated THEN 'skip_same' ELSE 'skip_older' END AS action,
        {day("old.event_time")} AS stored_date, {day("new.event_time")} AS staged_date,
        if(action = 'update', concat_ws(',', {_CHANGED_COLUMN_EXPRS}), NULL) AS changed_columns
    FROM {latest_versions_sql("staged_events")} AS new
    JOIN (SELECT id, count(*) AS staged_rows FROM staged_events GROUP BY id) USING (id)
    LEFT JOIN raw_events AS old USING (id)"""

STALE_MODEL_ROWS = f"""
    SELECT event_date, mag_bucket, coalesce(old.event_count, 0) AS stored_count,
        coalesce(new.event_count, 0) AS true_count, old.avg_depth_km AS stored_avg_km,
        new.avg_depth_km AS true_avg_km
    FROM {CATALOG_MODEL} AS old
    FULL JOIN {daily_model_sql(MERGED_BACKLOG)} AS new USING (event_date, mag_bucket)
    WHERE event_date NOT {IN_MAY_2018}
        AND (stored_count <> true_count OR stored_avg_km IS DISTINCT FROM true_avg_km)"""

RECONCILIATION = f"""
    SELECT {day("coalesce(old.event_time, new.event_time)")} AS event_date,
        CASE WHEN old.id IS NULL THEN 'missing' WHEN new.id IS NULL THEN 'unseen'
            WHEN concat({_CHANGED_COLUMN_EXPRS}) = '' THEN 'equal'
            WHEN new.updated > old.updated THEN 'outdated'
            WHEN new.updated < old.updated THEN 'ahead' ELSE 'stuck' END AS state,
        count(*) AS events,
        count(*) FILTER (new.id IS NOT NULL AND old.covered AND new.covered IS NOT TRUE)
            AS left_scope
    FROM (SELECT *, {CALIFORNIA_FILTER} AS covered FROM raw_events) AS old
    FULL JOIN (SELECT *, {CALIFORNIA_FILTER} AS covered FROM {latest_versions_sql(VALID_DELIVERIES)}) AS new
        ON old.id = new.id
    GROUP BY ALL"""

GAPS = f"""
    SELECT gap_start, gap_end, (gap_end - gap_start + 1)::INTEGER AS days,
        (SELECT count(DISTINCT id) FROM {VALID_DELIVERIES}
            WHERE {day()} BETWEEN gap_start AND gap_end) AS feed_events
    FROM (SELECT lag(loaded) OVER (ORDER BY loaded) + 1 AS gap_start, loaded - 1 AS gap_end
        FROM (SELECT DISTINCT {day()} AS loaded FROM raw_events))
    WHERE gap_start <= gap_end"""

VERSION_HISTORY = f"""
    SELECT id, row_number() OVER in_order AS version_number, updated AS valid_from,
        lead(updated) OVER in_order AS valid_to, valid_to IS NULL AS is_current,
        event_time, mag, place, status, deliveries
    FROM (SELECT *, count(*) OVER (PARTITION BY id, updated) AS deliveries FROM {_VERSIONED_DELIVERIES}
        QUALIFY row_number() OVER (PARTITION BY id, updated ORDER BY received_at, delivery_id) = 1)
    WINDOW in_order AS (PARTITION BY id ORDER BY updated)"""

MODELS_AS_OF = " UNION ALL ".join(
    map(_model_as_of, ("2018-05-15", "2018-06-01", "2018-07-01"))
)

BUCKET_TRANSITIONS = f"""
    SELECT {bucket("versions[1].mag")} AS first_bucket, {bucket("versions[-1].mag")} AS last_bucket,
        count(*) AS events, count(*) FILTER (versions[1].day <> versions[-1].day) AS moved_day,
        avg(abs(versions[1].mag - versions[-1].mag)) AS mean_abs_change
    FROM (SELECT list(struct_pack(mag, day := {day()}) ORDER BY updated, delivery_id) AS versions
        FROM {_VERSIONED_DELIVERIES} GROUP BY id)
    GROUP BY ALL"""

PUBLICATION_LAGS = f"""
    SELECT DISTINCT net, lag_days, count(*) OVER (PARTITION BY net, lag_days) AS versions,
        cume_dist() OVER (PARTITION BY net ORDER BY lag_days) AS cumulative_share
    FROM (SELECT DISTINCT id, net, event_time, updated,
        ({day("updated")} - {day()})::INTEGER AS lag_days FROM {_VERSIONED_DELIVERIES})"""

COLUMN_PROFILES = " UNION ALL ".join(map(_column_profile_sql, _COLUMN_NAMES))
