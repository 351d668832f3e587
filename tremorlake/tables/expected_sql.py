"""DuckDB queries that define the expected results of the table operations."""

from tremorlake.expected_sql import (
    CALIFORNIA_FILTER,
    CATALOG_MODEL,
    VALID_DELIVERIES,
    EVENT_COLUMNS,
    IN_MAY_2018,
    PAGE_ENTRIES,
    latest_versions_sql,
    day,
    upsert_sql,
)

RAW_PARTITIONS = f"""
    SELECT {day()} AS event_date, count(*) AS row_count, min(mag) AS min_mag, max(mag) AS max_mag,
        min(event_time) AS first_time, max(event_time) AS last_time
    FROM raw_events GROUP BY ALL"""

RAW_WITH_DATES = f"SELECT *, {day()} AS event_date FROM raw_events"

RAW_WINDOW = f"{RAW_WITH_DATES} WHERE event_date {IN_MAY_2018}"

RAW_SCOPE = f"FROM raw_events WHERE {day()} {IN_MAY_2018} AND {CALIFORNIA_FILTER}"

BACKLOG_AS_BATCH = f"SELECT {EVENT_COLUMNS} FROM staged_events"

FULL_MODEL = f"FROM {CATALOG_MODEL}"

MODEL_WINDOW = f"{FULL_MODEL} WHERE event_date {IN_MAY_2018}"

MODEL_OUTSIDE_WINDOW = f"{FULL_MODEL} WHERE event_date NOT {IN_MAY_2018}"

RAW_WITH_ADDED_COLUMNS = (
    f"FROM {upsert_sql('raw_events', VALID_DELIVERIES, 'felt', 'tsunami')}"
)

RAW_WITH_WIDENED_GAP = f"""
    WITH usable AS (SELECT {EVENT_COLUMNS}, gap FROM {PAGE_ENTRIES} WHERE reason IS NULL),
        whole AS (FROM usable WHERE gap IS NULL OR gap = floor(gap)),
        fractional AS (FROM usable WHERE gap <> floor(gap)),
        first_load AS {latest_versions_sql("whole", "gap")}
    FROM {upsert_sql("first_load", "fractional", "gap")}"""


def _column_counts_sql(table: str, relation: str, **columns_by_type: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{data_type}' AS data_type,
            {name == "event_date"} AS is_partition, count(*) AS row_count,
            count({name}) AS non_null_count FROM {relation}"""
        for data_type, column_names in columns_by_type.items()
        for name in column_names.split()
    )


_RAW_COLUMN_COUNTS = _column_counts_sql(
    "raw.events",
    f"({RAW_WITH_DATES})",
    string="id place type status",
    timestamp="event_time updated",
    double="mag depth_km latitude longitude",
    date="event_date",
)
_MODEL_COLUMN_COUNTS = _column_counts_sql(
    "model.daily_mag_buckets",
    CATALOG_MODEL,
    date="event_date",
    string="mag_bucket",
    bigint="event_count",
    double="avg_depth_km",
)

# The data dictionary without its descriptions.
COLUMN_COUNTS = f"{_RAW_COLUMN_COUNTS} UNION ALL {_MODEL_COLUMN_COUNTS}"
