"""DuckDB reference queries that define the expected result of each load step."""

from tremorlake.expected_sql import IN_MAY_2018, upsert_changes_sql, day

_CHANGES = upsert_changes_sql("raw_events", "staged_events")

EVENTS_IN_WINDOW = f"FROM raw_events WHERE {day()} {IN_MAY_2018}"

EVENTS_ABOVE_FLOOR = "FROM raw_events WHERE mag >= 3.0"

EVENTS_IN_BOX = """
    FROM raw_events WHERE latitude BETWEEN 32 AND 42 AND longitude BETWEEN -125 AND -114"""

EVENTS_WITH_MAGNITUDE = "FROM raw_events WHERE mag IS NOT NULL"

REPLACING_VERSIONS = f"FROM {_CHANGES} SEMI JOIN raw_events USING (id)"

INSERTED_VERSIONS = f"FROM {_CHANGES} ANTI JOIN raw_events USING (id)"

AFFECTED_COUNT = f"SELECT count(*) AS affected FROM {_CHANGES}"
