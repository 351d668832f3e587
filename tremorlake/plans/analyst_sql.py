"""SQL interface for analysts: query warehouse tables by name, with dates as bound parameters."""

from __future__ import annotations

from datetime import date
from importlib import resources

from pyspark.sql import DataFrame

from tremorlake.scope import DEFAULT_SCOPE, parse_date_window
from tremorlake.tables.warehouse import Warehouse

RAW_VIEW = "raw_events"
MODEL_VIEW = "daily_mag_buckets"


def load_saved_statements() -> dict[str, str]:
    """Load the SQL statements bundled with the package, keyed by name."""
    sql_dir = resources.files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }


def register_views(warehouse: Warehouse) -> None:
    """Register temp views of the raw and model tables. Each is a snapshot as of this call."""
    warehouse.raw.read().createOrReplaceTempView(RAW_VIEW)
    warehouse.model.read().createOrReplaceTempView(MODEL_VIEW)


def run_sql(
    warehouse: Warehouse,
    statement: str,
    start: date | str = DEFAULT_SCOPE.start_date,
    end: date | str = DEFAULT_SCOPE.end_date,
) -> DataFrame:
    """Run Spark SQL against the current tables, binding ``:start_date`` and ``:end_date``."""
    start_date, end_date = parse_date_window(start, end)
    register_views(warehouse)
    return warehouse.spark.sql(
        statement, args={"start_date": start_date, "end_date": end_date}
    )
