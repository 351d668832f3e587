"""Warehouse tables stored under a single root directory.

raw/events                 the current version of every event, partitioned by date
raw/stage_events           the latest batch
raw/quarantine             records rejected by the latest lenient load
model/daily_mag_buckets    counts and mean depth per date and magnitude bucket
reports/failed_fetches     every fetch skipped by a load, with the failure reason
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, current_timestamp, isnull
from pyspark.sql.types import StructType

from tremorlake import files
from tremorlake.errors import MissingRequiredFieldError
from tremorlake.operators.filters import in_coverage
from tremorlake.operators.skew import key_bytes
from tremorlake.schema import EVENT, MODEL_TABLE, RAW_TABLE
from tremorlake.scope import Scope
from tremorlake.scratch import MaterializedResult, materialize_to
from tremorlake.tables.catalog import create_namespace
from tremorlake.tables.dated import DATE, DatePartitionedTable
from tremorlake.tables.evolution import conform_to_schema

RAW_NAME = "raw.events"
MODEL_NAME = "model.daily_mag_buckets"


def required_null_counts(schema: StructType = EVENT) -> dict[str, Column]:
    """Build aggregate expressions that count the nulls in each required column.

    The key and event time are required regardless of ``schema``, because upserts depend on them.
    """
    required_columns = {field.name for field in [*EVENT, *schema] if not field.nullable}
    return {f"null_{name}": count_if(isnull(name)) for name in sorted(required_columns)}


def validate_null_counts(metrics: Mapping[str, int]) -> None:
    """Raise if any of the ``required_null_counts`` in ``metrics`` is non-zero."""
    violations = [
        f"{name}={n}"
        for name, n in metrics.items()
        if name.startswith("null_") and n > 0
    ]
    if violations:
        raise MissingRequiredFieldError(
            f"rows lack required values: {', '.join(violations)}"
        )


def validate_required_fields(
    batch_df: DataFrame, schema: StructType = EVENT
) -> DataFrame:
    """Return ``batch_df`` after validating that its required columns contain no nulls."""
    null_counts = [
        count.alias(name) for name, count in required_null_counts(schema).items()
    ]
    validate_null_counts(batch_df.agg(*null_counts).first().asDict())
    return batch_df


class PendingDatesFile:
    """A set of dates persisted in a small file to track pending work across job restarts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def read(self) -> set[date]:
        """Return the pending dates."""
        text = files.read_text(self.spark, self.path)
        return set(map(date.fromisoformat, json.loads(text or "[]")))

    def add(self, dates: Collection[date]) -> None:
        """Add ``dates`` to the pending set."""
        self._write(self.read() | set(dates))

    def discard(self, dates: Collection[date]) -> None:
        """Remove ``dates`` from the pending set."""
        self._write(self.read() - set(dates))

    def _write(self, dates: Collection[date]) -> None:
        files.write_text(self.spark, self.path, json.dumps(sorted(map(str, dates))))


class Warehouse:
    """The raw layer, its staging table and the daily model."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        # The id is a tiebreaker, so rows with equal magnitude and place can be split across files.
        self.raw = DatePartitionedTable(
            spark, f"{self.root}/raw/events", RAW_TABLE, ["mag", "place", "id"]
        )
        self.model = self.model_table("daily_mag_buckets")
        self.stage_path = f"{self.root}/raw/stage_events"
        self.quarantine_path = f"{self.root}/raw/quarantine"
        self.failures_path = f"{self.root}/reports/failed_fetches"
        self._stale = PendingDatesFile(
            spark, f"{self.model.meta_path}/stale_dates.json"
        )

    def model_table(self, name: str) -> DatePartitionedTable:
        """Return a model-layer table with the daily model's schema."""
        path = f"{self.root}/model/{name}"
        return DatePartitionedTable(
            self.spark, path, MODEL_TABLE, ["mag_bucket"], is_summary=True
        )

    def publish(self, repoint: bool = False) -> None:
        """Register the raw and model tables in the session catalog, with their descriptions.

        Entries that point to another warehouse root are only replaced if ``repoint`` is set.
        """
        self.prepare()
        for table, name, description in (
            (self.raw, RAW_NAME, "The current version of every seismic event"),
            (
                self.model,
                MODEL_NAME,
                "Events and their mean depth per date and magnitude bucket",
            ),
        ):
            # Dropping a namespace deletes its directory, so keep it separate from the table data.
            namespace = name.partition(".")[0]
            create_namespace(
                self.spark, namespace, f"{self.root}/namespaces/{namespace}"
            )
            table.publish(name, description, repoint)

    def prepare(self) -> None:
        """Prepare for writes by creating missing tables and completing interrupted rewrites."""
        for table in (self.raw, self.model):
            table.create_if_missing()
            table.recover()

    @property
    def event_schema(self) -> StructType:
        """The expected batch schema: the raw table's schema without the partition column."""
        return StructType([field for field in self.raw.schema if field.name != DATE])

    def stage(
        self, batch_df: DataFrame, keep: Sequence[str] = ()
    ) -> MaterializedResult:
        """Overwrite the staging table with ``batch_df``, then raise if a required value is null.

        Columns outside the event schema are dropped unless listed in ``keep``.
        """
        schema = self.event_schema
        staged = materialize_to(
            conform_to_schema(
                batch_df,
                StructType([*schema, *[batch_df.schema[name] for name in keep]]),
            ),
            self.stage_path,
            id_bytes=key_bytes("id"),
            **required_null_counts(schema),
        )
        validate_null_counts(staged.metrics)
        return staged

    def read_stage(self) -> DataFrame:
        """Read the latest batch from the staging table."""
        return self.spark.read.schema(self.event_schema).parquet(self.stage_path)

    def read_scope(self, scope: Scope) -> DataFrame:
        """Read raw events matching ``scope``, scanning only the partitions in its date range."""
        return self.raw.read_window(*scope.window).filter(in_coverage(scope)).drop(DATE)

    def report_failures(self, failures_df: DataFrame) -> None:
        """Append the ``fetch_id`` and ``reason`` of each failed fetch to ``failed_fetches``."""
        fetch_id = col("fetch_id").cast("long").alias("fetch_id")
        report_df = failures_df.select(
            fetch_id, "reason", current_timestamp().alias("reported_at")
        )
        report_df.write.parquet(self.failures_path, mode="append")

    def failed_fetches(self) -> DataFrame:
        """Read all reported fetch failures. Rows from the same load share a ``reported_at``."""
        paths = [self.failures_path] * files.exists(self.spark, self.failures_path)
        schema_ddl = "fetch_id long, reason string, reported_at timestamp"
        return self.spark.read.schema(schema_ddl).parquet(*paths)

    def stale_dates(self) -> set[date]:
        """Return the dates whose raw data has changed since the model was last built for them."""
        return self._stale.read()

    def mark_stale(self, dates: Collection[date]) -> None:
        """Mark the model as stale for ``dates``. Call this before changing their raw data."""
        self._stale.add(dates)

    def mark_fresh(self, dates: Collection[date]) -> None:
        """Record that the model has been rebuilt for ``dates``."""
        self._stale.discard(dates)
