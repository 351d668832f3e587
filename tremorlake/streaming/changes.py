"""Streaming jobs that track changes to each event, applying deliveries in arrival order.

State is a log of accepted deliveries, compacted to the current version of each id. Each
micro-batch is compared with it using running aggregates. Unlike a stateful Python function, this
runs in the JVM and avoids sending all deliveries for a hot key to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tremorlake.functions.measures import TOP_BUCKET_FROM
from tremorlake.functions.times import utc_date
from tremorlake.operators.upsert import (
    INSERT,
    UPDATE,
    accepted_versions,
    latest_versions,
)
from tremorlake.scratch import save, short_lived
from tremorlake.sources.deliveries import flatten_deliveries
from tremorlake.streaming.job import StreamJob
from tremorlake.streaming.sinks import (
    BatchLog,
    StateLog,
    id_summary_metrics,
    filter_state_for_batch,
)

ARRIVAL_ORDER = ["received_us", "delivery_id"]


def _flatten_with_arrival_order(stream: DataFrame) -> DataFrame:
    received_us = unix_micros("received_at").alias("received_us")
    return flatten_deliveries(stream, received_us, "delivery_id")


def _filter_accepted_deliveries(state: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return deliveries that insert or update an event, given prior versions in ``state``."""
    candidates = save(deliveries.distinct(), **id_summary_metrics())
    current_versions = latest_versions(filter_state_for_batch(state, candidates))
    return accepted_versions(
        current_versions, candidates.frame, ARRIVAL_ORDER, rows=candidates.rows
    )


class ChangeFeed(StreamJob):
    """Logs the inserts and updates deliveries make to ``catalog``, with before and after values.

    ``catalog`` is the initial state and must not change for the lifetime of the job's folder.
    """

    COLUMNS = (
        "delivery_id long, id string, action string, old_date date, new_date date, "
        "old_mag double, new_mag double, updated timestamp"
    )

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame) -> None:
        super().__init__(spark, folder)
        self.catalog = catalog
        self._changes = StateLog(
            spark, f"{self.folder}/changes", self.COLUMNS, "id", latest_versions
        )

    @staticmethod
    def _tracked(events: DataFrame, *passthrough_columns: str) -> DataFrame:
        new_date = utc_date("event_time").alias("new_date")
        new_mag = col("mag").alias("new_mag")
        return events.select(*passthrough_columns, "id", "updated", new_date, new_mag)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._tracked(
            _flatten_with_arrival_order(stream), *ARRIVAL_ORDER
        ).writeStream.foreachBatch(self.apply)

    def apply(self, deliveries: DataFrame, batch_id: int) -> None:
        """Append the changes from one micro-batch."""
        initial_state = self._tracked(self.catalog)
        state = initial_state.unionByName(
            self._changes.state(before=batch_id).select(*initial_state.columns)
        )
        with short_lived():
            changes = _filter_accepted_deliveries(state, deliveries).select(
                "delivery_id",
                "id",
                when(isnull("previous"), INSERT).otherwise(UPDATE).alias("action"),
                col("previous.new_date").alias("old_date"),
                "new_date",
                col("previous.new_mag").alias("old_mag"),
                "new_mag",
                "updated",
            )
            self._changes.write(batch_id, changes)

    def result(self) -> DataFrame:
        return self._changes.read().drop("updated", "batch_id")


class StrongEventAlerts(StreamJob):
    """Raises an alert when a magnitude reaches ``threshold``, and withdraws it if it falls below.

    Deliveries without a magnitude or a publication time cannot be evaluated and are skipped.
    """

    VERSION_COLUMNS = (
        "delivery_id long, id string, action string, received_at timestamp, mag double, "
        "updated timestamp"
    )
    ALERT_COLUMNS = (
        "delivery_id long, id string, action string, received_at timestamp, mag double"
    )

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = TOP_BUCKET_FROM
    ) -> None:
        super().__init__(spark, folder)
        self.threshold = threshold
        self._versions = StateLog(
            spark,
            f"{self.folder}/versions",
            self.VERSION_COLUMNS,
            "id",
            latest_versions,
        )
        self._alerts = BatchLog(spark, f"{self.folder}/alerts", self.ALERT_COLUMNS)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_deliveries = (
            _flatten_with_arrival_order(stream)
            .select(*ARRIVAL_ORDER, "id", "updated", "mag")
            .dropna()
        )
        return valid_deliveries.writeStream.foreachBatch(self.apply)

    def apply(self, deliveries: DataFrame, batch_id: int) -> None:
        """Append the alerts raised or withdrawn in one micro-batch."""
        is_strong = col("mag") >= self.threshold
        was_strong = coalesce(col("previous.mag") >= self.threshold, lit(False))
        action = when(
            is_strong != was_strong, when(is_strong, "raised").otherwise("withdrawn")
        )
        state = self._versions.state(before=batch_id).select("id", "updated", "mag")
        with short_lived():
            versions = _filter_accepted_deliveries(state, deliveries).select(
                "delivery_id",
                "id",
                action.alias("action"),
                timestamp_micros("received_us").alias("received_at"),
                "mag",
                "updated",
            )
            written_versions = self._versions.write(batch_id, versions).frame
        self._alerts.write(
            batch_id, written_versions.filter(isnotnull("action")).drop("updated")
        )

    def result(self) -> DataFrame:
        return self._alerts.read().drop("batch_id")
