"""Detect earthquake swarms by sessionizing each one-degree grid cell in event time.

Spark's session windows require a watermark and cannot count distinct ids, so sessions are stored in
a table. Event time is bucketed into slots the length of the session gap. All events in a cell and
slot belong to the same session, so a high-volume cell can be processed per slot, not per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    explode,
    floor,
    lit,
    sequence,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tremorlake.functions.geo import GRID_CELL, grid_cell, has_position
from tremorlake.functions.times import HOUR_MS
from tremorlake.operators.skew import join_skewed
from tremorlake.scratch import MaterializedResult, save, short_lived
from tremorlake.sources.deliveries import flatten_deliveries
from tremorlake.streaming.job import StreamJob
from tremorlake.streaming.sinks import KeyedTable, StateLog

SESSION_KEY = [*GRID_CELL, "first_time"]

_BYTES_PER_SLOT = 96


class SwarmSessions(StreamJob):
    """Groups events into sessions split by gaps over ``gap_ms``. Late events may merge sessions."""

    SIGHTING_COLUMNS = (
        "cell_lat int, cell_lon int, slot long, id string, "
        "first_time timestamp, last_time timestamp, max_mag double"
    )
    SESSION_COLUMNS = (
        "cell_lat int, cell_lon int, first_time timestamp, last_time timestamp, "
        "events long, max_mag double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_ms: int = 3 * HOUR_MS,
        min_events: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self.gap_ms = gap_ms
        self.min_events = min_events
        self._sightings = StateLog(
            spark, f"{self.folder}/sightings", self.SIGHTING_COLUMNS, "slot"
        )
        self._sessions = KeyedTable(
            spark, f"{self.folder}/sessions", self.SESSION_COLUMNS, SESSION_KEY
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        geolocated = flatten_deliveries(stream).filter(has_position())
        versions = geolocated.select(*grid_cell(), "id", "event_time", "mag")
        return versions.writeStream.foreachBatch(self.apply)

    def apply(self, versions: DataFrame, batch_id: int) -> None:
        """Log a micro-batch and upsert the sessions that it creates, extends or merges."""
        event_summaries = versions.groupBy(
            *GRID_CELL, self._slot("event_time").alias("slot"), "id"
        ).agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.max("mag").alias("max_mag"),
        )
        batch_events = self._sightings.write(batch_id, event_summaries).frame
        with short_lived():
            spans = save(
                self._changed_spans(batch_events, self._sessions.read(before=batch_id)),
                slots=F.sum(self._slot("last_time") - self._slot("first_time") + 1),
                earliest_slot=F.min(self._slot("first_time")),
            )
            superseded_keys = spans.frame.filter(
                "NOT is_new AND first_time > session"
            ).select(*SESSION_KEY)
            self._sessions.upsert(
                self._summarize(spans, batch_id), batch_id, superseded_keys
            )

    def _slot(self, timestamp_column: str) -> Column:
        return floor(unix_millis(timestamp_column) / self.gap_ms)

    def _changed_spans(self, batch_events: DataFrame, sessions: DataFrame) -> DataFrame:
        """Return the spans of new slots and affected stored sessions, with their ``session`` start.

        A cell has at most two spans per slot, so window partition size is bounded by the time range.
        """
        new_spans = batch_events.groupBy(*GRID_CELL, "slot").agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            lit(True).alias("is_new"),
        )
        # The global grid has a fixed number of cells, so this is small enough to broadcast.
        earliest_per_cell = batch_events.groupBy(*GRID_CELL).agg(
            F.min("first_time").alias("earliest")
        )
        stored_spans = (
            sessions.join(broadcast(earliest_per_cell), list(GRID_CELL))
            .filter(unix_millis("last_time") + self.gap_ms >= unix_millis("earliest"))
            .select(*SESSION_KEY, "last_time", lit(False).alias("is_new"))
        )

        cell_window = Window.partitionBy(*GRID_CELL).orderBy("first_time", "is_new")
        previous_end = F.max("last_time").over(
            cell_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        within_gap = (
            unix_millis("first_time") - unix_millis(previous_end) <= self.gap_ms
        )
        return (
            new_spans.drop("slot")
            .unionByName(stored_spans)
            .withColumn("start", when(within_gap, None).otherwise(col("first_time")))
            .withColumn("session", F.max("start").over(cell_window))
            .withColumn(
                "changed",
                F.max("is_new").over(Window.partitionBy(*GRID_CELL, "session")),
            )
            .filter("changed")
            .drop("start", "changed")
        )

    def _summarize(self, spans: MaterializedResult, batch_id: int) -> DataFrame:
        """Recompute the sessions in ``spans`` from all logged events in their slots."""
        covered_slot = explode(
            sequence(self._slot("first_time"), self._slot("last_time"))
        )
        session_slots = spans.frame.select(
            *GRID_CELL, covered_slot.alias("slot"), "session"
        ).distinct()
        estimated_bytes = (spans.metrics["slots"] or 0) * _BYTES_PER_SLOT
        # Parquet min/max statistics let the filter skip files that contain only older slots.
        history = self._sightings.state(before=batch_id + 1)
        history = history.filter(col("slot") >= spans.metrics["earliest_slot"])
        return (
            join_skewed(
                history,
                session_slots,
                [*GRID_CELL, "slot"],
                rows=history.count(),
                other_bytes=estimated_bytes,
            )
            .groupBy(*GRID_CELL, "session")
            .agg(
                F.max("last_time").alias("last_time"),
                count_distinct("id").alias("events"),
                F.max("max_mag").alias("max_mag"),
            )
            .withColumnRenamed("session", "first_time")
        )

    def result(self) -> DataFrame:
        return self._sessions.read().filter(col("events") >= self.min_events)
