"""Measure the latency between an automatic solution and its review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, unix_millis, when
from pyspark.sql.streaming import DataStreamWriter

from tremorlake.functions.text import is_automatic, is_reviewed
from tremorlake.functions.times import WEEK_MS
from tremorlake.operators.running import min_after, with_running_aggregates
from tremorlake.scratch import MaterializedResult, save, short_lived
from tremorlake.sources.deliveries import flatten_deliveries
from tremorlake.streaming.job import StreamJob
from tremorlake.streaming.sinks import (
    KeyedTable,
    StateLog,
    id_summary_metrics,
    filter_state_for_batch,
)


class ReviewLatency(StreamJob):
    """Matches each id's first automatic delivery with the next review within ``max_wait_ms``.

    A late-arriving delivery can change the start time and therefore the matching review, so the
    full status history is retained and each micro-batch recomputes the latency of its ids.
    """

    SIGHTING_COLUMNS = "id string, received_at timestamp, is_review boolean"
    WAIT_COLUMNS = (
        "id string, automatic_at timestamp, reviewed_at timestamp, wait_ms long"
    )

    def __init__(
        self, spark: SparkSession, folder: str, max_wait_ms: int = WEEK_MS
    ) -> None:
        super().__init__(spark, folder)
        self.patience_ms = max_wait_ms
        self._sightings = StateLog(
            spark, f"{self.folder}/sightings", self.SIGHTING_COLUMNS, "id"
        )
        self._waits = KeyedTable(
            spark, f"{self.folder}/waits", self.WAIT_COLUMNS, ["id"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        status = col("status")
        status_records = (
            flatten_deliveries(stream, "received_at")
            .filter(is_automatic(status) | is_reviewed(status))
            .select("id", "received_at", is_reviewed(status).alias("is_review"))
        )
        return status_records.writeStream.foreachBatch(self.apply)

    def apply(self, status_records: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the state log and upsert the review latency of its ids."""
        batch = self._sightings.write(
            batch_id, status_records.distinct(), **id_summary_metrics()
        )
        with short_lived():
            history = save(
                filter_state_for_batch(
                    self._sightings.state(before=batch_id + 1), batch
                )
            )
            self._waits.upsert(self._first_waits(history, batch_id), batch_id)

    def _first_waits(self, history: MaterializedResult, batch_id: int) -> DataFrame:
        """Compute the latency of each id in this batch with an automatic record in ``history``."""
        with_next_review = with_running_aggregates(
            history.frame,
            ["id"],
            ["received_at", "is_review", "batch_id"],
            rows=history.rows,
            next_review=min_after(when(col("is_review"), col("received_at"))),
        )
        automatic_record = when(~col("is_review"), struct("received_at", "next_review"))
        wait_ms = unix_millis("first.next_review") - unix_millis("first.received_at")
        within_max_wait = wait_ms <= self.patience_ms
        return (
            with_next_review.groupBy("id")
            .agg(
                F.min(automatic_record).alias("first"),
                F.max("batch_id").alias("last_batch"),
            )
            .filter(isnotnull("first") & (col("last_batch") == batch_id))
            .select(
                "id",
                col("first.received_at").alias("automatic_at"),
                when(within_max_wait, col("first.next_review")).alias("reviewed_at"),
                when(within_max_wait, wait_ms).alias("wait_ms"),
            )
        )

    def result(self) -> DataFrame:
        return self._waits.read()
