"""Incrementally update the raw table and the daily model from a stream of landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import DataStreamWriter

from tremorlake.operators.filters import in_coverage
from tremorlake.plans.merge import merge_batch
from tremorlake.plans.rebuild import refresh_stale_dates
from tremorlake.schema import SAVED_PAGE
from tremorlake.scope import DEFAULT_SCOPE, Scope
from tremorlake.scratch import short_lived
from tremorlake.session import MAX_BATCH_BYTES, create_file_stream_reader, clone_session
from tremorlake.sources.pages import PAGE_READER_SETTINGS, read_events
from tremorlake.streaming.job import StreamJob
from tremorlake.streaming.sinks import BatchLog
from tremorlake.tables.evolution import widen_columns_for_batch
from tremorlake.tables.warehouse import Warehouse


class PageIngest(StreamJob):
    """Upserts events in ``area``, regardless of date, as if pages were applied in arrival order.

    The raw table serves as the state. Micro-batches are idempotent, and stale dates are recorded
    in the warehouse before the raw table changes, so the job can recover from a crash at any point.
    """

    input_schema = SAVED_PAGE
    arrival_column = "fetched_at"

    def __init__(self, warehouse: Warehouse, area: Scope = DEFAULT_SCOPE) -> None:
        super().__init__(warehouse.spark, f"{warehouse.root}/streams/page_ingest")
        self.warehouse = warehouse
        self.area = area
        self._skipped = BatchLog(
            self.spark, f"{self.folder}/skipped_pages", "page_id long, reason string"
        )

    def landed(
        self, landing_folder: str, max_bytes: int | None = MAX_BATCH_BYTES
    ) -> DataFrame:
        reader = create_file_stream_reader(
            clone_session(self.spark, PAGE_READER_SETTINGS), max_bytes
        )
        return reader.schema(self.input_schema).parquet(landing_folder)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.apply)

    def apply(self, pages: DataFrame, batch_id: int) -> None:
        """Load one micro-batch, and rebuild the old and new dates of the events that changed."""
        self.warehouse.raw.recover()
        with short_lived():
            fetch_result = read_events(
                pages.withColumn("fetched_us", unix_micros("fetched_at")),
                in_coverage(self.area),
                self.warehouse.event_schema,
                unit="page_id",
                carry=["fetched_us"],
            )
            self._skipped.write(batch_id, fetch_result.failed)
            if fetch_result.count:
                widen_columns_for_batch(self.warehouse.raw, fetch_result.events)
                merge_batch(
                    self.warehouse,
                    fetch_result.events,
                    arrival=["fetched_us", "page_id"],
                )
        refresh_stale_dates(self.warehouse)

    def skipped_pages(self) -> DataFrame:
        """Return the pages skipped for being malformed or containing a malformed feature."""
        return self._skipped.read()

    def result(self) -> DataFrame:
        return self.warehouse.model.read()
