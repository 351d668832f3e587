"""Update the raw table and the daily model from a delivery stream that includes deletions.

A plain upsert would reinsert a withdrawn event whenever the feed redelivers an old version of it.
This job stores the latest deletion of each id as a tombstone and filters out older versions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from tremorlake.operators.skew import join_skewed, key_bytes
from tremorlake.plans.merge import merge_batch
from tremorlake.plans.rebuild import refresh_stale_dates
from tremorlake.plans.withdrawals import (
    find_withdrawn,
    is_deletion,
    is_withdrawn,
    remove_events,
)
from tremorlake.scratch import MaterializedResult, save, short_lived
from tremorlake.sources.deliveries import flatten_deliveries
from tremorlake.streaming.changes import ARRIVAL_ORDER
from tremorlake.streaming.job import StreamJob
from tremorlake.streaming.sinks import (
    StateLog,
    id_summary_metrics,
    filter_state_for_batch,
)
from tremorlake.tables.warehouse import Warehouse


def _latest(deletions: DataFrame) -> DataFrame:
    max_exprs = [F.max(name).alias(name) for name in deletions.columns if name != "id"]
    return deletions.groupBy("id").agg(*max_exprs)


class DeliveryIngest(StreamJob):
    """Upserts non-deleted versions in arrival order and removes events superseded by a deletion.

    A deletion applies only to strictly older versions, so the feed can republish an event, and
    stored rows without a version are retained. A deletion requires only an id and a version. Other
    deliveries are skipped if they are malformed or have no version to compare with a deletion. Any
    columns added to the raw table must be present in the deliveries' properties.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, f"{warehouse.root}/streams/delivery_ingest")
        self.warehouse = warehouse
        self._deletions = StateLog(
            self.spark,
            f"{self.folder}/deletions",
            "id string, deleted_ms long",
            "id",
            _latest,
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        versioned = stream.filter(isnotnull("id") & isnotnull("properties.updated"))
        return versioned.writeStream.foreachBatch(self.apply)

    def apply(self, deliveries: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the raw table and the daily model. This is idempotent."""
        self.warehouse.prepare()
        with short_lived():
            batch = save(deliveries, **id_summary_metrics())
            deletions = self._remember_deletions(batch, batch_id)
            # No upserted version is superseded by a deletion, so the rows to delete are known
            # before the upsert and both operations can share one write.
            withdrawn = find_withdrawn(self.warehouse, deletions)
            remove_withdrawn = partial(remove_events, self.warehouse, withdrawn)
            merge_result = merge_batch(
                self.warehouse,
                self._admitted(batch, deletions),
                ARRIVAL_ORDER,
                remove_withdrawn,
            )
            if not merge_result.affected:
                remove_withdrawn()
        refresh_stale_dates(self.warehouse)

    def result(self) -> DataFrame:
        return self.warehouse.model.read()

    def _remember_deletions(
        self, batch: MaterializedResult, batch_id: int
    ) -> MaterializedResult:
        """Log the batch's deletions and return the latest tombstone for each id in the batch."""
        deleted_ms = col("properties.updated").alias("deleted_ms")
        new_deletions = batch.frame.filter(is_deletion()).select("id", deleted_ms)
        self._deletions.write(batch_id, _latest(new_deletions))
        all_deletions = self._deletions.state(before=batch_id + 1).drop("batch_id")
        return save(
            _latest(filter_state_for_batch(all_deletions, batch)),
            id_bytes=key_bytes("id"),
        )

    def _admitted(
        self, batch: MaterializedResult, deletions: MaterializedResult
    ) -> DataFrame:
        versions = flatten_deliveries(
            batch.frame.filter(~is_deletion()),
            unix_micros("received_at").alias("received_us"),
            "delivery_id",
            event_schema=self.warehouse.event_schema,
        )
        id_bytes = deletions.metrics["id_bytes"]
        joined = join_skewed(
            versions,
            deletions.frame,
            ["id"],
            "left",
            rows=batch.rows,
            other_bytes=id_bytes,
        )
        return joined.filter(~is_withdrawn()).drop("deleted_ms")
