"""Idempotent Parquet sinks for ``foreachBatch``, which may retry a micro-batch after a restart.

Each micro-batch overwrites its own partition, so a retry does not create duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from tremorlake import files
from tremorlake.operators.skew import key_bytes, prefilter_by_id
from tremorlake.scratch import MaterializedResult, materialize_to

# Number of micro-batches between state compactions. Must not change for an existing job folder.
SNAPSHOT_EVERY = 20


class BatchLog:
    """An append-only table with the DDL schema ``columns``. Every micro-batch must write to it."""

    def __init__(self, spark: SparkSession, path: str, columns: str) -> None:
        self.spark = spark
        self.path = path
        self.columns = columns

    def write(
        self, batch_id: int, rows: DataFrame, **metrics: Column
    ) -> MaterializedResult:
        """Write and commit a micro-batch. Its rows are visible to readers only after the commit."""
        materialized = materialize_to(rows, self._partition(batch_id), **metrics)
        files.write_text(self.spark, f"{self.path}/_batches", str(batch_id + 1))
        return materialized

    def batches(self) -> int:
        """Return the number of committed micro-batches."""
        return int(files.read_text(self.spark, f"{self.path}/_batches") or 0)

    def read(self) -> DataFrame:
        """Read the rows of all committed micro-batches, including their ``batch_id``."""
        num_committed = self.batches()
        return self._scan([self.path] if num_committed else []).filter(
            col("batch_id") < num_committed
        )

    def read_range(self, since: int, before: int) -> DataFrame:
        """Read the micro-batches in ``[since, before)`` without listing other partitions."""
        return self._scan(
            [self._partition(batch_id) for batch_id in range(since, before)]
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.columns}, batch_id long")
        return (reader.option("basePath", self.path) if paths else reader).parquet(
            *paths
        )

    def _partition(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


class StateLog(BatchLog):
    """A batch log with snapshots, so loading state does not scan every earlier batch's partition.

    Every ``SNAPSHOT_EVERY`` batches, the state is compacted with ``condense`` and written as a
    snapshot, range-partitioned by ``key`` to enable data skipping. Snapshots alternate between two
    folders, so the one that a retried micro-batch needs is not overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        key: str,
        condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        super().__init__(spark, path, columns)
        self.key = key
        self.condense = condense

    def write(
        self, batch_id: int, rows: DataFrame, **metrics: Column
    ) -> MaterializedResult:
        if (
            batch_id > 0
            and batch_id % SNAPSHOT_EVERY == 0
            and self.batches() <= batch_id
        ):
            compacted = self.condense(self.state(before=batch_id))
            compacted.orderBy(self.key).write.parquet(
                self._snapshot(batch_id), mode="overwrite"
            )
        return super().write(batch_id, rows, **metrics)

    def state(self, before: int) -> DataFrame:
        """Return the state prior to batch ``before``: the last snapshot plus subsequent batches."""
        snapshot_batch_id = max(before - 1, 0) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
        recent_rows = self.read_range(snapshot_batch_id, before)
        if not snapshot_batch_id:
            return recent_rows
        return recent_rows.union(
            self.spark.read.schema(recent_rows.schema).parquet(
                self._snapshot(snapshot_batch_id)
            )
        )

    def _snapshot(self, before: int) -> str:
        return f"{self.path}.snapshot{before // SNAPSHOT_EVERY % 2}"


def id_summary_metrics() -> dict[str, Column]:
    """Return the micro-batch metrics required by ``filter_state_for_batch``."""
    return {
        "id_bytes": key_bytes("id"),
        "first_id": F.min("id"),
        "last_id": F.max("id"),
    }


def filter_state_for_batch(state: DataFrame, batch: MaterializedResult) -> DataFrame:
    """Filter the state to a micro-batch's ids without a shuffle. May include false positives."""
    in_range = col("id").between(batch.metrics["first_id"], batch.metrics["last_id"])
    return prefilter_by_id(
        state.filter(in_range), batch.frame, batch.metrics["id_bytes"]
    )


class KeyedTable:
    """A merge-on-read table with one row per key, for results that later micro-batches update.

    Each micro-batch writes only its changes, and reads return the latest row per key. A full
    snapshot is written every ``snapshot_every`` batches so that reads can skip older partitions.
    This interval must not change for the lifetime of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_EVERY,
    ) -> None:
        self._log = BatchLog(spark, path, f"{columns}, is_removed boolean")
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def upsert(
        self, rows: DataFrame, batch_id: int, removed: DataFrame | None = None
    ) -> None:
        """Upsert a micro-batch's rows and write tombstones for the keys in ``removed``."""
        changes = rows.withColumn("is_removed", lit(False))
        if removed is not None:
            tombstones = removed.withColumn("is_removed", lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            batch_changes = changes.withColumn("batch_id", lit(batch_id))
            changes = self._collapse(
                self._since_snapshot(batch_id).unionByName(batch_changes)
            )
        self._log.write(batch_id, changes)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its contents prior to batch ``before`` if given."""
        num_batches = self._log.batches() if before is None else before
        return self._collapse(self._since_snapshot(num_batches)).drop("is_removed")

    def _since_snapshot(self, before: int) -> DataFrame:
        last_batch_id = max(before - 1, 0)
        return self._log.read_range(
            last_batch_id - last_batch_id % self.snapshot_every, before
        )

    def _collapse(self, changes: DataFrame) -> DataFrame:
        value_columns = [
            name for name in changes.columns if name not in (*self.keys, "batch_id")
        ]
        latest_values = max_by(struct(*value_columns), "batch_id")
        latest_rows = changes.groupBy(*self.keys).agg(latest_values.alias("row"))
        return latest_rows.select(*self.keys, "row.*").filter(~col("is_removed"))
