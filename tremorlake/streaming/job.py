"""The base class for streaming jobs, and a helper for replaying archived data through them."""

from __future__ import annotations

from abc import ABC, abstractmethod
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tremorlake.schema import DELIVERY
from tremorlake.scratch import create_scratch_folder
from tremorlake.session import (
    MAX_BATCH_BYTES,
    core_count,
    defaulting,
    create_file_stream_reader,
    is_local_mode,
)

# State is unbounded without a watermark; RocksDB keeps it on disk and uploads only the changelog.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A restartable job that keeps its checkpoint and its tables in one shared ``folder``."""

    input_schema: StructType = DELIVERY
    arrival_column: str = "received_at"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Run from the checkpoint at a trigger interval like ``"1 minute"``, or until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        settings: dict[str, object] = dict(STATE_STORE_DEFAULTS)
        if is_local_mode(self.spark):
            # Each partition opens its own state store, and the default 200 is meant for a cluster.
            settings["spark.sql.shuffle.partitions"] = core_count(self.spark)
        with defaulting(stream.sparkSession, settings):
            return writer.trigger(**trigger).start()

    def landed(
        self, landing_folder: str, max_bytes: int | None = MAX_BATCH_BYTES
    ) -> DataFrame:
        """Stream the Parquet files in a folder. Producers must add files in arrival order."""
        return (
            create_file_stream_reader(self.spark, max_bytes)
            .schema(self.input_schema)
            .parquet(landing_folder)
        )

    def catch_up(
        self, landing_folder: str, max_bytes: int | None = MAX_BATCH_BYTES
    ) -> None:
        """Process the files that have landed since the last run, ``max_bytes`` per micro-batch."""
        self.start(self.landed(landing_folder, max_bytes)).awaitTermination()


def replay(job: StreamJob, archive: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay an archive through a new job in arrival order, and return the job's result.

    The archive is split into ``num_batches`` batches of roughly equal size. The job stops after
    each batch and resumes from its checkpoint for the next.
    """
    landing_folder = create_scratch_folder(job.spark, "landing")
    arrival_ms = unix_millis(job.arrival_column)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = archive.select(arrival_ms.alias("ms")).approxQuantile(
        "ms", probabilities, 0.01
    )
    boundaries = [timestamp_millis(lit(int(ms))) for ms in sorted(set(quantiles))]

    arrival_time = col(job.arrival_column)
    for lower_bound, upper_bound in pairwise([None, *boundaries, None]):
        batch = (
            archive
            if lower_bound is None
            else archive.filter(arrival_time > lower_bound)
        )
        batch = (
            batch if upper_bound is None else batch.filter(arrival_time <= upper_bound)
        )
        batch.write.parquet(landing_folder, mode="append")
        # Files within a batch are unordered, so they must be processed in a single micro-batch.
        job.catch_up(landing_folder, max_bytes=None)
    return job.result()
