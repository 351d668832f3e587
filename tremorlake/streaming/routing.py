"""Jobs that write deliveries exactly once, using Spark's stateful deduplication and file sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType, StructType

from tremorlake.operators.filters import match_scopes
from tremorlake.schema import DELIVERY, EVENT, RUN_REQUEST
from tremorlake.scope import resolve_requests
from tremorlake.sources.deliveries import flatten_deliveries
from tremorlake.streaming.job import StreamJob
from tremorlake.streaming.repeats import deduplicate_stream


class DistinctVersions(StreamJob):
    """Appends each distinct flattened row once, regardless of how late a duplicate arrives."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # State keys are compared as bytes, so add zero to normalize -0.0 to 0.0.
        normalized_doubles = {
            f.name: col(f.name) + 0.0 for f in EVENT if f.dataType == DoubleType()
        }
        versions = deduplicate_stream(
            flatten_deliveries(stream).withColumns(normalized_doubles)
        )
        return versions.writeStream.format("parquet").option(
            "path", f"{self.folder}/versions"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(EVENT).parquet(f"{self.folder}/versions")


class ScopeRouting(StreamJob):
    """Routes each delivery to every valid run request it matches, partitioned by ``run_id``."""

    MATCH = StructType(
        [RUN_REQUEST["run_id"], DELIVERY["delivery_id"]]
        + [EVENT[name] for name in ("id", "event_time", "mag")]
    )

    def __init__(self, spark: SparkSession, folder: str, requests: DataFrame) -> None:
        super().__init__(spark, folder)
        self.scopes = resolve_requests(requests)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Match before deduplicating, so the state holds only deliveries that match a scope.
        matches = match_scopes(flatten_deliveries(stream, "delivery_id"), self.scopes)
        matches = deduplicate_stream(
            matches.select(*self.MATCH.names), "run_id", "delivery_id"
        )
        sink = matches.writeStream.format("parquet").option(
            "path", f"{self.folder}/matches"
        )
        return sink.partitionBy("run_id")

    def result(self) -> DataFrame:
        matches = self.spark.read.schema(self.MATCH).parquet(f"{self.folder}/matches")
        return matches.select(*self.MATCH.names)

    def scope_rows(self, run_id: int) -> DataFrame:
        """Return one scope's matches, using partition pruning to read only its files."""
        return self.result().filter(col("run_id") == run_id)
