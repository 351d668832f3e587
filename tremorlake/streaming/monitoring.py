"""Running feed metrics, computed as stateful streaming aggregations in update output mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tremorlake.functions.text import or_unknown
from tremorlake.functions.times import utc_date, utc_hour
from tremorlake.operators.filters import in_coverage
from tremorlake.scope import DEFAULT_SCOPE, Scope
from tremorlake.sources.deliveries import flatten_deliveries, is_malformed
from tremorlake.streaming.job import StreamJob
from tremorlake.streaming.repeats import deduplicate_stream
from tremorlake.streaming.sinks import KeyedTable


class FeedHealth(StreamJob):
    """Tracks total and malformed deliveries and ingestion delay per arrival hour and network."""

    COLUMNS = (
        "hour_start timestamp, net string, deliveries long, broken long, "
        "max_delay_ms long, mean_delay_ms double"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._hours = KeyedTable(
            spark, f"{self.folder}/hours", self.COLUMNS, ["hour_start", "net"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        deliveries = stream.select(
            "delivery_id",
            utc_hour("received_at").alias("hour_start"),
            or_unknown("properties.net").alias("net"),
            is_malformed().alias("is_broken"),
            (unix_millis("received_at") - col("properties.updated")).alias("delay_ms"),
        )
        deduplicated = deduplicate_stream(deliveries, "delivery_id")
        hourly_metrics = deduplicated.groupBy("hour_start", "net").agg(
            count("*").alias("deliveries"),
            count_if("is_broken").alias("broken"),
            F.max("delay_ms").alias("max_delay_ms"),
            avg("delay_ms").alias("mean_delay_ms"),
        )
        return hourly_metrics.writeStream.outputMode("update").foreachBatch(
            self._hours.upsert
        )

    def result(self) -> DataFrame:
        return self._hours.read()


class ReprocessQueue(StreamJob):
    """Tracks event dates that need a backfill because data for ``area`` arrived on a later day."""

    COLUMNS = (
        "event_date date, late_deliveries long, events long, "
        "max_days_late int, last_received_at timestamp"
    )

    def __init__(
        self, spark: SparkSession, folder: str, area: Scope = DEFAULT_SCOPE
    ) -> None:
        super().__init__(spark, folder)
        self.area = area
        self._queue = KeyedTable(
            spark, f"{self.folder}/queue", self.COLUMNS, ["event_date"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        late_deliveries = (
            flatten_deliveries(stream, "delivery_id", "received_at")
            .withColumn("event_date", utc_date("event_time"))
            .filter(
                in_coverage(self.area) & (utc_date("received_at") > col("event_date"))
            )
        )
        # Streaming aggregations do not support distinct counts. Instead, explode each row into a
        # delivery row and an event row, and deduplicate both before counting.
        is_delivery = col("is_delivery")
        exploded = late_deliveries.withColumn(
            "is_delivery", explode(lit([True, False]))
        ).select(
            "event_date",
            when(is_delivery, col("delivery_id")).alias("delivery_id"),
            when(is_delivery, col("received_at")).alias("received_at"),
            when(~is_delivery, col("id")).alias("id"),
        )
        deduplicated = deduplicate_stream(exploded, "event_date", "delivery_id", "id")
        last_received_at = F.max("received_at")
        queue = deduplicated.groupBy("event_date").agg(
            count("delivery_id").alias("late_deliveries"),
            count("id").alias("events"),
            datediff(utc_date(last_received_at), "event_date").alias("max_days_late"),
            last_received_at.alias("last_received_at"),
        )
        return queue.writeStream.outputMode("update").foreachBatch(self._queue.upsert)

    def result(self) -> DataFrame:
        return self._queue.read()
