"""Streaming deduplication of redelivered records."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on ``keys`` (smaller state) or, by default, all columns. State never expires.

    Spark's streaming deduplication has no map-side combine, so all duplicates of one delivery would
    be shuffled to a single task. To limit this skew, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys or stream.columns)
    )
