"""Compact and recluster date partitions that have been fragmented by many small loads."""

from __future__ import annotations

import logging
import math
from datetime import date
from itertools import accumulate

from pyspark.sql.functions import broadcast, ceil, col, expr, lit

from tremorlake.operators.running import sum_before, with_running_aggregates
from tremorlake.scratch import short_lived
from tremorlake.session import core_count, create_small_dataframe
from tremorlake.tables.dated import DATE, TASK_COLUMN, DatePartitionedTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20

# Compact a partition only when its file count exceeds this multiple of the target for its size.
_FRAGMENTATION_THRESHOLD = 1.25


def compact(
    table: DatePartitionedTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> set[date]:
    """Rewrite fragmented partitions as sorted, non-overlapping files and return their dates.

    Row contents and other partitions are unchanged. Safe to interrupt and rerun.
    """
    if target_file_bytes < 1:
        raise ValueError("the target file size must be positive")
    table.recover()
    target_file_count = ceil(col("bytes") / target_file_bytes)
    is_fragmented = col("files") > _FRAGMENTATION_THRESHOLD * target_file_count
    compacted_dates: set[date] = set()
    # Small-file overhead inflates the size estimate, so a partition may need another pass.
    while (
        partitions := table.layout()
        .filter(is_fragmented)
        .withColumn("files", target_file_count)
        .collect()
    ):
        with short_lived():
            _rewrite_partitions(
                table,
                partitions,
                math.ceil(sum(p.bytes for p in partitions) / target_file_bytes),
            )
        compacted_dates |= {p.event_date for p in partitions}
    log.info("compacted %d dates of %s", len(compacted_dates), table.path)
    return compacted_dates


def _rewrite_partitions(
    table: DatePartitionedTable, partitions: list, min_tasks: int
) -> None:
    """Split each partition by rank into its target file count, so large ones write in parallel."""
    file_offsets = accumulate((p.files for p in partitions), initial=0)
    plan_rows = [
        (p.event_date, p.rows, p.files, offset)
        for p, offset in zip(partitions, file_offsets)
    ]
    file_plan = create_small_dataframe(
        table.spark, plan_rows, f"{DATE} date, _rows long, _files long, _first long"
    )
    dates = [p.event_date for p in partitions]
    ranked = with_running_aggregates(
        table.read_dates(dates),
        [DATE],
        table.cluster_by,
        rows=sum(p.rows for p in partitions),
        _rank=sum_before(lit(1)),
    )
    num_tasks = max(core_count(table.spark), min_tasks)
    task_id = expr(f"int((_first + _rank * _files div _rows) % {num_tasks})").alias(
        TASK_COLUMN
    )
    with_task_id = ranked.join(broadcast(file_plan), DATE).select(
        *table.schema.names, task_id
    )
    table.rewrite_dates(dates, with_task_id)
