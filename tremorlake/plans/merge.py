"""Upsert a batch into the raw table.

Parquet has no row-level writes, so an upsert rewrites date partitions that contain a replaced row
and appends a file to those that only gain rows. An update can move an event to any partition, so
matching scans the whole table, but reads only ids and versions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set, count, count_if, when

from tremorlake.functions.times import utc_date
from tremorlake.operators.skew import broadcast_if_small, key_bytes, prefilter_by_id
from tremorlake.operators.upsert import (
    UPDATE,
    is_change,
    latest_versions,
    plan_upsert,
    plan_upsert_sequence,
)
from tremorlake.scratch import MaterializedResult, save, short_lived
from tremorlake.session import defaulting
from tremorlake.tables.dated import DATE, BALANCED_SCAN_SETTINGS, date_filter
from tremorlake.tables.evolution import conform_to_schema
from tremorlake.tables.warehouse import (
    Warehouse,
    validate_null_counts,
    required_null_counts,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Metrics for one upsert. ``touched_dates`` holds the old and new dates of changed rows."""

    staged: int = 0
    staged_ids: int = 0
    inserted: int = 0
    replaced: int = 0
    raw_total: int = 0
    touched_dates: frozenset[date] = frozenset()

    @property
    def affected(self) -> int:
        """Number of ids inserted or replaced; 0 when the same batch is merged again."""
        return self.inserted + self.replaced


def merge_batch(
    warehouse: Warehouse,
    batch: DataFrame,
    arrival: Sequence[str] = (),
    rewrite: Callable[[frozenset[date], DataFrame], None] | None = None,
) -> MergeReport:
    """Stage a batch and upsert it into the raw table using the rules in ``operators.upsert``.

    ``arrival`` optionally names integer columns that split the rows into batches and define the
    order in which they are applied. If the batch changes the table, ``rewrite`` is called instead
    of ``warehouse.raw.rewrite_dates``, letting the caller add other changes to the same write.
    """
    rewrite = rewrite or warehouse.raw.rewrite_dates
    warehouse.prepare()
    staged = warehouse.stage(batch, keep=arrival)
    with short_lived(), defaulting(warehouse.spark, BALANCED_SCAN_SETTINGS):
        existing_df = warehouse.raw.read()
        existing_count = existing_df.count()
        changes, staged_id_count = _plan_merge(existing_df, staged, arrival)
        dates_to_rewrite = frozenset(changes.metrics["old_dates"])
        affected_dates = dates_to_rewrite | frozenset(changes.metrics["new_dates"])
        if affected_dates:
            warehouse.mark_stale(affected_dates)
            rewrite(
                dates_to_rewrite,
                _build_partition_rows(existing_df, changes, dates_to_rewrite),
            )
    inserted = changes.rows - changes.metrics["replaced"]
    replaced = changes.metrics["replaced"]
    raw_total = existing_count + inserted
    report = MergeReport(
        staged.rows, staged_id_count, inserted, replaced, raw_total, affected_dates
    )
    log.info(
        "staged %d rows, which affected %d of the %d in raw",
        report.staged,
        report.affected,
        report.raw_total,
    )
    return report


def _plan_merge(
    existing_df: DataFrame, staged: MaterializedResult, arrival: Sequence[str]
) -> tuple[MaterializedResult, int]:
    """Return the materialized changes, with count and date metrics, and the staged id count."""
    target_df = prefilter_by_id(existing_df, staged.frame, staged.metrics["id_bytes"])
    if arrival:
        plan_df = plan_upsert_sequence(target_df, staged.frame, arrival)
    else:
        plan_df = plan_upsert(target_df, staged.frame)
    observation = Observation()
    is_update = col("action") == UPDATE
    changes = save(
        plan_df.observe(observation, count("*").alias("ids"))
        .filter(is_change())
        .withColumn(DATE, utc_date("event_time")),
        replaced=count_if(is_update),
        replaced_bytes=key_bytes(when(is_update, col("id"))),
        old_dates=collect_set(when(is_update, col("stored_date"))),
        new_dates=collect_set(DATE),
    )
    return changes, observation.get["ids"] if staged.rows else 0


def _build_partition_rows(
    existing_df: DataFrame,
    changes: MaterializedResult,
    dates_to_rewrite: frozenset[date],
) -> DataFrame:
    """Union the changed rows with the unchanged rows of the partitions being rewritten."""
    updates_df = changes.frame.filter(col("action") == UPDATE)
    replaced_ids_df = broadcast_if_small(
        updates_df.select("id"), changes.metrics["replaced_bytes"]
    )
    unchanged_df = existing_df.filter(date_filter(dates_to_rewrite)).join(
        replaced_ids_df, "id", "left_anti"
    )
    return unchanged_df.unionByName(changes.frame.select(*unchanged_df.columns))


def reset_to_batch(warehouse: Warehouse, batch: DataFrame) -> MergeReport:
    """Stage and validate a batch, then truncate the model and overwrite the raw table."""
    warehouse.prepare()
    staged = warehouse.stage(batch)
    with short_lived():
        deduplicated = save(
            latest_versions(staged.frame).withColumn(DATE, utc_date("event_time")),
            dates=collect_set(DATE),
        )
        affected_dates = frozenset(deduplicated.metrics["dates"])
        warehouse.mark_stale(affected_dates)
        warehouse.model.truncate()
        warehouse.raw.overwrite(deduplicated.frame, deduplicated.rows)
    log.warning("reset %s to a batch of %d events", warehouse.root, deduplicated.rows)
    return MergeReport(
        staged.rows,
        deduplicated.rows,
        deduplicated.rows,
        0,
        deduplicated.rows,
        affected_dates,
    )


def bulk_load(
    warehouse: Warehouse, catalog: DataFrame, *, ids_are_unique: bool = False
) -> None:
    """Bulk load an event catalog into the raw table.

    If the table is empty and there are no duplicate ids, rows are appended without staging or
    matching; set ``ids_are_unique`` to skip the duplicate check. Otherwise the catalog is merged,
    which also makes an interrupted load safe to rerun.
    """
    warehouse.prepare()
    duplicate_ids_df = catalog.groupBy("id").count().filter(col("count") > 1)
    if warehouse.raw.dates() or not (ids_are_unique or duplicate_ids_df.isEmpty()):
        merge_batch(warehouse, catalog)
        return
    schema = warehouse.raw.schema
    conformed_df = conform_to_schema(
        catalog.withColumn(DATE, utc_date("event_time")), schema
    )
    null_count_exprs = [
        expr.alias(name) for name, expr in required_null_counts(schema).items()
    ]
    metrics_df = conformed_df.agg(
        count("*").alias("rows"), collect_set(DATE).alias("dates"), *null_count_exprs
    )
    metrics = metrics_df.first().asDict()
    validate_null_counts(metrics)
    warehouse.mark_stale(metrics["dates"])
    warehouse.raw.append(conformed_df, metrics["rows"])
