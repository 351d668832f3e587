"""Delete events that the feed has withdrawn, since an upsert never deletes rows."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    unix_millis,
    when,
)

from tremorlake.operators.skew import broadcast_if_small, key_bytes, prefilter_by_id
from tremorlake.plans.rebuild import rebuild_dates
from tremorlake.scratch import MaterializedResult, save, short_lived
from tremorlake.tables.dated import DATE
from tremorlake.tables.warehouse import PendingDatesFile, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WithdrawalReport:
    """Counts of rows removed from and remaining in the raw table after a run."""

    removed: int
    remaining: int


def is_deletion() -> Column:
    """Return whether a delivery marks its event as deleted."""
    return coalesce(col("properties.status").rlike(r"(?i)\Adeleted\z"), lit(False))


def is_withdrawn() -> Column:
    """Return whether a version's ``updated`` is before ``deleted_ms``; false if either is null."""
    return coalesce(unix_millis("updated") < col("deleted_ms"), lit(False))


def find_active_deletions(deliveries: DataFrame) -> MaterializedResult:
    """Return each ``id`` whose latest deletion, ``deleted_ms``, is newer than all its live versions.

    Deletions are often tombstones with no time or location, so only id and version are required.
    """
    versions = deliveries.select(
        "id", "properties.updated", is_deletion().alias("is_deletion")
    )
    latest = (
        versions.dropna()
        .groupBy("id")
        .agg(
            F.max(when(col("is_deletion"), col("updated"))).alias("deleted_ms"),
            F.max(when(~col("is_deletion"), col("updated"))).alias("live_ms"),
        )
    )
    is_active = coalesce(col("deleted_ms") > col("live_ms"), isnotnull("deleted_ms"))
    return save(latest.filter(is_active).drop("live_ms"), id_bytes=key_bytes("id"))


def find_withdrawn(
    warehouse: Warehouse, deletions: MaterializedResult
) -> MaterializedResult:
    """Return the ids, versions and ``dates`` of stored events that are older than their deletion."""
    stored = prefilter_by_id(
        warehouse.raw.read(), deletions.frame, deletions.metrics["id_bytes"]
    )
    return save(
        stored.join(deletions.frame, "id")
        .filter(is_withdrawn())
        .select("id", "updated", DATE),
        dates=collect_set(DATE),
        id_bytes=key_bytes("id"),
    )


def remove_events(
    warehouse: Warehouse,
    gone: MaterializedResult,
    dates: Collection[date] = (),
    rows: DataFrame | None = None,
) -> None:
    """Delete the rows returned by ``find_withdrawn`` from the raw table and mark their dates stale.

    ``dates`` and ``rows`` are the arguments of another ``rewrite_dates`` call to apply in the same
    write. Newer versions in ``rows`` are retained.
    """
    if affected_dates := set(gone.metrics["dates"]):
        warehouse.mark_stale(affected_dates)
        stored = warehouse.raw.read_dates(affected_dates - set(dates))
        combined = stored if rows is None else stored.unionByName(rows)
        withdrawn_versions = broadcast_if_small(
            gone.frame.drop(DATE), gone.metrics["id_bytes"]
        )
        rows = combined.join(withdrawn_versions, ["id", "updated"], "left_anti").select(
            *stored.columns
        )
    if rows is not None:
        warehouse.raw.rewrite_dates(affected_dates | set(dates), rows)


def withdraw_events(warehouse: Warehouse, deliveries: DataFrame) -> WithdrawalReport:
    """Delete stored events that are older than an active deletion, and rebuild their dates.

    ``deliveries`` is the feed's change log, including both deletions and live versions. Stored rows
    with a null version are retained, and only affected date partitions are rewritten. The job is
    safe to interrupt and rerun.
    """
    warehouse.prepare()
    pending_rebuilds = PendingDatesFile(
        warehouse.spark, f"{warehouse.model.meta_path}/withdrawn_dates.json"
    )
    with short_lived():
        withdrawn = find_withdrawn(warehouse, find_active_deletions(deliveries))
        if withdrawn.rows:
            pending_rebuilds.add(withdrawn.metrics["dates"])
            remove_events(warehouse, withdrawn)
    if dates := pending_rebuilds.read():
        rebuild_dates(warehouse, dates)
        pending_rebuilds.discard(dates)
    report = WithdrawalReport(withdrawn.rows, warehouse.raw.count())
    log.info("%s", report)
    return report
