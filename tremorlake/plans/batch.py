"""Main batch ETL job: load pages into the raw table and daily model. Also used for backfills."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tremorlake.errors import MalformedResponseError
from tremorlake.operators.filters import in_scope
from tremorlake.plans.merge import MergeReport, merge_batch, reset_to_batch
from tremorlake.plans.rebuild import rebuild_window
from tremorlake.scope import DEFAULT_SCOPE, Scope
from tremorlake.scratch import short_lived
from tremorlake.sources.pages import FetchResult, read_events
from tremorlake.tables.evolution import widen_columns_for_batch
from tremorlake.tables.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Audit counts for a run. The two totals cover the entire tables, not just the date window."""

    failed_fetches: int
    fetched: int
    staged: int
    staged_ids: int
    affected: int
    raw_total: int
    model_total: int


def read_batch(
    warehouse: Warehouse,
    pages: DataFrame,
    predicate: Column,
    *,
    strict: bool = False,
    require_any: bool = False,
) -> FetchResult:
    """Read events matching ``predicate``, widening the raw table's numeric types on schema drift.

    Failed fetches are recorded in the warehouse's ``failed_fetches``. Raises
    ``MalformedResponseError``, before any table is written, if ``strict`` is set and any fetch
    failed, or if ``require_any`` is set and all of them failed.
    """
    warehouse.raw.recover()
    fetched = read_events(pages, predicate, warehouse.event_schema)
    if fetched.failed_count:
        warehouse.report_failures(fetched.failed)
        fetch_ids = pages.select("fetch_id").distinct()
        if strict or (require_any and fetched.failed_count == fetch_ids.count()):
            raise MalformedResponseError(
                f"{fetched.finding}; see {warehouse.failures_path}"
            )
    widen_columns_for_batch(warehouse.raw, fetched.events)
    return fetched


def run_etl(
    pages: DataFrame,
    root: str,
    scope: Scope = DEFAULT_SCOPE,
    *,
    reset: bool = False,
    strict: bool = False,
    require_any: bool = False,
) -> RunReport:
    """Load the events in ``scope`` into the tables under ``root``, and rebuild the model's window.

    ``pages`` must have ``fetch_id`` and ``body`` columns. A fetch with a malformed page or feature
    is reported and skipped, or fails the run as described in ``read_batch``. With ``reset``, both
    tables are cleared first. A run that finds no events is a no-op, even with ``reset``, and
    rerunning the same scope is idempotent.
    """
    warehouse = Warehouse(pages.sparkSession, root)
    with short_lived():
        predicate = in_scope(scope)
        fetched = read_batch(
            warehouse, pages, predicate, strict=strict, require_any=require_any
        )
        if fetched.count:
            load_batch = reset_to_batch if reset else merge_batch
            merge_report = load_batch(warehouse, fetched.events)
            model_total = rebuild_window(warehouse, *scope.window)
        else:
            log.warning("no event lies in %s; the tables stay as they are", scope)
            merge_report = MergeReport(raw_total=warehouse.raw.count())
            model_total = warehouse.model.count()
    report = RunReport(
        failed_fetches=fetched.failed_count,
        fetched=fetched.count,
        staged=merge_report.staged,
        staged_ids=merge_report.staged_ids,
        affected=merge_report.affected,
        raw_total=merge_report.raw_total,
        model_total=model_total,
    )
    log.info("%s", report)
    return report
