"""Keep the daily model in sync with the raw table by overwriting whole date partitions.

The model is derived data, so an interrupted rebuild can be recovered by rerunning it.
"""

from __future__ import annotations

import logging
from datetime import date

from tremorlake.analytics.daily_model import build_model
from tremorlake.tables.warehouse import Warehouse

log = logging.getLogger(__name__)


def rebuild_window(warehouse: Warehouse, start: date | str, end: date | str) -> int:
    """Rebuild the model for an inclusive date range and return the model's total row count.

    Dates outside the range are skipped even if stale; use ``refresh_stale_dates`` for those.
    """
    warehouse.prepare()
    rebuild_dates(
        warehouse, warehouse.raw.dates(start, end) | warehouse.model.dates(start, end)
    )
    model_total = warehouse.model.count()
    log.info("rebuilt the model for %s..%s; it has %d rows", start, end, model_total)
    return model_total


def refresh_stale_dates(warehouse: Warehouse) -> set[date]:
    """Rebuild and return only the dates whose raw data changed in this or an earlier run."""
    stale_dates = warehouse.stale_dates()
    rebuild_dates(warehouse, stale_dates)
    log.info("refreshed %d dates of the model", len(stale_dates))
    return stale_dates


def rebuild_dates(warehouse: Warehouse, dates: set[date]) -> None:
    """Overwrite the model partitions for ``dates``. Dates with no raw events are cleared."""
    warehouse.prepare()
    if dates:
        warehouse.model.replace_dates(
            dates, build_model(warehouse.raw.read_dates(dates))
        )
        warehouse.mark_fresh(dates)
