"""Quarantine invalid records, for archives where rejecting whole fetches loses too much data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from tremorlake.functions.geojson import event_columns
from tremorlake.scratch import save, materialize_to, short_lived
from tremorlake.sources.drift import cast_numeric_columns
from tremorlake.sources.pages import explode_page_entries
from tremorlake.tables.evolution import widen_columns_for_batch
from tremorlake.tables.warehouse import Warehouse

log = logging.getLogger(__name__)


def stage_with_quarantine(warehouse: Warehouse, pages_df: DataFrame) -> DataFrame:
    """Stage valid features, quarantine invalid ones, and return the quarantine table.

    Each rejected record has a ``reason`` and is traceable to its source page by ``page_id`` and
    ``position``. An unparseable page produces a single rejected record at position 0.
    """
    schema = warehouse.event_schema
    lineage_columns = ["page_id", "position", "fetch_id"]
    with short_lived():
        entries_df = save(
            explode_page_entries(
                pages_df.select("page_id", "fetch_id", "body"), schema
            ).select(*lineage_columns, "reason", *event_columns(col("feature"), schema))
        ).frame
        valid_df = cast_numeric_columns(entries_df.filter(isnull("reason")), schema)
        widen_columns_for_batch(warehouse.raw, valid_df)
        staged = warehouse.stage(valid_df)
        rejected_df = entries_df.filter(isnotnull("reason")).select(
            *lineage_columns, "id", "reason"
        )
        quarantined = materialize_to(rejected_df, warehouse.quarantine_path)
    log.info(
        "staged %d features and set aside %d rejects", staged.rows, quarantined.rows
    )
    return quarantined.frame
