"""Scratch warehouses that give jobs a writable copy of a read-only dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlake.analytics.daily_model import build_model
from tremorlake.plans.merge import bulk_load
from tremorlake.scratch import create_scratch_folder
from tremorlake.sources import dataset
from tremorlake.tables.dated import DatePartitionedTable
from tremorlake.tables.warehouse import Warehouse


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty, session-scoped warehouse in the shared scratch folder."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def create_seeded_warehouse(
    spark: SparkSession, dataset_path: str, with_model: bool = False
) -> Warehouse:
    """Create a scratch warehouse with the dataset's catalog and, optionally, its full model."""
    warehouse = create_empty_warehouse(spark)
    catalog = dataset.raw_events(spark, dataset_path)
    bulk_load(warehouse, catalog, ids_are_unique=True)
    if with_model:
        warehouse.model.append(build_model(catalog))
        warehouse.mark_fresh(warehouse.stale_dates())
    return warehouse


def create_model_table(
    events: DataFrame, name: str = "daily_mag_buckets"
) -> DatePartitionedTable:
    """Create a scratch table containing the model built from ``events``."""
    table = create_empty_warehouse(events.sparkSession).model_table(name)
    table.overwrite(build_model(events))
    return table
