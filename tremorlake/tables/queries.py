"""Table operations that run on a dataset directory. Each returns its result as read from disk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull
from pyspark.sql.types import DoubleType, LongType

from tremorlake.analytics.daily_model import build_model
from tremorlake.functions.geojson import event_columns
from tremorlake.operators.filters import in_time_window
from tremorlake.plans.merge import bulk_load, merge_batch
from tremorlake.plans.rebuild import refresh_stale_dates
from tremorlake.plans.workspace import (
    create_empty_warehouse,
    create_seeded_warehouse,
    create_model_table,
)
from tremorlake.schema import GAP, field_with_comment
from tremorlake.scope import DEFAULT_SCOPE, Scope
from tremorlake.scratch import save
from tremorlake.sources import dataset
from tremorlake.sources.deliveries import flatten_deliveries
from tremorlake.sources.drift import is_castable, cast_numeric_columns
from tremorlake.sources.pages import explode_page_entries
from tremorlake.tables.catalog import build_data_dictionary
from tremorlake.tables.evolution import (
    add_columns,
    widen_columns_for_batch,
    widen_column,
)
from tremorlake.tables.warehouse import MODEL_NAME, RAW_NAME, validate_required_fields


def raw_clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the event catalog into the raw table and return per-partition statistics."""
    return (
        create_seeded_warehouse(spark, data_dir)
        .raw.read()
        .groupBy("event_date")
        .agg(
            count("*").alias("row_count"),
            F.min("mag").alias("min_mag"),
            F.max("mag").alias("max_mag"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def raw_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loaded raw table after a repeated create, which is a no-op."""
    raw = create_seeded_warehouse(spark, data_dir).raw
    raw.create_if_missing()
    return raw.read()


def raw_window_scan(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Read raw events in the scope's date range, scanning only those partitions."""
    return create_seeded_warehouse(spark, data_dir).raw.read_window(*scope.window)


def raw_scope_scan(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Read raw events matching the scope's date range, minimum magnitude and bounding box."""
    return create_seeded_warehouse(spark, data_dir).read_scope(scope)


def stage_truncate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered features, overwrite them with the backlog, and read the staging table."""
    warehouse = create_empty_warehouse(spark)
    warehouse.stage(flatten_deliveries(dataset.feed_features(spark, data_dir)))
    warehouse.stage(dataset.read_staged_batch(spark, data_dir))
    return warehouse.read_stage()


def required_fields_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog after validating that every row has an id and an event time."""
    return validate_required_fields(dataset.read_staged_batch(spark, data_dir))


def model_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the built model table after a repeated create, which is a no-op."""
    model = create_model_table(dataset.raw_events(spark, data_dir))
    model.create_if_missing()
    return model.read()


def model_window_scan(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build the model table from all events and read the scope's date range."""
    return create_model_table(dataset.raw_events(spark, data_dir)).read_window(
        *scope.window
    )


def delete_date_window(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build the full model table, delete the scope's date range, and return the remaining rows."""
    model = create_model_table(dataset.raw_events(spark, data_dir))
    model.delete_window(*scope.window)
    return model.read()


def insert_select(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build the model for the scope's date range, append all other dates, and read it back."""
    events_df = dataset.raw_events(spark, data_dir)
    in_window = in_time_window(*scope.window)
    model = create_model_table(events_df.filter(in_window))
    model.append(build_model(events_df.filter(~in_window)))
    return model.read()


def schema_add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table after adding two columns and upserting all delivered features."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    add_columns(
        warehouse.raw,
        field_with_comment(
            "felt", LongType(), "Number of people who reported feeling it"
        ),
        field_with_comment(
            "tsunami", LongType(), "1 if the event could cause a tsunami"
        ),
    )
    deliveries_df = dataset.feed_features(spark, data_dir)
    merge_batch(
        warehouse,
        flatten_deliveries(deliveries_df, event_schema=warehouse.event_schema),
    )
    return warehouse.raw.read().drop("event_date")


def schema_widen_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table after widening the integer ``gap`` column to accept fractional values."""
    warehouse = create_empty_warehouse(spark)
    add_columns(warehouse.raw, GAP)
    schema = warehouse.event_schema
    entries_df = explode_page_entries(
        dataset.read_feed_pages(spark, data_dir).select("body"), schema
    )
    valid_df = entries_df.filter(isnull("reason")).select(
        *event_columns(col("feature"), schema)
    )
    events_df = save(valid_df).frame
    is_integral = is_castable("gap", "bigint")
    for predicate in (is_integral, ~is_integral):
        batch_df = cast_numeric_columns(events_df.filter(predicate), schema)
        widen_columns_for_batch(warehouse.raw, batch_df)
        merge_batch(warehouse, batch_df)
    # No-op if fractional values in the feed have already widened the column.
    widen_column(warehouse.raw, "gap", DoubleType())
    return warehouse.raw.read().drop("event_date")


def catalog_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register empty tables, load them, and build the data dictionary from a new session.

    This repoints the table names to a scratch warehouse, so do not run it in a production catalog.
    """
    warehouse = create_empty_warehouse(spark)
    warehouse.publish(repoint=True)
    bulk_load(warehouse, dataset.raw_events(spark, data_dir), ids_are_unique=True)
    refresh_stale_dates(warehouse)
    return build_data_dictionary(spark.newSession(), [RAW_NAME, MODEL_NAME])
