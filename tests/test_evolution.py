"""Tests that safe schema changes are applied and unsafe ones leave the table unchanged."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tests.rows import (
    page_body,
    collect_by_id,
    event,
    feature,
    frame,
    page,
    collect_tuples,
)
from tests.storage import files_by_date, stopping_at
from tremorlake.errors import MissingRequiredFieldError, UnsafeSchemaChangeError
from tremorlake.plans import queries
from tremorlake.plans.batch import read_batch, run_etl
from tremorlake.plans.merge import bulk_load, merge_batch
from tremorlake.schema import EVENT, RAW_TABLE, SAVED_PAGE
from tremorlake.session import core_count
from tremorlake.streaming.ingest import PageIngest
from tremorlake.tables.dated import DatePartitionedTable
from tremorlake.tables.evolution import add_columns, evolve_schema, widen_column

FELT_FIELD = StructField("felt", LongType())
SCHEMA_WITH_FELT = StructType([*EVENT, FELT_FIELD])


def replace_field(name: str, *fields: StructField) -> StructType:
    return StructType(
        [new for old in RAW_TABLE for new in (fields if old.name == name else [old])]
    )


def test_added_column_is_ingested_without_rewriting_existing_rows(spark, warehouse):
    bulk_load(warehouse, frame(spark, [event("old", "05-01")]))
    files_before = files_by_date(warehouse.raw)["2018-05-01"]
    add_columns(warehouse.raw, FELT_FIELD)
    body = page_body(
        feature(event("new"), felt=12), feature(event("old", "05-01"), felt=3)
    )
    run_etl(frame(spark, [page(1, body)], SAVED_PAGE), warehouse.root)

    assert dict(collect_tuples(warehouse.raw.read().select("id", "felt"))) == {
        "old": None,
        "new": 12,
    }
    assert files_by_date(warehouse.raw)["2018-05-01"] == files_before
    old_schema_df = (
        spark.read.schema(EVENT).parquet(warehouse.raw.path).drop("event_date")
    )
    assert collect_by_id(old_schema_df)["new"] == event("new")


def test_interrupted_type_widening_preserves_values(spark, warehouse):
    add_columns(warehouse.raw, FELT_FIELD)
    bulk_load(
        warehouse,
        frame(spark, [event("a", felt=12), event("b", "05-01")], SCHEMA_WITH_FELT),
    )
    with stopping_at(DatePartitionedTable, "set_schema"):
        widen_column(warehouse.raw, "felt", DoubleType())

    widened_schema = StructType([*EVENT, StructField("felt", DoubleType())])
    merge_batch(warehouse, frame(spark, [event("c", felt=0.5)], widened_schema))
    assert warehouse.raw.schema["felt"].dataType == DoubleType()
    assert dict(collect_tuples(warehouse.raw.read().select("id", "felt"))) == {
        "a": 12,
        "b": None,
        "c": 0.5,
    }


def test_recovers_schema_after_interrupted_metadata_write(warehouse):
    add_columns(warehouse.raw, FELT_FIELD)
    metadata_file = Path(warehouse.raw.meta_path, "table.json")
    metadata_file.rename(f"{metadata_file}.draft")
    warehouse.prepare()
    assert warehouse.event_schema == SCHEMA_WITH_FELT


def test_rejects_fractional_value_for_integer_column(spark, warehouse):
    add_columns(warehouse.raw, FELT_FIELD)
    widened_schema = StructType([*EVENT, StructField("felt", DoubleType())])
    for load in (bulk_load, merge_batch):
        with pytest.raises(UnsafeSchemaChangeError, match="felt"):
            load(warehouse, frame(spark, [event("a", felt=0.5)], widened_schema))


def test_rejects_type_widening_that_loses_precision(spark, warehouse):
    add_columns(warehouse.raw, FELT_FIELD)
    bulk_load(warehouse, frame(spark, [event("a", felt=2**53 + 1)], SCHEMA_WITH_FELT))
    with pytest.raises(UnsafeSchemaChangeError):
        widen_column(warehouse.raw, "felt", DoubleType())


def test_upsert_rejects_null_key_after_relaxing_nullability(spark, warehouse):
    evolve_schema(warehouse.raw, replace_field("id", StructField("id", StringType())))
    assert warehouse.raw.schema["id"].nullable
    with pytest.raises(MissingRequiredFieldError):
        merge_batch(warehouse, frame(spark, [event(None)]))


def test_rejects_unsafe_schema_changes(spark, warehouse):
    bulk_load(warehouse, frame(spark, [event("a")]))
    files_before = files_by_date(warehouse.raw)
    for unsafe_schema in (
        replace_field("mag"),
        replace_field("mag", StructField("magnitude", DoubleType())),
        replace_field("mag", StructField("mag", LongType())),
        replace_field("mag", StructField("mag", DoubleType(), nullable=False)),
        StructType([*RAW_TABLE, StructField("felt", LongType(), nullable=False)]),
        StructType([*RAW_TABLE, StructField("MAG", DoubleType())]),
        StructType([FELT_FIELD, *RAW_TABLE]),
    ):
        with pytest.raises(UnsafeSchemaChangeError):
            evolve_schema(warehouse.raw, unsafe_schema)
    assert (warehouse.raw.schema, files_by_date(warehouse.raw)) == (
        RAW_TABLE,
        files_before,
    )


@pytest.mark.parametrize("is_stream", [False, True])
def test_load_handles_schema_drift_without_data_loss(
    spark, warehouse, tmp_path, is_stream
):
    def load_page(page_id: int, **felt_by_id) -> tuple[str, dict]:
        body = page_body(
            *[
                feature(event(event_id), felt=felt)
                for event_id, felt in felt_by_id.items()
            ]
        )
        pages_df = frame(spark, [page(page_id, body)], SAVED_PAGE)
        if is_stream:
            pages_df.write.parquet(str(tmp_path / "landing"), mode="append")
            PageIngest(warehouse).catch_up(str(tmp_path / "landing"))
        else:
            run_etl(pages_df, warehouse.root)
        stored_df = warehouse.raw.read().select("id", "felt")
        return stored_df.dtypes[1][1], dict(collect_tuples(stored_df))

    add_columns(warehouse.raw, FELT_FIELD)
    assert load_page(1, a=45.0, b=None) == ("bigint", {"a": 45, "b": None})
    assert load_page(2, c=45.5) == ("double", {"a": 45, "b": None, "c": 45.5})
    with pytest.raises(Exception, match="values of felt are not numbers"):
        load_page(3, d="many")


def test_single_file_monthly_batch_is_parsed_on_all_cores(spark, tmp_path, monkeypatch):
    partition_counts = []
    num_pages = 20 * core_count(spark)

    def spy_read_batch(warehouse, pages_df, scope):
        partition_counts.append(
            pages_df.select(spark_partition_id()).distinct().count()
        )
        return read_batch(warehouse, pages_df, scope)

    monkeypatch.setattr(queries, "read_batch", spy_read_batch)
    pages = [
        page(n, page_body(feature(event(f"e{n}"), gap=0.5))) for n in range(num_pages)
    ]
    frame(spark, pages, SAVED_PAGE).coalesce(1).write.parquet(
        f"{tmp_path}/feed_pages.parquet"
    )
    frame(spark, [event("old")]).write.parquet(f"{tmp_path}/raw_events.parquet")
    [month_summary] = collect_tuples(queries.schema_drift_load(spark, str(tmp_path)))
    assert month_summary[1:] == (0, "double", num_pages + 1, num_pages, num_pages / 2)
    assert partition_counts == [core_count(spark)]
