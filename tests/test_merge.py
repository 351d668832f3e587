"""Tests for raw table upserts and the downstream daily model."""

from __future__ import annotations

import random
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import naive
from tests.rows import (
    collect_by_id,
    event,
    frame,
    parse_date,
    get_physical_plan,
    collect_tuples,
)
from tests.storage import files_by_date, rewritten_dates, stopping_at
from tremorlake.analytics.daily_model import (
    bucket_shares,
    rolling_events,
    weighted_depth,
)
from tremorlake.audits.layers import preview_merge, find_stale_model_rows
from tremorlake.errors import MissingRequiredFieldError
from tremorlake.operators.upsert import apply_upsert
from tremorlake.plans.analyst_sql import run_sql, load_saved_statements
from tremorlake.plans.merge import bulk_load, merge_batch
from tremorlake.plans.rebuild import rebuild_window, refresh_stale_dates
from tremorlake.plans.replay import replay_batches
from tremorlake.schema import BACKLOG_EVENT
from tremorlake.scope import DEFAULT_SCOPE
from tremorlake.tables.dated import DatePartitionedTable
from tremorlake.tables.warehouse import Warehouse, validate_required_fields

FIRST_BATCH = [
    event("a01", "05-01 00:00", "05-01 01:00", 3.0, 10.0),
    event("a02", "05-01 12:00", "05-01 13:00", 3.49, None),
    event("a03", "05-01 23:59:59.999", "05-02 01:00", 3.5, 4.0),
    event("a04", "05-02 06:00", "05-02 07:00", 4.45, -1.5),
    event("a05", "05-02 07:00", None, 4.5, None),
    event("a06", "05-03 23:59:59", "05-04 01:00", 3.2, 8.0),
    event("a07", "05-05 10:00", "05-05 11:00", None, 2.0),
    event("a08", "05-06 10:00", "05-06 11:00", 5.1, 12.25),
    event("a09", "05-10 01:00", "05-10 02:00", 3.1, 0.25),
    event("a10", "05-10 03:00", "05-10 04:00", 3.3, 0.0),
    event("a11", "05-14 10:00", "05-14 11:00", 3.8, None),
    event("a12", "05-20 10:00", "05-20 11:00", 3.0, 5.0),
    event("a13", "05-31 23:59:59.999", "06-01 01:00", 4.0, 6.0),
    event("a14", "06-01 00:00", "06-01 01:00", 3.6, 7.0),
]
REVISIONS = [
    event("a01", "05-01 00:00", "06-02", 3.6, 11.0),
    event("a03", "05-01 23:59:59.999", "05-02 01:00", 9.0, 4.0),
    event("a04", "05-02 06:00", "05-02 06:30", 9.0, -1.5),
    event("a05", "05-02 07:00", "06-02", 9.0, 1.0),
    event("a06", "05-04 00:00:01", "06-02", 3.2, 8.0),
    event("a08", "05-06 10:00", None, 9.0, 12.25),
    event("a12", "05-20 10:00", "06-02", None, 5.0),
    event("b01", "05-14 12:00", None, 4.7, 3.0),
]
EXPECTED_DAILY_METRICS = [
    (parse_date("05-01"), 3, 5.0, 3),
    (parse_date("05-02"), 2, -0.75, 5),
    (parse_date("05-04"), 1, 8.0, 6),
    (parse_date("05-06"), 1, 12.25, 7),
    (parse_date("05-10"), 2, 0.13, 9),
    (parse_date("05-14"), 2, 1.5, 11),
    (parse_date("05-31"), 1, 6.0, 12),
]
EXPECTED_BUCKET_METRICS = [
    ("3.5-4.4", 5, 4, 41.7),
    ("<3.5", 4, 3, 33.3),
    (">=4.5", 3, 3, 25.0),
]


def read_raw_by_id(warehouse: Warehouse) -> dict[str, dict]:
    return collect_by_id(warehouse.raw.read().drop("event_date"))


def after(*batches: list[dict]) -> dict[str, dict]:
    table: dict[str, dict] = {}
    for batch in batches:
        naive.upsert(table, batch)
    return table


@pytest.fixture(scope="module")
def revised(spark, tmp_path_factory) -> Warehouse:
    """Merge both batches, rebuilding May after each. Tests must not modify this warehouse."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("revised")))
    for batch in (FIRST_BATCH, REVISIONS):
        merge_batch(warehouse, frame(spark, batch))
        rebuild_window(warehouse, *DEFAULT_SCOPE.window)
    return warehouse


def test_merge_applies_only_newer_versions_and_rewrites_only_affected_partitions(
    spark, warehouse, any_size
):
    bulk_load(warehouse, frame(spark, FIRST_BATCH))
    files_before = files_by_date(warehouse.raw)
    report = merge_batch(warehouse, frame(spark, REVISIONS))

    assert (report.staged, report.inserted, report.replaced, report.raw_total) == (
        8,
        1,
        3,
        15,
    )
    assert read_raw_by_id(warehouse) == after(FIRST_BATCH, REVISIONS)
    expected_dates = {f"2018-05-{day:02}" for day in (1, 3, 4, 14, 20)}
    assert (
        rewritten_dates(warehouse.raw, files_before)
        == set(map(str, report.touched_dates))
        == expected_dates
    )
    assert collect_by_id(warehouse.read_stage()).keys() == {
        row["id"] for row in REVISIONS
    }

    files_before = files_by_date(warehouse.raw)
    assert merge_batch(warehouse, frame(spark, REVISIONS)).affected == 0
    assert files_by_date(warehouse.raw) == files_before


def test_insert_only_partition_keeps_existing_files(spark, warehouse):
    bulk_load(warehouse, frame(spark, FIRST_BATCH))
    [old_file] = files_by_date(warehouse.raw)["2018-05-14"]
    merge_batch(warehouse, frame(spark, REVISIONS))
    files_after = files_by_date(warehouse.raw)["2018-05-14"]
    assert old_file in files_after and len(files_after) == 2


def test_bulk_load_deduplicates_by_id(spark, warehouse):
    latest_row = event("a", "05-15", "06-01")
    bulk_load(warehouse, frame(spark, [event("a"), latest_row]))
    assert read_raw_by_id(warehouse) == {"a": latest_row}


def test_daily_model_reflects_revisions(revised):
    assert sorted(collect_tuples(revised.model.read())) == [
        (parse_date("05-01"), "3.5-4.4", 2, 7.5),
        (parse_date("05-01"), "<3.5", 1, None),
        (parse_date("05-02"), "3.5-4.4", 1, -1.5),
        (parse_date("05-02"), ">=4.5", 1, None),
        (parse_date("05-04"), "<3.5", 1, 8.0),
        (parse_date("05-06"), ">=4.5", 1, 12.25),
        (parse_date("05-10"), "<3.5", 2, 0.13),
        (parse_date("05-14"), "3.5-4.4", 1, None),
        (parse_date("05-14"), ">=4.5", 1, 3.0),
        (parse_date("05-31"), "3.5-4.4", 1, 6.0),
    ]


def test_daily_model_analytics_return_expected_metrics(revised):
    model_df = revised.model.read_window(*DEFAULT_SCOPE.window)
    assert collect_tuples(weighted_depth(model_df)) == [
        row[:3] for row in EXPECTED_DAILY_METRICS
    ]
    assert collect_tuples(rolling_events(model_df)) == [
        (d, n, rolling) for d, n, _, rolling in EXPECTED_DAILY_METRICS
    ]
    assert collect_tuples(bucket_shares(model_df)) == EXPECTED_BUCKET_METRICS


def test_saved_sql_matches_dataframe_results(revised):
    statements = load_saved_statements()
    assert (
        collect_tuples(run_sql(revised, statements["daily_summary"]))
        == EXPECTED_DAILY_METRICS
    )
    assert (
        collect_tuples(run_sql(revised, statements["bucket_summary"]))
        == EXPECTED_BUCKET_METRICS
    )
    comparison_df = run_sql(
        revised, statements["layer_comparison"], "2018-05-20", "2018-06-01"
    )
    assert collect_tuples(comparison_df) == [
        (parse_date("05-20"), 1, 0, 0),
        (parse_date("05-31"), 1, 1, 1),
        (parse_date("06-01"), 1, 1, 0),
    ]
    assert "PartitionFilters: [isnotnull(event_date" in get_physical_plan(comparison_df)
    for view in ("raw_events", "daily_mag_buckets"):
        assert all(
            comment
            for _, _, comment in collect_tuples(run_sql(revised, f"DESCRIBE {view}"))
        )


def test_read_scope_prunes_partitions_and_pushes_down_filters(revised):
    scan_df = revised.read_scope(DEFAULT_SCOPE.during("2018-05-05", "2018-05-09"))
    assert collect_by_id(scan_df).keys() == {"a08"}
    assert {Path(file).parent.name[-5:] for file in scan_df.inputFiles()} == {
        "05-05",
        "05-06",
    }
    assert "PushedFilters: [IsNotNull(mag)" in get_physical_plan(scan_df)


def test_preview_merge_reports_actions_and_changed_columns(spark):
    preview_df = preview_merge(frame(spark, FIRST_BATCH), frame(spark, REVISIONS))
    assert sorted(
        collect_tuples(preview_df.select("id", "action", "changed_columns"))
    ) == [
        ("a01", "update", "updated,mag,depth_km"),
        ("a03", "skip_same", None),
        ("a04", "skip_older", None),
        ("a05", "skip_unversioned", None),
        ("a06", "update", "event_time,updated"),
        ("a08", "skip_unversioned", None),
        ("a12", "update", "updated,mag"),
        ("b01", "insert", None),
    ]


def test_partitions_outside_rebuild_window_stay_stale_until_refresh(spark, warehouse):
    bulk_load(
        warehouse, frame(spark, [event("moves", "04-01"), event("stays", "04-02")])
    )
    refresh_stale_dates(warehouse)
    files_before = files_by_date(warehouse.model)
    merge_batch(warehouse, frame(spark, [event("moves", "05-14", "06-01")]))

    assert rebuild_window(warehouse, *DEFAULT_SCOPE.window) == 3
    assert rewritten_dates(warehouse.model, files_before) == {"2018-05-14"}
    stale_df = find_stale_model_rows(warehouse.model.read(), warehouse.raw.read())
    assert collect_tuples(stale_df) == [(parse_date("04-01"), "<3.5", 1, 0, 10.0, None)]

    assert refresh_stale_dates(warehouse) == {parse_date("04-01")}
    assert {row[0] for row in collect_tuples(warehouse.model.read())} == {
        parse_date("04-02"),
        parse_date("05-14"),
    }
    assert refresh_stale_dates(warehouse) == set()


@pytest.mark.parametrize("missing", ["id", "event_time"])
def test_null_required_field_raises_before_writing_raw_table(spark, warehouse, missing):
    invalid_df = frame(spark, [event("fine"), {**event("faulty"), missing: None}])
    for load in (bulk_load, merge_batch):
        with pytest.raises(MissingRequiredFieldError, match=missing):
            load(warehouse, invalid_df)
    with pytest.raises(MissingRequiredFieldError, match=f"null_{missing}=1"):
        validate_required_fields(invalid_df)
    assert warehouse.raw.count() == 0


@pytest.mark.parametrize("step", ["_describe", "_write", "_empty", "set_schema"])
def test_interrupted_merge_recovers_without_data_loss_or_duplicates(
    spark, warehouse, step
):
    bulk_load(warehouse, frame(spark, FIRST_BATCH))
    with stopping_at(DatePartitionedTable, step):
        merge_batch(warehouse, frame(spark, REVISIONS))
    if step == "_write":
        # Simulate the worst case: an overwrite deletes a partition, then fails before replacing it.
        for file in files_by_date(warehouse.raw)["2018-05-01"]:
            file.unlink()

    expected = (
        after(FIRST_BATCH) if step == "_describe" else after(FIRST_BATCH, REVISIONS)
    )
    assert read_raw_by_id(warehouse) == expected
    assert collect_by_id(
        warehouse.raw.read_window("2018-05-03", "2018-05-04")
    ).keys() == {"a06"}
    merge_batch(warehouse, frame(spark, REVISIONS))
    assert read_raw_by_id(warehouse) == after(FIRST_BATCH, REVISIONS)


def test_large_partition_is_split_into_sorted_non_overlapping_files(
    spark, warehouse, as_if_large
):
    rng = random.Random(4)
    rows = [
        event(f"e{n}", mag=rng.choice([3.0, 4.0]), place=rng.choice("ab"))
        for n in range(400)
    ]
    bulk_load(warehouse, frame(spark, rows))
    warehouse.raw.create_if_missing()

    keys_per_file = sorted(
        [
            tuple(row.values())
            for row in pq.ParquetFile(file).read(["mag", "place"]).to_pylist()
        ]
        for file in files_by_date(warehouse.raw)["2018-05-14"]
    )
    sort_keys = [key for file_keys in keys_per_file for key in file_keys]
    assert len(keys_per_file) > 1 and len(sort_keys) == 400
    assert all(key <= next_key for key, next_key in pairwise(sort_keys))


@settings(max_examples=8, deadline=None, database=None)
@given(st.integers())
def test_upsert_matches_reference_and_is_idempotent(spark, seed):
    rng = random.Random(seed)
    table = after(naive.random_versions(rng, 15, 30))
    batch = naive.random_versions(rng, 60, 30)
    merged_df = apply_upsert(frame(spark, table.values()), frame(spark, batch))
    naive.upsert(table, batch)
    assert (
        collect_by_id(merged_df)
        == collect_by_id(apply_upsert(merged_df, frame(spark, reversed(batch))))
        == table
    )


def test_backlog_replay_matches_sequential_upserts(spark, warehouse, any_size):
    rng = random.Random(6)
    table = after([event("hot")], naive.random_versions(rng, 25, 90))
    bulk_load(warehouse, frame(spark, table.values()))
    batches = {
        batch_id: naive.random_versions(rng, 30, 90) for batch_id in range(-3, 20, 3)
    }
    rows = [
        {**row, "batch_id": batch_id}
        for batch_id, batch in batches.items()
        for row in batch
    ]
    backlog_df = frame(spark, rng.sample(rows, len(rows)), BACKLOG_EVENT)

    expected = [
        (batch_id, len(batch), *naive.upsert(table, batch), len(table))
        for batch_id, batch in batches.items()
    ]
    assert sorted(collect_tuples(replay_batches(warehouse, backlog_df))) == expected
    assert read_raw_by_id(warehouse) == table
    assert {
        row[2:] for row in collect_tuples(replay_batches(warehouse, backlog_df))
    } == {(0, 0, len(table))}
