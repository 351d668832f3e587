"""Tests that streaming results are independent of micro-batch boundaries, restarts and replays."""

from __future__ import annotations

import random
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests import naive
from tests.compare import assert_matches_sql
from tests.rows import (
    utc_timestamp,
    page_body,
    collect_by_id,
    delivery,
    event,
    frame,
    parse_date,
    page,
    collect_tuples,
)
from tests.storage import stopping_at
from tremorlake.analytics.daily_model import build_model
from tremorlake.operators.upsert import latest_versions
from tremorlake.plans.merge import bulk_load
from tremorlake.plans.rebuild import refresh_stale_dates
from tremorlake.schema import DELIVERY, EVENT, RUN_REQUEST
from tremorlake.sources import dataset
from tremorlake.streaming import expected_sql, ingest, sinks, withdrawals
from tremorlake.streaming.changes import ChangeFeed, StrongEventAlerts
from tremorlake.streaming.job import StreamJob
from tremorlake.streaming.monitoring import FeedHealth, ReprocessQueue
from tremorlake.streaming.reviews import ReviewLatency
from tremorlake.streaming.routing import DistinctVersions, ScopeRouting
from tremorlake.streaming.sinks import KeyedTable, StateLog
from tremorlake.streaming.swarms import SwarmSessions

DELIVERIES = naive.random_deliveries(300)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Create a dataset folder with deliveries, a small catalog and a few run requests."""
    path = tmp_path_factory.mktemp("dataset")
    catalog = [
        event("hot", updated="06-03"),
        event("e1", updated=None),
        event("e2", mag=None),
    ]
    requests = [{"run_id": 1}, {"run_id": 2}, {"run_id": 3, "page_limit": 0}]
    requests.append({"run_id": 4, "start_date": "1960-01-01", "min_latitude": -90.0})
    for name, rows, schema in [
        ("feed_features", DELIVERIES, DELIVERY),
        ("raw_events", catalog, EVENT),
        ("run_scopes", requests, RUN_REQUEST),
    ]:
        frame(spark, rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def land_and_process(job: StreamJob, rows: list[dict]) -> None:
    landing_dir = f"{job.folder}/landing"
    frame(job.spark, rows, job.input_schema).coalesce(2).write.parquet(
        landing_dir, mode="append"
    )
    job.catch_up(landing_dir)


def delete_last_commit(job: StreamJob) -> None:
    """Delete the latest checkpoint commit to simulate a crash right after the last batch write."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("kind", "static_input", "statement", "needs_arrival_order"),
    [
        (ChangeFeed, dataset.raw_events, expected_sql.CHANGES, True),
        (StrongEventAlerts, None, expected_sql.ALERTS, True),
        (DistinctVersions, None, expected_sql.DISTINCT_VERSIONS, False),
        (FeedHealth, None, expected_sql.HOURLY_HEALTH, False),
        (ReviewLatency, None, expected_sql.REVIEW_LATENCIES, False),
        (SwarmSessions, None, expected_sql.SWARMS, False),
        (ScopeRouting, dataset.run_scopes, expected_sql.ROUTED_DELIVERIES, False),
        (ReprocessQueue, None, expected_sql.LATE_DATES, False),
    ],
    ids=lambda value: value.__name__ if isinstance(value, type) else "",
)
def test_results_are_unaffected_by_restarts_and_duplicates(
    spark,
    folder,
    tmp_path,
    as_if_large,
    kind,
    static_input,
    statement,
    needs_arrival_order,
):
    job = kind(
        spark, str(tmp_path), *([static_input(spark, folder)] if static_input else [])
    )
    rows = DELIVERIES
    if needs_arrival_order:
        rows = sorted(rows, key=lambda row: (row["received_at"], row["delivery_id"]))

    land_and_process(job, rows[:60] + rows[:10])
    land_and_process(job, rows[60:150][::-1])
    delete_last_commit(job)
    land_and_process(job, rows[150:] + rows[:100])
    assert job.result().count() > 0
    assert_matches_sql(job.result(), statement, folder)


def test_each_scope_partition_is_independently_readable(spark, folder, tmp_path):
    job = ScopeRouting(spark, str(tmp_path), dataset.run_scopes(spark, folder))
    land_and_process(
        job,
        [delivery(1, "06-01", event("a")), delivery(2, "06-01", event("b", "04-01"))],
    )
    assert collect_by_id(job.scope_rows(1)).keys() == {"a"}
    assert collect_by_id(spark.read.parquet(f"{tmp_path}/matches/run_id=4")).keys() == {
        "a",
        "b",
    }


def test_late_event_merges_two_sessions(spark, tmp_path):
    job = SwarmSessions(spark, str(tmp_path))
    times = ["05-01 00:00"] * 3 + ["05-01 06:00"] * 3 + ["05-01 09:00:00.001"]
    land_and_process(
        job,
        [
            delivery(n, "05-02", event(f"e{n % 5}", time))
            for n, time in enumerate(times)
        ],
    )
    assert [row[4] for row in collect_tuples(job.result())] == [3, 3]
    land_and_process(job, [delivery(9, "12-31", event("late", "05-01 03:00", mag=4.0))])
    assert collect_tuples(job.result()) == [
        (36, -120, utc_timestamp("05-01 00:00"), utc_timestamp("05-01 06:00"), 6, 4.0)
    ]


def test_keyed_table_preserves_rows_across_snapshots_and_replays(spark, tmp_path):
    schema = "key long, value long"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    expected: dict[int, int | None] = {}
    assert table.read().count() == 0
    for batch_id in (0, 1, 2, 2, 3, 4):
        changes = {batch_id: batch_id, 99: None if batch_id % 2 else batch_id}
        changes_df = frame(
            spark, [{"key": k, "value": v} for k, v in changes.items()], schema
        )
        table.upsert(
            changes_df, batch_id, frame(spark, [{"key": batch_id - 3}], "key long")
        )
        expected |= changes
        expected.pop(batch_id - 3, None)
        assert dict(collect_tuples(table.read())) == expected
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch_id=4"
    }


def test_page_ingest_matches_sequential_upserts_after_crash(spark, warehouse):
    rng = random.Random(9)
    expected = {"moves": event("moves", "04-01")}
    bulk_load(warehouse, frame(spark, expected.values()))
    refresh_stale_dates(warehouse)
    versions_by_page = [naive.random_versions(rng, 8, ids=40) for _ in range(14)]
    versions_by_page.append([event("moves", "05-01", "06-01")])
    pages = [
        page(n, page_body(*versions)) for n, versions in enumerate(versions_by_page)
    ]
    pages.append(page(99, page_body(event("on a broken page"), {}), fetch_id=14))

    job = ingest.PageIngest(warehouse)
    land_and_process(job, pages[:6][::-1])
    with stopping_at(ingest, "refresh_stale_dates"):
        land_and_process(job, pages[6:])
    job.catch_up(f"{job.folder}/landing")

    for versions in versions_by_page:
        naive.upsert(expected, [row for row in versions if row["mag"] is not None])
    assert collect_by_id(warehouse.raw.read().drop("event_date")) == expected
    assert sorted(collect_tuples(job.result())) == sorted(
        collect_tuples(build_model(frame(spark, expected.values())))
    )
    assert collect_tuples(job.skipped_pages()) == [(99, "missing_id", 1)]


def test_stale_version_does_not_restore_withdrawn_event(spark, warehouse, monkeypatch):
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 1)
    existing = [event("gone", "05-01"), event("back"), event("frozen", updated=None)]
    bulk_load(warehouse, frame(spark, [*existing, event("tied", updated="05-20")]))
    deletions = [
        delivery(n, "05-21", event(key, None, "05-20", status="DELETED"))
        for n, key in enumerate(["gone", "back", "frozen", "tied", "unseen"])
    ]
    versions = [
        event("gone", "05-01", "05-19"),
        event("gone", updated=None),
        event("unseen"),
        event("back", updated="05-22", mag=5.0),
    ]

    job = withdrawals.DeliveryIngest(warehouse)
    with stopping_at(withdrawals, "refresh_stale_dates"):
        land_and_process(job, deletions)
    assert collect_by_id(warehouse.raw.read()).keys() == {"frozen", "tied"}
    land_and_process(
        job, [delivery(n, "05-23", version) for n, version in enumerate(versions, 10)]
    )
    land_and_process(job, [delivery(20, "05-24", event(None))])
    assert collect_by_id(warehouse.raw.read()).keys() == {"back", "frozen", "tied"}
    expected = [
        (parse_date("05-14"), "<3.5", 2, 10.0),
        (parse_date("05-14"), ">=4.5", 1, 10.0),
    ]
    assert sorted(collect_tuples(job.result())) == expected


def test_state_files_read_per_micro_batch_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 2)
    schema = "id string, updated long"
    log = StateLog(spark, str(tmp_path / "log"), schema, "id", latest_versions)
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 6):
        log.write(
            batch_id,
            frame(spark, [{"id": "a", "updated": batch_id}], schema).coalesce(1),
        )
        assert len(log.state(before=batch_id + 1).inputFiles()) <= 3
    assert sorted(collect_tuples(log.state(before=7))) == [("a", 5, 5), ("a", 6, 6)]
    assert log.read().count() == 7


def test_backlog_is_processed_in_order_across_micro_batches(spark, folder, tmp_path):
    job = StrongEventAlerts(spark, str(tmp_path))
    landing_dir = str(tmp_path / "landing")
    rows = sorted(DELIVERIES, key=lambda row: (row["received_at"], row["delivery_id"]))
    for chunk in (rows[:90], rows[90:200], rows[200:]):
        frame(spark, chunk, DELIVERY).coalesce(1).write.parquet(
            landing_dir, mode="append"
        )
    job.catch_up(landing_dir, max_bytes=1)
    assert len(list(Path(job.folder, "checkpoint", "commits").glob("[0-9]*"))) == 3
    assert_matches_sql(job.result(), expected_sql.ALERTS, folder)


def test_batch_applies_upserts_and_deletions_in_single_rewrite(
    spark, warehouse, any_size
):
    existing = [
        event("gone"),
        event("revised"),
        event("back", "05-02"),
        event("alone", "05-01"),
    ]
    unchanged = event("stays", "05-02")
    bulk_load(warehouse, frame(spark, [*existing, unchanged]))
    upserts = [
        event(key, "05-02", "05-22", mag=5.0) for key in ("revised", "back", "new")
    ]
    deletions = [
        event(key, None, "05-20", status="deleted") for key in ("gone", "back", "alone")
    ]
    rows = [
        delivery(n, "05-23", version) for n, version in enumerate(upserts + deletions)
    ]

    warehouse.raw.rewrite_dates = Mock(wraps=warehouse.raw.rewrite_dates)
    job = withdrawals.DeliveryIngest(warehouse)
    job.apply(frame(spark, rows, DELIVERY), 0)
    assert warehouse.raw.rewrite_dates.call_count == 1
    assert collect_by_id(warehouse.raw.read().drop("event_date")) == {
        r["id"]: r for r in [*upserts, unchanged]
    }
    expected = [
        (parse_date("05-02"), "<3.5", 1, 10.0),
        (parse_date("05-02"), ">=4.5", 3, 10.0),
    ]
    assert sorted(collect_tuples(job.result())) == expected
