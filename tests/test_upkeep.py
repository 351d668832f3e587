"""Tests for event withdrawals, compaction, catalog registration and download retries."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, dataset_folder
from tests.rows import (
    page_body,
    collect_by_id,
    delivery,
    event,
    frame,
    parse_date,
    page,
    collect_tuples,
)
from tests.storage import files_by_date, rewritten_dates, stopping_at
from tremorlake import cli
from tremorlake.analytics.daily_model import totals_by_bucket
from tremorlake.plans import withdrawals
from tremorlake.plans.daily import RetryPolicy
from tremorlake.plans.downloads import download_interval, ingest_downloads
from tremorlake.plans.merge import bulk_load, merge_batch
from tremorlake.plans.rebuild import refresh_stale_dates
from tremorlake.plans.withdrawals import WithdrawalReport, withdraw_events
from tremorlake.schema import DELIVERY, GAP, SAVED_PAGE
from tremorlake.session import create_small_dataframe
from tremorlake.sources.recorded import RecordedFeed
from tremorlake.tables import expected_sql, queries
from tremorlake.tables.compaction import compact
from tremorlake.tables.dated import DatePartitionedTable
from tremorlake.tables.evolution import add_columns
from tremorlake.tables.warehouse import Warehouse

NO_DELAY_RETRY = RetryPolicy(delay=timedelta(0))


def test_withdrawal_applies_only_newer_unsuperseded_deletions_after_crash(
    spark, warehouse
):
    retained = [
        event("same"),
        event("revived"),
        event("frozen", updated=None),
        event("Gone", "05-02"),
    ]
    bulk_load(
        warehouse,
        frame(spark, [*retained, event("gone", "05-01"), event("blank", mag=None)]),
    )
    refresh_stale_dates(warehouse)
    versions = [
        event(key, None, "06-01", status="DELETED")
        for key in ("gone", "blank", "frozen")
    ]
    versions += [
        event("same", status="deleted"),
        event("Gone", updated="06-01", status="deleted "),
    ]
    versions += [
        event("revived", updated="06-01", status=status) for status in ("deleted", None)
    ]
    deliveries = frame(
        spark, [delivery(n, "07-01", row) for n, row in enumerate(versions)], DELIVERY
    )

    files_before = files_by_date(warehouse.model)
    with stopping_at(withdrawals, "rebuild_dates"):
        withdraw_events(warehouse, deliveries)
    assert withdraw_events(warehouse, deliveries) == WithdrawalReport(
        removed=0, remaining=4
    )
    assert collect_by_id(warehouse.raw.read()).keys() == {row["id"] for row in retained}
    expected = [
        (parse_date("05-02"), "<3.5", 1, 10.0),
        (parse_date("05-14"), "<3.5", 3, 10.0),
    ]
    assert sorted(collect_tuples(warehouse.model.read())) == expected
    assert rewritten_dates(warehouse.model, files_before) == {
        "2018-05-01",
        "2018-05-14",
    }


def test_compaction_clusters_fragmented_partitions_once_after_crash(spark, warehouse):
    rng = random.Random(1)
    rows = [
        event(f"e{n}", mag=rng.random(), event_date=parse_date("05-14"))
        for n in range(1200)
    ]
    bulk_load(warehouse, frame(spark, [event("other", "05-01")]))
    for offset in range(0, 1200, 200):
        warehouse.raw.append(
            frame(spark, rows[offset : offset + 200], warehouse.raw.schema), 200
        )
    files_before = files_by_date(warehouse.raw)
    rows_before = collect_by_id(warehouse.raw.read())

    with stopping_at(DatePartitionedTable, "_write"):
        compact(warehouse.raw, 16_000)
    compact(warehouse.raw, 16_000)
    assert (
        collect_by_id(warehouse.raw.read()) == rows_before
        and compact(warehouse.raw, 16_000) == set()
    )
    assert rewritten_dates(warehouse.raw, files_before) == {"2018-05-14"}
    compacted_files = files_by_date(warehouse.raw)["2018-05-14"]
    mags_by_file = sorted(
        pq.ParquetFile(file).read(["mag"])["mag"].to_pylist()
        for file in compacted_files
    )
    assert 1 < len(mags_by_file) < 6 and all(
        a <= b for a, b in pairwise(sum(mags_by_file, []))
    )


def test_published_tables_reflect_loads_deletions_and_new_columns(
    spark, warehouse, tmp_path
):
    warehouse.publish(repoint=True)
    assert spark.table("raw.events").count() == 0
    merge_batch(warehouse, frame(spark, [event("a"), event("b", "05-01")]))
    merge_batch(warehouse, frame(spark, [event("a", "05-20", "06-01")]))
    assert spark.table("raw.events").count() == 2
    warehouse.raw.delete_window("2018-05-01", "2018-05-01")
    add_columns(warehouse.raw, GAP)
    warehouse.publish()
    for session in (spark, spark.newSession()):
        actual = session.sql("SELECT id, event_date, gap FROM raw.events")
        assert collect_tuples(actual) == [("a", parse_date("05-20"), None)]
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path / "other")).publish()


def test_data_dictionary_matches_sql_and_has_no_missing_descriptions(spark):
    folder = dataset_folder("sf0.001")
    data_dictionary = queries.catalog_registration(spark, folder)
    documented = data_dictionary.filter(
        "table_description != '' AND column_description != ''"
    )
    counts = documented.drop("table_description", "column_description")
    assert_matches_sql(counts, expected_sql.COLUMN_COUNTS, folder)


def test_append_resolves_columns_by_position_and_totals_count_distinct_dates(
    spark, warehouse
):
    swapped_schema = (
        "day date, event_count string, avg_depth_km long, mag_bucket double"
    )
    warehouse.prepare()
    for count in (2, 5):
        warehouse.model.append(
            create_small_dataframe(
                spark, [(parse_date("05-01"), "<3.5", count, 1.5)], swapped_schema
            )
        )
    assert sorted(collect_tuples(warehouse.model.read()))[0] == (
        parse_date("05-01"),
        "<3.5",
        2,
        1.5,
    )
    assert collect_tuples(totals_by_bucket(warehouse.model.read())) == [("<3.5", 7, 1)]


def test_recorded_fetches_are_retried_from_first_page(spark, warehouse):
    # Synthetic responses that simulate feed failures.
    responses = [
        *[(1, offset, page_body(event(f"long{offset}"))) for offset in range(1, 7)],
        *[(1, 7, page_body()), (1, 9, "never asked for")],
        *[
            (2, 1, page_body(event("stale"))),
            (2, 1, page_body(event("fresh"))),
            (2, 2, "{"),
            (2, 2, page_body()),
        ],
        *[
            (3, 1, page_body(event("lost"))),
            (4, 2, page_body()),
            (5, 1, page_body({})),
            (6, 1, page_body()),
        ],
    ]
    rows = [
        page(n, body, fetch_id, page_offset=offset, page_limit=1)
        for n, (fetch_id, offset, body) in enumerate(responses)
    ]
    feed = RecordedFeed(
        frame(spark, [*rows, page(99, page_body(), 7, page_limit=0)], SAVED_PAGE), 3
    )
    assert sorted(
        collect_tuples(
            ingest_downloads(warehouse, feed.fetches(), feed.download, NO_DELAY_RETRY)
        )
    ) == [
        (1, 1, "loaded", 6, None, None),
        (2, 2, "loaded", 1, 2, "bad_page"),
        (3, 3, "failed", 0, 2, "no_response"),
        (4, 3, "failed", 0, 1, "no_response"),
        (5, 3, "failed", 0, 1, "bad_feature"),
        (6, 1, "empty", 0, None, None),
        (7, 3, "failed", 0, 1, "bad_page"),
    ]
    assert collect_by_id(warehouse.raw.read()).keys() == {
        "fresh",
        *[f"long{n}" for n in range(1, 7)],
    }
    assert sorted(row[0] for row in collect_tuples(warehouse.failed_fetches())) == [
        3,
        4,
        5,
        7,
    ]


def test_replay_exits_with_error_when_all_fetches_fail(spark, warehouse, tmp_path):
    table_path = str(tmp_path / "pages")
    frame(spark, [page(1, None)], SAVED_PAGE).write.parquet(table_path)
    assert (
        cli.main(
            [
                "replay",
                "--root",
                warehouse.root,
                "--page-table",
                table_path,
                "--retries=0",
            ]
        )
        == 2
    )
    assert not warehouse.raw.exists()


def test_download_succeeds_on_retry_after_transient_failure(spark, warehouse, tmp_path):
    request_marker = tmp_path / "asked"
    response = page_body(event("a"))

    class FlakyFeed:
        def page(self, part, offset, limit):
            is_retry = request_marker.exists()
            request_marker.touch()
            return response if is_retry else response[:40]

        def holds_more_than(self, part, events):
            return False

    day = "2018-05-14"
    assert (
        download_interval(
            spark, FlakyFeed(), warehouse.root, day, day, retry=NO_DELAY_RETRY
        )
        == 1
    )
    assert collect_tuples(warehouse.model.read()) == [
        (parse_date("05-14"), "<3.5", 1, 10.0)
    ]
    assert warehouse.failed_fetches().count() == 1
