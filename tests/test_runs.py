"""End-to-end tests for batch ETL, resets, daily intervals, run request replay and the CLI."""

from __future__ import annotations

import json
from datetime import timedelta
from pathlib import Path

import pytest

from tests.rows import (
    page_body,
    collect_by_id,
    event,
    frame,
    parse_date,
    page,
    collect_tuples,
)
from tests.storage import files_by_date, stopping_at
from tremorlake import cli, files
from tremorlake.errors import MalformedResponseError
from tremorlake.plans import daily
from tremorlake.plans.batch import RunReport, run_etl
from tremorlake.plans.merge import bulk_load
from tremorlake.plans.rebuild import refresh_stale_dates
from tremorlake.plans.replay import replay_runs
from tremorlake.schema import RUN_REQUEST, SAVED_PAGE
from tremorlake.scope import Scope
from tremorlake.scratch import create_scratch_folder, get_checkpoint_folder, short_lived
from tremorlake.sources.mirror import write_mirror

NO_DELAY_RETRY = daily.RetryPolicy(delay=timedelta(0))


@pytest.fixture
def pages(spark):
    body = page_body(event("a"), event("a"), event("b", "05-31"), event("c", "06-01"))
    return frame(
        spark, [page(1, body), page(2, page_body(event("lost"), {}))], SAVED_PAGE
    )


@pytest.fixture
def loaded(spark, warehouse):
    """Load raw and model tables with an April event and a newer ``a`` than the one in ``pages``."""
    catalog = [event("old", "04-01"), event("a", updated="07-01", mag=5.0)]
    bulk_load(warehouse, frame(spark, catalog))
    refresh_stale_dates(warehouse)
    return warehouse


def test_first_run_creates_tables_and_rerun_is_idempotent(pages, warehouse):
    assert run_etl(pages, warehouse.root) == RunReport(1, 3, 3, 2, 2, 2, 2)
    model = sorted(collect_tuples(warehouse.model.read()))
    raw_files = files_by_date(warehouse.raw)
    assert run_etl(pages, warehouse.root) == RunReport(1, 3, 3, 2, 0, 2, 2)
    assert sorted(collect_tuples(warehouse.model.read())) == model
    assert files_by_date(warehouse.raw) == raw_files


def test_strict_run_writes_only_report_on_failed_fetch(pages, warehouse):
    with pytest.raises(MalformedResponseError):
        run_etl(pages, warehouse.root, strict=True)
    assert [path.name for path in Path(warehouse.root).iterdir()] == ["reports"]


def test_run_persists_all_failed_fetches(spark, warehouse):
    rows = [
        page(0, page_body(event("a"))),
        page(1, page_body({})),
        *[page(n, None) for n in range(2, 40)],
    ]
    assert run_etl(frame(spark, rows, SAVED_PAGE), warehouse.root).failed_fetches == 39
    expected = [(1, "missing_id"), *[(n, "bad_page") for n in range(2, 40)]]
    assert (
        sorted(collect_tuples(warehouse.failed_fetches().drop("reported_at")))
        == expected
    )


def test_load_exits_with_error_when_all_fetches_fail(spark, warehouse, tmp_path):
    pages_dir = tmp_path / "saved"
    pages_dir.mkdir()
    (pages_dir / "1.json").write_text(page_body(event("a")))
    (pages_dir / "notes.txt").write_text("not a page")
    for command in ("run", "ingest"):
        assert (
            cli.main(
                [command, "--root", warehouse.root, "--page-files", str(pages_dir)]
            )
            == 2
        )
    assert not warehouse.raw.exists()


def test_empty_batch_is_noop_even_with_reset(pages, loaded):
    def list_table_files() -> list[Path]:
        return sorted(
            f for layer in ("raw", "model") for f in Path(loaded.root, layer).rglob("*")
        )

    files_before = list_table_files()
    report = run_etl(pages, loaded.root, Scope(min_magnitude=9.5), reset=True)
    assert report == RunReport(1, 0, 0, 0, 0, 2, 2)
    assert list_table_files() == files_before


def test_reset_discards_old_partitions_and_newer_versions(pages, loaded):
    run_etl(pages, loaded.root, reset=True)
    assert collect_by_id(loaded.raw.read())["a"]["mag"] == 3.0
    for table in (loaded.raw, loaded.model):
        assert files_by_date(table).keys() == {"2018-05-14", "2018-05-31"}


def test_reset_does_not_overwrite_folder_with_unrelated_files(pages, warehouse):
    unrelated_file = Path(warehouse.raw.path, "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("not a table")
    with pytest.raises(FileExistsError):
        run_etl(pages, warehouse.root, reset=True)
    assert unrelated_file.exists()


def test_interval_covers_two_dates_and_recovers_from_crash_between_tasks(
    pages, warehouse
):
    interval_args = (pages, warehouse.root, "2018-05-31", "2018-06-01")
    with stopping_at(daily, "model_task"):
        daily.run_interval(*interval_args, retry=NO_DELAY_RETRY)
    assert daily.run_interval(*interval_args) == 2
    assert collect_by_id(warehouse.raw.read()).keys() == {"b", "c"}
    assert {row[0] for row in collect_tuples(warehouse.model.read())} == {
        parse_date("05-31"),
        parse_date("06-01"),
    }


def test_catch_up_rebuilds_model_when_nothing_is_fetched(spark, pages, warehouse):
    bulk_load(warehouse, frame(spark, [event("old", "04-02")]))
    warehouse.stage(frame(spark, [event("of an earlier run", "04-02")]))
    report = daily.catch_up(pages, warehouse.root, "2018-04-01", "2018-04-03")
    assert sorted(collect_tuples(report)) == [
        (parse_date("04-01"), 0, 1),
        (parse_date("04-02"), 0, 1),
        (parse_date("04-03"), 0, 0),
    ]


def test_task_is_attempted_three_times_unless_input_is_malformed():
    def flaky_task():
        if failures:
            raise failures.pop()
        return "done"

    failures = [OSError()] * 2
    assert NO_DELAY_RETRY.run(flaky_task) == "done"
    for failures in ([OSError()] * 3, [MalformedResponseError()]):
        with pytest.raises(type(failures[0])):
            NO_DELAY_RETRY.run(flaky_task)


@pytest.mark.parametrize("resets", [False, True])
def test_replay_applies_run_requests_in_order(spark, loaded, resets):
    feed = [event("a"), event("b", "05-31"), event("old", "04-01", "06-01")]
    requests = [
        {"start_date": "2018-04-01"},
        {"page_limit": 0, "reset_flag": True},
        {"min_magnitude": 9.0, "reset_flag": True},
        {"start_date": "2018-05-31", "reset_flag": resets},
        {},
    ]
    requests_df = frame(
        spark, [{"run_id": n, **r} for n, r in enumerate(requests)], RUN_REQUEST
    )
    assert sorted(
        collect_tuples(replay_runs(loaded, frame(spark, feed), requests_df))
    ) == [
        (0, "loaded", 3, 2, 3),
        (1, "invalid", 0, 0, 3),
        (2, "empty", 0, 0, 3),
        (3, "loaded", 1, 1, 1) if resets else (3, "loaded", 1, 0, 3),
        (4, "loaded", 2, 1, 2) if resets else (4, "loaded", 2, 0, 3),
    ]
    magnitudes = dict(collect_tuples(loaded.raw.read().select("id", "mag")))
    assert magnitudes == (
        {"a": 3.0, "b": 3.0} if resets else {"a": 5.0, "b": 3.0, "old": 3.0}
    )


def test_scratch_uses_checkpoint_folder_and_cleanup_is_scoped_to_context(spark):
    outer_folder = create_scratch_folder(spark, "lasting")
    with short_lived():
        inner_folder = create_scratch_folder(spark, "passing")
        assert inner_folder.startswith(get_checkpoint_folder(spark)) and files.exists(
            spark, inner_folder
        )
    assert files.exists(spark, outer_folder) and not files.exists(spark, inner_folder)


def test_cli_batch_commands(spark, tmp_path, capsys):
    root_args = ["--root", str(tmp_path / "tables")]
    mirror_path = str(tmp_path / "mirror")
    write_mirror(
        frame(spark, [event("a"), event("b", mag=2.5), event("c", "05-20")]),
        mirror_path,
    )

    def run_cli(*args: str) -> dict:
        assert cli.main([*args, *root_args]) == 0
        return json.loads(capsys.readouterr().out)

    scope_args = ["--end-date", "2018-05-14", "--min-magnitude", "2.5"]
    assert run_cli("run", "--feed", mirror_path, *scope_args)["affected"] == 2
    assert run_cli("ingest", "--feed", mirror_path, "--start-date", "2018-05-20") == {
        "fetched": 1
    }
    assert run_cli("refresh") == {"refreshed_dates": 1}
    assert run_cli("model") == {"model_total": 2}
    assert cli.main(["sql", "bucket_summary", *root_args]) == 0
    assert "100.0" in capsys.readouterr().out
    assert cli.main(["model", "--start-date", "2018-13-01", *root_args]) == 2


def test_cli_streams_files_from_landing_folder(spark, warehouse, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "1.json").write_text(
        json.dumps(json.loads(page_body(event("a"))), indent=2)
    )
    (landing_dir / "2.json").write_text(page_body(event("b"), {}))
    assert (
        cli.main(["stream", "--root", warehouse.root, "--page-files", str(landing_dir)])
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {"skipped_pages": 1}
    assert collect_tuples(warehouse.model.read()) == [
        (parse_date("05-14"), "<3.5", 1, 10.0)
    ]
