"""Load and query a seismic event warehouse."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, fields
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tremorlake.errors import MalformedResponseError, InputValidationError
from tremorlake.plans import analyst_sql, daily
from tremorlake.plans.batch import run_etl
from tremorlake.plans.downloads import download_interval, ingest_downloads
from tremorlake.plans.rebuild import refresh_stale_dates
from tremorlake.plans.withdrawals import withdraw_events
from tremorlake.schema import DELIVERY
from tremorlake.scope import Scope
from tremorlake.session import MAX_BATCH_BYTES, build_session
from tremorlake.sources.feed import fetch_pages
from tremorlake.sources.mirror import open_feed
from tremorlake.sources.page_files import read_page_files, stream_page_files
from tremorlake.sources.pages import read_page_table
from tremorlake.sources.recorded import RecordedFeed
from tremorlake.streaming.ingest import PageIngest
from tremorlake.tables.compaction import TARGET_FILE_BYTES, compact
from tremorlake.tables.warehouse import Warehouse

log = logging.getLogger(__name__)


def _pages(spark: SparkSession, options: argparse.Namespace, scope: Scope) -> DataFrame:
    if options.feed:
        feed = open_feed(spark, options.feed)
        return fetch_pages(spark, feed, scope, connections=options.connections)
    if options.page_files:
        return read_page_files(spark, options.page_files)
    return read_page_table(spark, options.page_table)


def _validation_options(options: argparse.Namespace) -> dict[str, bool]:
    """Return validation flags: always require a valid fetch, and force strict mode for downloads."""
    return {"strict": options.strict or bool(options.feed), "require_any": True}


def _run(spark: SparkSession, options: argparse.Namespace, scope: Scope) -> dict:
    """Load or backfill a scope and rebuild the model for its date range."""
    pages = _pages(spark, options, scope)
    report = run_etl(
        pages, options.root, scope, reset=options.reset, **_validation_options(options)
    )
    return asdict(report)


def _ingest(spark: SparkSession, options: argparse.Namespace, scope: Scope) -> dict:
    """Upsert an interval's events into the raw table (first daily task)."""
    pages = _pages(spark, options, scope)
    validation = _validation_options(options)
    return {
        "fetched": daily.ingest_task(
            pages, options.root, *scope.window, scope, **validation
        )
    }


def _model(spark: SparkSession, options: argparse.Namespace, scope: Scope) -> dict:
    """Rebuild a date range of the model from the raw table (second daily task)."""
    return {"model_total": daily.model_task(spark, options.root, *scope.window)}


def _build_retry_policy(options: argparse.Namespace) -> daily.RetryPolicy:
    return daily.RetryPolicy(options.retries, timedelta(seconds=options.retry_seconds))


def _daily(spark: SparkSession, options: argparse.Namespace, scope: Scope) -> dict:
    """Run both daily tasks against a live feed. Each retry downloads the interval again."""
    feed = open_feed(spark, options.feed)
    retry = _build_retry_policy(options)
    return {
        "fetched": download_interval(
            spark, feed, options.root, *scope.window, scope, retry
        )
    }


def _replay(spark: SparkSession, options: argparse.Namespace, scope: Scope) -> dict:
    """Replay every fetch from its saved pages, with retries, and upsert the successful ones."""
    feed = RecordedFeed(read_page_table(spark, options.page_table), options.retries + 1)
    warehouse = Warehouse(spark, options.root)
    outcomes = ingest_downloads(
        warehouse, feed.fetches(), feed.download, _build_retry_policy(options)
    )
    counts = dict(outcomes.groupBy("outcome").count().collect())
    if counts.keys() == {"failed"}:
        raise MalformedResponseError(
            f"all {counts['failed']} fetches failed; see {warehouse.failures_path}"
        )
    return counts


def _withdraw(spark: SparkSession, options: argparse.Namespace, scope: Scope) -> dict:
    """Apply the feed's event deletions to the raw table and the model."""
    deliveries = spark.read.schema(DELIVERY).parquet(*options.deliveries)
    return asdict(withdraw_events(Warehouse(spark, options.root), deliveries))


def _compact(spark: SparkSession, options: argparse.Namespace, scope: Scope) -> dict:
    """Compact small files in the raw table's fragmented date partitions."""
    raw_table = Warehouse(spark, options.root).raw
    return {"compacted_dates": len(compact(raw_table, options.target_file_bytes))}


def _publish(spark: SparkSession, options: argparse.Namespace, scope: Scope) -> None:
    """Register the raw table and the model in the session catalog."""
    Warehouse(spark, options.root).publish()


def _refresh(spark: SparkSession, options: argparse.Namespace, scope: Scope) -> dict:
    """Rebuild the model for every date whose raw data has changed."""
    return {"refreshed_dates": len(refresh_stale_dates(Warehouse(spark, options.root)))}


def _stream(spark: SparkSession, options: argparse.Namespace, scope: Scope) -> dict:
    """Stream saved pages from a landing folder into the raw table and the model."""
    job = PageIngest(Warehouse(spark, options.root), scope)
    if options.page_files:
        pages = stream_page_files(spark, options.page_files, options.max_batch_bytes)
    else:
        pages = job.landed(options.page_table, options.max_batch_bytes)
    job.start(pages, options.every).awaitTermination()
    return {"skipped_pages": job.skipped_pages().count()}


def _sql(spark: SparkSession, options: argparse.Namespace, scope: Scope) -> None:
    """Run a saved statement or a SQL file against the raw table and the model."""
    saved_sql = analyst_sql.load_saved_statements()
    statement = saved_sql.get(options.statement) or Path(options.statement).read_text(
        encoding="utf-8"
    )
    result = analyst_sql.run_sql(
        Warehouse(spark, options.root), statement, *scope.window
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _add_page_source_args(parser: argparse.ArgumentParser):
    """Add and return a required, mutually exclusive group of page source options."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--page-table", help="Parquet folder of saved pages")
    source_group.add_argument("--page-files", help="folder of GeoJSON files")
    return source_group


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, exposing every ``Scope`` field as an option."""
    root, window, area, source = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    root.add_argument("--root", required=True, help="folder of the stored tables")
    for field in fields(Scope):
        is_date = isinstance(field.default, date)
        parent_parser = (
            window if is_date else source if field.name == "page_limit" else area
        )
        parent_parser.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=str if is_date else type(field.default),
            default=field.default,
            help="default: %(default)s",
        )
    source_group = _add_page_source_args(source)
    source_group.add_argument(
        "--feed", help="query URL of an FDSN event service, or a mirror folder"
    )
    source.add_argument(
        "--connections", type=int, default=4, help="requests to the feed at once"
    )
    source.add_argument(
        "--strict", action="store_true", help="stop at any broken fetch"
    )
    retries = argparse.ArgumentParser(add_help=False)
    default_retry = daily.DEFAULT_RETRY
    retries.add_argument("--retries", type=int, default=default_retry.times)
    retries.add_argument(
        "--retry-seconds", type=float, default=default_retry.delay.total_seconds()
    )

    parser = argparse.ArgumentParser(prog="tremorlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, parents=[root, *parents]
        )
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run, window, area, source)
    run_parser.add_argument(
        "--reset", action="store_true", help="discard both tables before loading"
    )
    add_command("ingest", _ingest, window, area, source)
    add_command("model", _model, window)
    add_command("daily", _daily, window, area, retries).add_argument(
        "--feed", required=True
    )
    add_command("replay", _replay, retries).add_argument("--page-table", required=True)
    add_command("refresh", _refresh)
    withdraw_parser = add_command("withdraw", _withdraw)
    withdraw_parser.add_argument(
        "deliveries", nargs="+", help="Parquet logs of deletions and versions"
    )
    add_command("compact", _compact).add_argument(
        "--target-file-bytes", type=int, default=TARGET_FILE_BYTES
    )
    add_command("publish", _publish)
    stream_parser = add_command("stream", _stream, area)
    _add_page_source_args(stream_parser)
    stream_parser.add_argument("--max-batch-bytes", type=int, default=MAX_BATCH_BYTES)
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; default: stop when caught up"
    )
    sql_parser = add_command("sql", _sql, window)
    statement_names = ", ".join(sorted(analyst_sql.load_saved_statements()))
    sql_parser.add_argument("statement", help=f"a file, or one of {statement_names}")
    sql_parser.add_argument(
        "--output", help="new folder for the whole answer as Parquet"
    )
    sql_parser.add_argument(
        "--show", type=int, default=100, help="rows to print without --output"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print its counts as JSON. Return 2 if input validation fails."""
    options = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    scope_args = {
        f.name: getattr(options, f.name)
        for f in fields(Scope)
        if hasattr(options, f.name)
    }
    try:
        scope = Scope(**scope_args)
        counts = options.action(
            SparkSession.getActiveSession() or build_session(), options, scope
        )
    except InputValidationError as error:
        log.error("%s", error)
        return 2
    if counts is not None:
        print(json.dumps(counts))
    return 0
