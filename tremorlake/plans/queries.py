"""Entry points that run load jobs on a dataset folder, each using a scratch copy of its tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, trunc

from tremorlake.audits.layers import find_missing_dates
from tremorlake.functions.times import utc_date
from tremorlake.operators.skew import join_skewed
from tremorlake.operators.upsert import latest_versions
from tremorlake.plans.analyst_sql import run_sql, load_saved_statements
from tremorlake.plans.batch import read_batch, run_etl
from tremorlake.plans.daily import (
    RetryPolicy,
    backfill_intervals,
    catch_up,
    run_interval,
)
from tremorlake.plans.downloads import ingest_downloads
from tremorlake.plans.merge import merge_batch
from tremorlake.plans.quarantine import stage_with_quarantine
from tremorlake.plans.rebuild import rebuild_window, refresh_stale_dates
from tremorlake.plans.replay import replay_batches, replay_runs
from tremorlake.plans.withdrawals import withdraw_events
from tremorlake.plans.workspace import create_empty_warehouse, create_seeded_warehouse
from tremorlake.schema import GAP
from tremorlake.scope import DEFAULT_SCOPE, Scope
from tremorlake.scratch import save, short_lived
from tremorlake.session import core_count, create_small_dataframe
from tremorlake.sources import dataset
from tremorlake.sources.deliveries import flatten_deliveries
from tremorlake.sources.recorded import RecordedFeed
from tremorlake.tables.evolution import add_columns

ONE_DAY = DEFAULT_SCOPE.during("2018-05-14", "2018-05-14")
HAWAII_JANUARY_2020 = Scope(
    start_date="2020-01-01",
    end_date="2020-01-31",
    min_magnitude=2.5,
    min_latitude=18.0,
    max_latitude=23.0,
    min_longitude=-160.0,
    max_longitude=-154.0,
)

_BYTES_PER_FETCH = 32


def batch_etl_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch ETL on the saved pages for the default scope and return the daily model."""
    warehouse = create_seeded_warehouse(spark, folder)
    run_etl(dataset.read_feed_pages(spark, folder), warehouse.root)
    return warehouse.model.read()


def batch_etl_rerun_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch ETL twice and return audit counts per run. The rerun affects no rows."""
    warehouse = create_seeded_warehouse(spark, folder)
    metric_names = ["fetched", "staged_ids", "affected", "raw_total", "model_total"]
    rows = []
    for run_number in (1, 2):
        report = run_etl(dataset.read_feed_pages(spark, folder), warehouse.root)
        rows.append([run_number, *[getattr(report, name) for name in metric_names]])
    return create_small_dataframe(
        spark,
        rows,
        ", ".join(["run_number int", *[f"{name} long" for name in metric_names]]),
    )


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row counts reported by an initial load into an empty warehouse."""
    report = run_etl(
        dataset.read_feed_pages(spark, folder), create_empty_warehouse(spark).root
    )
    row = (report.fetched, report.staged, report.raw_total, report.model_total)
    return create_small_dataframe(
        spark, [row], "fetched long, staged long, raw_total long, model_total long"
    )


def backfill_single_day(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess a single day and return the full model."""
    warehouse = create_seeded_warehouse(spark, folder, with_model=True)
    run_etl(dataset.read_feed_pages(spark, folder), warehouse.root, ONE_DAY)
    return warehouse.model.read()


def backfill_other_region(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill with a different month, region and minimum magnitude, and return the raw table."""
    warehouse = create_seeded_warehouse(spark, folder)
    run_etl(dataset.read_feed_pages(spark, folder), warehouse.root, HAWAII_JANUARY_2020)
    return warehouse.raw.read()


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Reset the raw and model layers, reload the default scope, and return the raw table."""
    warehouse = create_seeded_warehouse(spark, folder, with_model=True)
    run_etl(dataset.read_feed_pages(spark, folder), warehouse.root, reset=True)
    return warehouse.raw.read()


def daily_interval_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job for the interval starting on 2018-05-31 and return the model."""
    warehouse = create_seeded_warehouse(spark, folder)
    run_interval(
        dataset.read_feed_pages(spark, folder),
        warehouse.root,
        "2018-05-31",
        "2018-06-01",
    )
    return warehouse.model.read()


def daily_interval_catchup(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every daily interval in May 2018 and return the per-interval report."""
    warehouse = create_seeded_warehouse(spark, folder)
    return catch_up(
        dataset.read_feed_pages(spark, folder), warehouse.root, *DEFAULT_SCOPE.window
    )


def daily_interval_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill only the intervals for dates missing from the raw table and return the model."""
    warehouse = create_seeded_warehouse(spark, folder)
    deliveries_df = flatten_deliveries(dataset.feed_features(spark, folder))
    missing_dates = find_missing_dates(dataset.raw_events(spark, folder), deliveries_df)
    backfill_intervals(
        dataset.read_feed_pages(spark, folder), warehouse.root, missing_dates
    )
    return warehouse.model.read()


def sql_scripts_run(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the backlog and return the result of the saved daily summary query."""
    warehouse = create_seeded_warehouse(spark, folder)
    merge_batch(warehouse, dataset.read_staged_batch(spark, folder))
    rebuild_window(warehouse, *DEFAULT_SCOPE.window)
    return run_sql(
        warehouse, load_saved_statements()["daily_summary"], *DEFAULT_SCOPE.window
    )


def run_log_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the run requests against the latest delivered versions and return their outcomes."""
    feed_df = latest_versions(flatten_deliveries(dataset.feed_features(spark, folder)))
    return replay_runs(
        create_seeded_warehouse(spark, folder),
        feed_df,
        dataset.run_scopes(spark, folder),
    )


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the entire backlog as one batch and return the raw table."""
    warehouse = create_seeded_warehouse(spark, folder)
    merge_batch(warehouse, dataset.read_staged_batch(spark, folder))
    return warehouse.raw.read()


def staged_batch_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the backlog in order and return the merge counts for each batch."""
    return replay_batches(
        create_seeded_warehouse(spark, folder),
        dataset.read_staged_events(spark, folder),
    )


def rebuild_model_window(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the backlog, rebuild only May 2018, and return the full model."""
    warehouse = create_seeded_warehouse(spark, folder, with_model=True)
    merge_batch(warehouse, dataset.read_staged_batch(spark, folder))
    rebuild_window(warehouse, *DEFAULT_SCOPE.window)
    return warehouse.model.read()


def touched_days_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh only dates the backlog changed; return the full model with a ``refreshed`` flag."""
    warehouse = create_seeded_warehouse(spark, folder, with_model=True)
    merge_batch(warehouse, dataset.read_staged_batch(spark, folder))
    refreshed_dates = sorted(refresh_stale_dates(warehouse))
    return warehouse.model.read().withColumn(
        "refreshed", col("event_date").isin(refreshed_dates)
    )


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the valid features from all saved pages and return the quarantined records."""
    return stage_with_quarantine(
        create_empty_warehouse(spark), dataset.read_feed_pages(spark, folder)
    )


def withdrawn_events(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed's deletions to the raw table and return the full model."""
    warehouse = create_seeded_warehouse(spark, folder, with_model=True)
    deliveries_df = dataset.feed_features(spark, folder).union(
        dataset.read_feed_deletions(spark, folder)
    )
    withdraw_events(warehouse, deliveries_df)
    return warehouse.model.read()


def feed_retry_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the saved pages as a feed, retrying failures, and return each fetch's outcome."""
    retry = RetryPolicy(delay=timedelta(0))
    feed = RecordedFeed(
        dataset.read_feed_pages(spark, folder), attempts=retry.times + 1
    )
    return ingest_downloads(
        create_empty_warehouse(spark), feed.fetches(), feed.download, retry
    )


def schema_drift_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load fetches by month and report on the raw ``gap`` column as it widens to double."""
    warehouse = create_seeded_warehouse(spark, folder)
    pages_df = dataset.read_feed_pages(spark, folder)
    add_columns(warehouse.raw, GAP)
    load_month = trunc(F.min(utc_date("fetched_at")), "month").alias("load_month")
    fetches = save(
        pages_df.groupBy("fetch_id").agg(load_month, count("*").alias("pages")),
        months=collect_set("load_month"),
        pages=F.sum("pages"),
    )
    size_hints = {
        "rows": fetches.metrics["pages"],
        "other_bytes": fetches.rows * _BYTES_PER_FETCH,
    }
    gap_sum = coalesce(F.sum(col("gap").cast("double")), lit(0.0))
    rows = []
    for month in sorted(fetches.metrics["months"]):
        month_fetches_df = fetches.frame.filter(col("load_month") == month)
        with short_lived():
            month_pages_df = join_skewed(
                pages_df,
                month_fetches_df,
                ["fetch_id"],
                "semi",
                deal_by=["page_id"],
                **size_hints,
            )
            # A month's pages are clustered in a few files, so repartition to parallelize parsing.
            repartitioned_df = month_pages_df.repartition(core_count(spark), "page_id")
            fetch_result = read_batch(warehouse, repartitioned_df, lit(True))
            if fetch_result.count:
                merge_batch(warehouse, fetch_result.events)
        raw_df = warehouse.raw.read()
        totals = raw_df.agg(count("*"), count("gap"), gap_sum).first()
        rows.append(
            (month, fetch_result.failed_count, dict(raw_df.dtypes)["gap"], *totals)
        )
    schema_prefix = "load_month date, failed_fetches long, gap_type string"
    return create_small_dataframe(
        spark, rows, f"{schema_prefix}, raw_total long, gap_rows long, gap_sum double"
    )
