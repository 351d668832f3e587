"""Daily ETL job, split into ingest and model tasks that any scheduler can call.

The interval from day D to D+1 includes events from both dates, so consecutive runs overlap and
pick up late-arriving data. The tasks share only the raw table, and each is idempotent, so it can
safely be rerun at any point.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tremorlake.analytics.daily_model import totals_by_date
from tremorlake.errors import InputValidationError
from tremorlake.functions.times import utc_date
from tremorlake.operators.date_ranges import calendar
from tremorlake.operators.filters import in_coverage, in_scope
from tremorlake.plans.batch import read_batch
from tremorlake.plans.merge import merge_batch
from tremorlake.plans.rebuild import rebuild_dates, rebuild_window
from tremorlake.schema import EVENT
from tremorlake.scope import DEFAULT_SCOPE, Scope, as_date, parse_date_window
from tremorlake.scratch import save, short_lived
from tremorlake.session import create_empty_dataframe
from tremorlake.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

ONE_DAY = timedelta(days=1)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of retries for a failed task and the delay between attempts."""

    times: int = 2
    delay: timedelta = timedelta(minutes=2)

    def run(self, task: Callable[[], Result], curable: tuple[type, ...] = ()) -> Result:
        """Run a task until it succeeds or its retries are exhausted.

        Input validation errors are retried only if listed in ``curable`` as fixable by a refetch.
        """
        for _ in range(self.times):
            try:
                return task()
            except Exception as error:
                if isinstance(error, InputValidationError) and not isinstance(
                    error, curable
                ):
                    raise
                log.exception("the task failed; it runs again in %s", self.delay)
                self.pause()
        return task()

    def pause(self) -> None:
        """Sleep for the retry delay."""
        time.sleep(self.delay.total_seconds())


DEFAULT_RETRY = RetryPolicy()


def ingest_task(
    pages: DataFrame,
    root: str,
    start: date | str,
    end: date | str,
    scope: Scope = DEFAULT_SCOPE,
    *,
    strict: bool = False,
    require_any: bool = False,
) -> int:
    """Upsert the interval's events within ``scope``, if any, and return the fetched count.

    A failed fetch is either skipped or fails the task, as described in ``read_batch``.
    """
    event_filter = in_scope(scope.during(start, end))
    fetched_count = _ingest(
        pages, root, event_filter, strict=strict, require_any=require_any
    )
    log.info("fetched %d events for %s..%s", fetched_count, start, end)
    return fetched_count


def _ingest(
    pages: DataFrame, root: str, event_filter: Column, **validation_options: bool
) -> int:
    warehouse = Warehouse(pages.sparkSession, root)
    with short_lived():
        fetch_result = read_batch(warehouse, pages, event_filter, **validation_options)
        if fetch_result.count:
            merge_batch(warehouse, fetch_result.events)
    return fetch_result.count


def model_task(
    spark: SparkSession, root: str, start: date | str, end: date | str
) -> int:
    """Rebuild the interval's model partitions from raw and return the model's total row count."""
    return rebuild_window(Warehouse(spark, root), start, end)


def run_interval(
    pages: DataFrame,
    root: str,
    start: date | str,
    end: date | str,
    scope: Scope = DEFAULT_SCOPE,
    retry: RetryPolicy = DEFAULT_RETRY,
) -> int:
    """Run both tasks and return the fetched count. The model is rebuilt even if the count is 0."""
    fetched_count = retry.run(lambda: ingest_task(pages, root, start, end, scope))
    retry.run(lambda: model_task(pages.sparkSession, root, start, end))
    return fetched_count


def catch_up(
    pages: DataFrame,
    root: str,
    first_interval: date | str,
    last_interval: date | str,
    scope: Scope = DEFAULT_SCOPE,
    retry: RetryPolicy = DEFAULT_RETRY,
) -> DataFrame:
    """Backfill all intervals that start within a date range as a single batch.

    Returns one row per ``interval_start`` with the number of features ``fetched`` for its two
    dates and the model's event count for those dates after the load (``model_events``).
    """
    first_start, last_start = parse_date_window(first_interval, last_interval)
    end = last_start + ONE_DAY
    fetched_count = run_interval(pages, root, first_start, end, scope, retry)

    warehouse = Warehouse(pages.sparkSession, root)
    # After an empty fetch, the staging table still contains a previous run's batch.
    staged_df = (
        warehouse.read_stage()
        if fetched_count
        else create_empty_dataframe(warehouse.spark, EVENT)
    )
    staged_counts_df = staged_df.groupBy(
        utc_date("event_time").alias("event_date")
    ).count()
    # An unpartitioned window is safe here because there is only one row per date.
    interval_window = Window.orderBy("event_date").rowsBetween(0, 1)
    intervals_df = (
        calendar(warehouse.spark, first_start, end)
        .join(staged_counts_df, "event_date", "left")
        .join(
            totals_by_date(warehouse.model.read_window(first_start, end)),
            "event_date",
            "left",
        )
        .fillna(0)
        .select(
            col("event_date").alias("interval_start"),
            F.sum("count").over(interval_window).alias("fetched"),
            F.sum("events").over(interval_window).alias("model_events"),
        )
    )
    # Materialize the report so it stays valid after later writes to these tables.
    return save(intervals_df.filter(col("interval_start") <= last_start)).frame


def backfill_intervals(
    pages: DataFrame,
    root: str,
    start_dates: Iterable[date | str],
    scope: Scope = DEFAULT_SCOPE,
    retry: RetryPolicy = DEFAULT_RETRY,
) -> int:
    """Backfill intervals with arbitrary start dates as one batch and return the fetched count."""
    dates = {
        day for start in map(as_date, start_dates) for day in (start, start + ONE_DAY)
    }
    event_filter = utc_date("event_time").isin(sorted(dates)) & in_coverage(scope)
    fetched_count = retry.run(lambda: _ingest(pages, root, event_filter))
    retry.run(lambda: rebuild_dates(Warehouse(pages.sparkSession, root), dates))
    return fetched_count
