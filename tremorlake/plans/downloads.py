"""Ingest tasks that include the download step, so each retry refetches from the feed."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tremorlake.errors import MalformedResponseError
from tremorlake.plans.daily import DEFAULT_RETRY, RetryPolicy, ingest_task, model_task
from tremorlake.plans.merge import merge_batch
from tremorlake.scope import DEFAULT_SCOPE, Scope
from tremorlake.scratch import save, short_lived
from tremorlake.sources.feed import Feed, fetch_pages
from tremorlake.sources.pages import FetchResult, read_events
from tremorlake.tables.evolution import widen_columns_for_batch
from tremorlake.tables.warehouse import Warehouse

# Takes the fetches and an attempt number, and returns the requests made as saved pages. Each fetch
# stops at its first failed request; a request with no response has a null ``page_id``.
Download = Callable[[DataFrame, int], DataFrame]


def download_interval(
    spark: SparkSession,
    feed: Feed,
    root: str,
    start: date | str,
    end: date | str,
    scope: Scope = DEFAULT_SCOPE,
    retry: RetryPolicy = DEFAULT_RETRY,
) -> int:
    """Run the daily job against a live feed, refetching the interval on a malformed response."""

    def fetch_and_ingest() -> int:
        with short_lived():
            pages_df = fetch_pages(spark, feed, scope.during(start, end))
            return ingest_task(pages_df, root, start, end, scope, strict=True)

    fetched_count = retry.run(fetch_and_ingest, curable=(MalformedResponseError,))
    retry.run(lambda: model_task(spark, root, start, end))
    return fetched_count


def ingest_downloads(
    warehouse: Warehouse,
    fetches_df: DataFrame,
    download: Download,
    retry: RetryPolicy = DEFAULT_RETRY,
) -> DataFrame:
    """Download fetches in parallel, retry failures, and upsert the successful ones as one batch.

    Returns one row per ``fetch_id`` with its ``attempts``, ``outcome``, ``fetched`` feature count,
    and the offset and reason of its last failure. A failed attempt loads nothing. Fetches that
    exhaust their retries are recorded in the warehouse's ``failed_fetches``; if all of them do,
    no table is written.
    """
    warehouse.raw.recover()
    has_failed = isnotnull("reason")
    reports, batches = [], []
    for attempt in range(1, retry.times + 2):
        if attempt > 1:
            retry.pause()
        requests_df = download(fetches_df, attempt)
        pages_df = requests_df.withColumn(
            "body", when(col("page_limit") >= 1, col("body"))
        )
        batches.append(read_events(pages_df, lit(True), warehouse.event_schema))
        reports.append(save(_attempt_report(requests_df, batches[-1], attempt)))
        fetches_df = reports[-1].frame.filter(has_failed).select("fetch_id")
        if not batches[-1].failed_count:
            break

    if batches[-1].failed_count:
        warehouse.report_failures(reports[-1].frame.filter(has_failed))
    if any(batch.count for batch in batches):
        events_df = reduce(DataFrame.unionByName, [batch.events for batch in batches])
        widen_columns_for_batch(warehouse.raw, events_df)
        merge_batch(warehouse, events_df)
    return _summarise_attempts(
        reduce(DataFrame.unionByName, [report.frame for report in reports])
    )


def _attempt_report(
    requests_df: DataFrame, batch: FetchResult, attempt: int
) -> DataFrame:
    """Return each fetch's last offset, event count and failure reason for one attempt."""
    request_stats_df = requests_df.groupBy("fetch_id").agg(
        F.max("page_offset").alias("last_offset"),
        F.max(isnull("page_id")).alias("is_silent"),
    )
    reason = (
        when(col("is_silent"), "no_response")
        .when(col("reason") == "bad_page", "bad_page")
        .when(isnotnull("reason"), "bad_feature")
    )
    return (
        request_stats_df.join(batch.failed, "fetch_id", "left")
        .join(batch.events.groupBy("fetch_id").count(), "fetch_id", "left")
        .withColumns({"reason": reason, "attempt": lit(attempt)})
    )


def _summarise_attempts(attempts_df: DataFrame) -> DataFrame:
    last_failure = F.max(
        when(isnotnull("reason"), struct("attempt", "last_offset", "reason"))
    )
    fetched_count = coalesce(F.sum("count"), lit(0))
    outcome = when(every(isnotnull("reason")), "failed").when(
        fetched_count == 0, "empty"
    )
    return attempts_df.groupBy("fetch_id").agg(
        F.max("attempt").alias("attempts"),
        outcome.otherwise("loaded").alias("outcome"),
        fetched_count.alias("fetched"),
        last_failure["last_offset"].alias("failed_offset"),
        last_failure["reason"].alias("reason"),
    )
