"""Read a scope from a paginated event feed in parallel.

Offset pagination is sequential, so the scope is split into time slices that are fetched
concurrently. Slices start as whole days and are bisected until each is small enough for one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta
from http import HTTPStatus
from typing import Protocol
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from tremorlake.functions.times import DAY_MS
from tremorlake.operators.filters import in_scope
from tremorlake.operators.upsert import latest_versions
from tremorlake.schema import EVENT
from tremorlake.scope import Scope
from tremorlake.scratch import create_scratch_folder, save
from tremorlake.session import core_count, register_pickle_by_value
from tremorlake.sources.pages import read_events, read_page_table

EPOCH = datetime(1970, 1, 1)
EVENTS_PER_SLICE = 100_000

# By default, the Parquet writer buffers 100 response bodies before its first page size check.
_PAGE_SIZE_CHECK_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


@dataclass(frozen=True)
class Slice:
    """A scope's area and magnitude filters over an inclusive range of epoch milliseconds."""

    scope: Scope
    first_ms: int
    last_ms: int

    @property
    def instants(self) -> tuple[datetime, datetime]:
        """The inclusive start and end times, in UTC."""
        start, end = (
            EPOCH + timedelta(milliseconds=ms) for ms in (self.first_ms, self.last_ms)
        )
        return start, end


class Feed(Protocol):
    """A source of time-ordered GeoJSON pages. Its methods run on the executors."""

    def page(self, time_slice: Slice, offset: int, limit: int) -> str:
        """Return a page body with up to ``limit`` events, starting at the 1-based ``offset``."""

    def holds_more_than(self, time_slice: Slice, events: int) -> bool:
        """Return whether the slice's event count exceeds ``events``."""


@dataclass(frozen=True)
class HttpFeed:
    """A client for an FDSN event web service; ``url`` is the query endpoint."""

    url: str
    timeout_seconds: float = 120

    def page_url(self, time_slice: Slice, offset: int, limit: int) -> str:
        """Build the URL for one page using the standard FDSN query parameters."""
        start, end = (
            ts.isoformat(timespec="milliseconds") for ts in time_slice.instants
        )
        south, north, west, east = time_slice.scope.box
        parameters = {
            "format": "geojson",
            "starttime": start,
            "endtime": end,
            "minmagnitude": time_slice.scope.min_magnitude,
            "minlatitude": south,
            "maxlatitude": north,
            "minlongitude": west,
            "maxlongitude": east,
            "orderby": "time-asc",
            "limit": limit,
            "offset": offset,
        }
        return f"{self.url}{'&' if '?' in self.url else '?'}{urlencode(parameters)}"

    def page(self, time_slice: Slice, offset: int, limit: int) -> str:
        """Request one page. An HTTP error fails the task, which Spark then retries."""
        with urlopen(
            self.page_url(time_slice, offset, limit), timeout=self.timeout_seconds
        ) as response:
            if response.status == HTTPStatus.NO_CONTENT:
                return '{"features": []}'
            return response.read().decode()

    def holds_more_than(self, time_slice: Slice, events: int) -> bool:
        """Check whether the count exceeds ``events`` by probing offset ``events + 1``."""
        return _count_entries(self.page(time_slice, events + 1, 1)) > 0


def _count_entries(body: str) -> int:
    """Count a page's features. Return 0 for a malformed page; decoding reports it later."""
    try:
        features = json.loads(body)["features"]
    except (ValueError, TypeError, KeyError):
        return 0
    return len(features) if isinstance(features, list) else 0


def split_slice(
    feed: Feed, time_slice: Slice, events_per_slice: int
) -> Iterator[Slice]:
    """Bisect a slice until each part has at most ``events_per_slice`` events or spans 1 ms."""
    if time_slice.first_ms == time_slice.last_ms or not feed.holds_more_than(
        time_slice, events_per_slice
    ):
        yield time_slice
        return
    mid_ms = (time_slice.first_ms + time_slice.last_ms) // 2
    yield from split_slice(feed, replace(time_slice, last_ms=mid_ms), events_per_slice)
    yield from split_slice(
        feed, replace(time_slice, first_ms=mid_ms + 1), events_per_slice
    )


def paginate(feed: Feed, time_slice: Slice) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, body)`` for each page, stopping after the first page that is not full."""
    limit = time_slice.scope.page_limit
    offset, is_full = 1, True
    while is_full:
        body = feed.page(time_slice, offset, limit)
        yield offset, body
        offset = offset + limit
        is_full = _count_entries(body) >= limit


def fetch_pages(
    spark: SparkSession,
    feed: Feed,
    scope: Scope,
    *,
    connections: int | None = None,
    events_per_slice: int = EVENTS_PER_SLICE,
) -> DataFrame:
    """Download and save a scope's pages, with at most ``connections`` concurrent requests.

    Each slice is one fetch, with the slice's ``first_ms`` as its ``fetch_id``.

    The slices and responses are materialized. The feed keeps changing, so recomputation after
    an executor failure must not query it again.
    """

    def plan_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for day in batch["id"].tolist():
                day_slice = Slice(scope, day * DAY_MS, (day + 1) * DAY_MS - 1)
                subslices = split_slice(feed, day_slice, events_per_slice)
                bounds = [
                    (subslice.first_ms, subslice.last_ms) for subslice in subslices
                ]
                yield pd.DataFrame(bounds, columns=["first_ms", "last_ms"])

    def download_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first_ms, last_ms in batch.to_numpy().tolist():
                for offset, body in paginate(feed, Slice(scope, first_ms, last_ms)):
                    page = {"first_ms": first_ms, "page_offset": offset, "body": body}
                    yield pd.DataFrame([{**page, "fetched_at": datetime.now(UTC)}])

    register_pickle_by_value()
    connections = connections or core_count(spark)
    first_day, last_day = (_epoch_day(day) for day in scope.window)
    days = spark.range(
        first_day, last_day + 1, 1, min(connections, last_day - first_day + 1)
    )
    slices = save(days.mapInPandas(plan_slices, "first_ms long, last_ms long"))
    repartitioned_slices = slices.frame.repartition(min(connections, slices.rows))
    page_schema = "first_ms long, page_offset long, body string, fetched_at timestamp"
    pages = repartitioned_slices.mapInPandas(download_pages, page_schema).select(
        xxhash64("first_ms", "page_offset").alias("page_id"),
        col("first_ms").alias("fetch_id"),
        "fetched_at",
        "page_offset",
        lit(scope.page_limit).cast("long").alias("page_limit"),
        "body",
    )
    path = f"{create_scratch_folder(spark, 'download')}/pages"
    pages.write.options(**_PAGE_SIZE_CHECK_OPTIONS).parquet(path)
    return read_page_table(spark, path)


def read_feed(
    spark: SparkSession,
    feed: Feed,
    scope: Scope,
    event_schema: StructType = EVENT,
    **options: int,
) -> DataFrame:
    """Fetch the latest version of each event in a scope, passing ``options`` to ``fetch_pages``.

    A malformed page or feature raises ``MalformedResponseError``.
    """
    pages = fetch_pages(spark, feed, scope, **options)
    fetch_result = read_events(pages, in_scope(scope), event_schema, strict=True)
    # Deduplicate: an insert or update between two requests can make the feed repeat an event.
    return latest_versions(fetch_result.events.drop("fetch_id"))


def _epoch_day(day: date) -> int:
    return (day - EPOCH.date()).days
