"""Replay recorded responses to simulate the original feed, including its failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
)

from tremorlake.functions.geojson import rejection_reason
from tremorlake.operators.running import sum_after, sum_before, with_running_aggregates
from tremorlake.operators.skew import broadcast_if_small, join_skewed
from tremorlake.scratch import MaterializedResult, save
from tremorlake.sources.pages import decode_pages

_REQUEST_KEY = ["fetch_id", "attempt", "page_offset"]
_BYTES_PER_REQUEST = 96


class RecordedFeed:
    """Serves the ``k``-th page recorded at an offset on attempt ``k``, falling back to the last.

    An attempt starts at offset 1 and continues while its pages are valid and full. Reachable
    offsets are found by pointer doubling, so a fetch may have any number of pages.
    """

    def __init__(self, pages: DataFrame, attempts: int) -> None:
        self._pages = pages
        self._requests = _mark_reachable_responses(_build_responses(pages, attempts))

    def fetches(self) -> DataFrame:
        """Return the ``fetch_id`` of each recorded download."""
        return self._pages.select("fetch_id").distinct()

    def download(self, fetches: DataFrame, attempt: int) -> DataFrame:
        """Replay one attempt of ``fetches``. Requests with no response have a null ``page_id``."""
        responses = self._requests.frame.filter(col("attempt") == attempt).filter(
            "is_reached"
        )
        initial_requests = fetches.select(
            "fetch_id", lit(1).cast("long").alias("page_offset")
        )
        responses = join_skewed(
            responses, fetches, ["fetch_id"], "semi", rows=self._requests.rows
        )
        requests = initial_requests.union(
            responses.select("fetch_id", "next_offset").dropna()
        )
        unmatched_requests = requests.subtract(
            responses.select("fetch_id", "page_offset")
        )
        size_bytes = self._requests.rows * _BYTES_PER_REQUEST
        page_ids = broadcast_if_small(responses.select("page_id"), size_bytes)
        matched_pages = self._pages.join(page_ids, "page_id", "semi")
        return matched_pages.unionByName(unmatched_requests, allowMissingColumns=True)


def _build_responses(pages: DataFrame, attempts: int) -> DataFrame:
    """Map each (fetch, attempt, offset) to its response page and the next offset to request."""
    is_valid = ~exists(
        "features", lambda feature: rejection_reason(feature).isNotNull()
    )
    has_next = is_valid & col("page_limit").between(1, array_size("features"))
    next_offset = when(has_next, col("page_offset") + col("page_limit")).alias(
        "next_offset"
    )
    page_metadata = save(
        decode_pages(pages).select(
            "fetch_id", "page_offset", "fetched_at", "page_id", next_offset
        )
    )
    ranked = with_running_aggregates(
        page_metadata.frame,
        ["fetch_id", "page_offset"],
        ["fetched_at", "page_id"],
        rows=page_metadata.rows,
        earlier=sum_before(lit(1)),
        later=sum_after(lit(1)),
    )
    rank = col("earlier") + 1
    attempt_numbers = sequence(rank, when(col("later") == 0, attempts).otherwise(rank))
    responses = ranked.filter(rank <= attempts).withColumn(
        "attempt", explode(attempt_numbers)
    )
    return responses.select(*_REQUEST_KEY, "page_id", "next_offset")


def _mark_reachable_responses(responses: DataFrame) -> MaterializedResult:
    """Mark the responses reachable from offset 1, using pointer doubling on ``leap``."""
    is_active = col("is_reached") & isnotnull("leap")
    initial_columns = {
        "is_reached": col("page_offset") == 1,
        "leap": col("next_offset"),
    }
    state = save(responses.withColumns(initial_columns), open=count_if(is_active))
    while state.metrics["open"]:
        join_keys = ["fetch_id", "attempt", "leap"]
        targets = (
            state.frame.filter(is_active)
            .select(*join_keys, lit(True))
            .toDF(*_REQUEST_KEY, "is_hit")
        )
        successors = state.frame.select(*_REQUEST_KEY, "leap").toDF(
            *join_keys, "further"
        )
        joined = join_skewed(
            state.frame, successors, join_keys, "left", rows=state.rows
        )
        next_state = joined.join(targets, _REQUEST_KEY, "left").withColumns(
            {"is_reached": coalesce("is_hit", "is_reached"), "leap": col("further")}
        )
        state = save(next_state.select(*state.frame.columns), open=count_if(is_active))
    return state
