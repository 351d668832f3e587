"""Export a catalog as time-ordered GeoJSON pages in the same format as the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    format_string,
    lit,
    regexp_extract,
    sort_array,
    struct,
)

from tremorlake.functions.geojson import event_columns, feature_json
from tremorlake.functions.times import utc_date
from tremorlake.operators.running import sum_before, with_running_aggregates
from tremorlake.scope import MAX_PAGE_LIMIT, validate_page_limit
from tremorlake.scratch import save
from tremorlake.session import shuffle_width
from tremorlake.sources.pages import explode_page_entries

TIME_ORDER = ("event_time", "id")

_PAGE_TEMPLATE = (
    '{"type":"FeatureCollection","metadata":{"limit":%d,"offset":%d},"features":[%s]}'
)

# Limit the partition size, because a task holds the text of all its pages in memory.
_EVENTS_PER_PARTITION = 500_000


def with_time_rank(events: DataFrame) -> DataFrame:
    """Add ``rank``, each event's 1-based global row number, ordered by time and then id.

    Events are ranked within each date. Only the daily counts, whose size is bounded by the number
    of dates, go through an unpartitioned window and a broadcast.
    """
    dated_events = events.withColumn("_date", utc_date("event_time"))
    daily_counts = save(dated_events.groupBy("_date").count(), events=F.sum("count"))
    cumulative_count = F.sum("count").over(Window.orderBy("_date"))
    start_ranks = daily_counts.frame.select(
        "_date", (cumulative_count - col("count") + 1).alias("_start")
    )
    ranked = with_running_aggregates(
        dated_events,
        ["_date"],
        TIME_ORDER,
        rows=daily_counts.metrics["events"] or 0,
        _earlier=sum_before(lit(1)),
    )
    return ranked.join(broadcast(start_ranks), "_date").select(
        *events.columns, (col("_start") + col("_earlier")).alias("rank")
    )


def get_page(
    events: DataFrame, offset: int = 1, limit: int = MAX_PAGE_LIMIT
) -> DataFrame:
    """Return one page of events in time order, starting at the 1-based ``offset``."""
    validate_page_limit(limit)
    if offset < 1:
        raise ValueError(f"offsets start at 1, not at {offset}")
    if offset == 1:
        return events.orderBy(*TIME_ORDER).limit(limit)
    # A sort with an offset would collect all preceding rows in a single task.
    is_on_page = col("rank").between(offset, offset + limit - 1)
    return with_time_rank(events).filter(is_on_page).drop("rank").orderBy(*TIME_ORDER)


def write_pages(
    events: DataFrame, folder: str, page_limit: int = MAX_PAGE_LIMIT
) -> None:
    """Write each page to ``<folder>/page_offset=<offset>/``. The folder must not already exist."""
    validate_page_limit(page_limit)
    rank = col("rank")
    entries = with_time_rank(events).select(
        (rank - (rank - 1) % page_limit).alias("page_offset"),
        struct(rank, feature_json().alias("text")).alias("entry"),
    )
    num_partitions = max(
        shuffle_width(events.sparkSession), events.count() // _EVENTS_PER_PARTITION
    )
    features = array_join(sort_array(collect_list("entry"))["text"], ",")
    body = format_string(_PAGE_TEMPLATE, lit(page_limit), "page_offset", features)
    pages = (
        entries.repartition(num_partitions, "page_offset")
        .groupBy("page_offset")
        .agg(body.alias("body"))
    )
    pages.write.partitionBy("page_offset").text(folder)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported events, each with its ``page_offset`` and its ``position`` in the page."""
    offset = regexp_extract("_metadata.file_path", r"page_offset=(\d+)/[^/]*$", 1).cast(
        "long"
    )
    raw_pages = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    pages = raw_pages.select(offset.alias("page_offset"), col("value").alias("body"))
    return explode_page_entries(pages).select(
        "page_offset", "position", *event_columns(col("feature"))
    )
