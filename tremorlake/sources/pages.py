"""Decode and validate saved feed responses.

A page is malformed unless its body is one complete JSON object with a ``features`` array.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_keys,
    posexplode_outer,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from tremorlake.errors import MalformedResponseError
from tremorlake.functions.geojson import (
    COORDINATES,
    coordinate_at,
    rejection_reason,
    event_columns,
    json_property,
)
from tremorlake.operators.skew import join_skewed
from tremorlake.schema import EVENT, SAVED_PAGE, feature_schema
from tremorlake.scratch import save
from tremorlake.session import defaulting, create_empty_dataframe, clone_session
from tremorlake.sources.drift import cast_numeric_columns

log = logging.getLogger(__name__)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_MAX_KEYS_IN_MESSAGE = 10
_BYTES_PER_KEY = 32

# A body can be several megabytes, and Spark's Parquet reader batches 4,096 rows by default.
PAGE_READER_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": 4}


def read_page_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of saved pages, using a small batch size in every downstream query.

    The scan retains the config of a cloned session, so the caller's config is left unchanged.
    """
    scan = (
        clone_session(spark, PAGE_READER_SETTINGS).read.schema(SAVED_PAGE).parquet(path)
    )
    return create_empty_dataframe(spark, SAVED_PAGE).limit(0).union(scan)


def decode_pages(
    pages: DataFrame, element_schema: StructType | None = None
) -> DataFrame:
    """Replace ``body`` with a parsed ``features`` array, which is null for a malformed page."""
    page_schema = StructType().add(
        "features", ArrayType(element_schema or feature_schema())
    )
    envelope_schema = (
        StructType()
        .add("entries", MapType(StringType(), page_schema))
        .add("error", "string")
    )
    # The parser stops after the first value and ignores trailing text. To detect it, wrap the body
    # in an object whose only other key is the body's hash, a sentinel that such text cannot forge.
    body_hash = xxhash64("body").cast("string")
    wrapped = concat(
        lit('{"entries":{"page":'), "body", lit(',"'), body_hash, lit('":null}}')
    )
    # The generator blocks predicate pushdown. Without it, each filter would parse the body again.
    parsed = explode(array(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)))
    has_expected_keys = map_keys("_parsed.entries") == array(lit("page"), "_seal")
    is_valid = has_expected_keys & col("_parsed.error").isNull()
    return (
        pages.withColumn("_seal", body_hash)
        .withColumn("_parsed", parsed)
        .withColumn(
            "features", when(is_valid, col("_parsed.entries")["page"]["features"])
        )
        .drop("body", "_seal", "_parsed")
    )


def explode_page_entries(
    pages: DataFrame, event_schema: StructType = EVENT
) -> DataFrame:
    """Explode pages into one row per ``feature``, with its 1-based ``position``.

    A malformed page yields one row at position 0. ``reason`` is the rejection reason, or null.
    """
    decoded = decode_pages(pages, feature_schema(event_schema))
    page_columns = [name for name in decoded.columns if name != "features"]
    entries = decoded.select(
        *page_columns,
        isnull("features").alias("_bad_page"),
        col("features").alias("_features"),
    ).select(
        *page_columns,
        "_bad_page",
        posexplode_outer("_features").alias("_index", "feature"),
    )
    return entries.filter(col("_bad_page") | isnotnull("_index")).select(
        *page_columns,
        coalesce(col("_index") + 1, lit(0)).alias("position"),
        "feature",
        when(col("_bad_page"), "bad_page")
        .otherwise(rejection_reason(col("feature")))
        .alias("reason"),
    )


def scan_features(pages: DataFrame) -> DataFrame:
    """Return all features of parseable pages, including malformed ones, typed but not cleaned."""
    feature = col("feature")
    entries = explode_page_entries(pages.select("page_id", "body")).filter(
        col("position") > 0
    )
    return entries.select(
        "page_id",
        "position",
        "feature.id",
        *[
            json_property(feature, key).alias(f"{key}_ms")
            for key in ("time", "updated")
        ],
        *[
            json_property(feature, key).alias(key)
            for key in ("mag", "place", "type", "status")
        ],
        *[
            coordinate_at(feature, index).alias(name)
            for index, name in enumerate(COORDINATES)
        ],
    )


def validate_fetches(pages: DataFrame) -> DataFrame:
    """Return each fetch's validation status and its total and malformed page and feature counts."""

    def count_features(features: Column) -> Column:
        return F.sum(coalesce(array_size(features), lit(0)))

    malformed_features = F.filter(
        "features", lambda feature: rejection_reason(feature).isNotNull()
    )
    validation_status = (
        when(col("broken_pages") + col("broken_features") > 0, "failed")
        .when(col("features") == 0, "empty")
        .otherwise("ok")
    )
    return (
        decode_pages(pages.select("fetch_id", "body"))
        .groupBy("fetch_id")
        .agg(
            F.count("*").alias("pages"),
            count_if(isnull("features")).alias("broken_pages"),
            count_features(col("features")).alias("features"),
            count_features(malformed_features).alias("broken_features"),
        )
        .withColumn("verdict", validation_status)
    )


def require_valid_fetches(pages: DataFrame) -> None:
    """Raise ``MalformedResponseError`` if any fetch fails validation. Nothing is written."""
    failed_fetches = validate_fetches(pages).filter(col("verdict") == "failed")
    sample_ids = _collect_sample_keys(failed_fetches.select("fetch_id"))
    if sample_ids:
        raise MalformedResponseError(f"failed fetches include {sample_ids}")


@dataclass(frozen=True)
class FetchResult:
    """Parsed events, including duplicates, and the ``failed`` fetches or pages with reasons."""

    events: DataFrame
    count: int
    failed: DataFrame
    failed_count: int

    @property
    def finding(self) -> str:
        """A short summary of the failures for log and error messages."""
        keys = self.failed.drop("reason")
        return f"broken data in {keys.columns[0]} {_collect_sample_keys(keys)} ({self.failed_count} in all)"


def read_events(
    pages: DataFrame,
    predicate: Column,
    event_schema: StructType = EVENT,
    *,
    unit: str = "fetch_id",
    carry: Sequence[str] = (),
    strict: bool = False,
) -> FetchResult:
    """Flatten the features that match ``predicate``, parsing each page once.

    A ``unit`` (a fetch or a single page) with any malformed data is rejected entirely, since a
    partial load would look complete. Such units are logged, or raise ``MalformedResponseError``
    if ``strict``. Events retain the ``unit`` column and the ``carry`` columns of their page.
    """
    is_malformed = isnotnull("reason")
    with defaulting(pages.sparkSession, PAGE_READER_SETTINGS):
        entries = save(
            explode_page_entries(pages.select(unit, *carry, "body"), event_schema)
            .select(
                unit, *carry, "reason", *event_columns(col("feature"), event_schema)
            )
            .filter(is_malformed | predicate)
        )
    failures = save(
        entries.frame.groupBy(unit)
        .agg(F.min("reason").alias("reason"), F.count("*").alias("entries"))
        .filter(is_malformed),
        entries=coalesce(F.sum("entries"), lit(0)),
    )
    failed_units = failures.frame.drop("entries")
    events = entries.frame.drop("reason")
    if failures.rows:
        keys = failed_units.select(unit)
        size_bytes = failures.rows * _BYTES_PER_KEY
        events = join_skewed(
            events, keys, [unit], "anti", rows=entries.rows, other_bytes=size_bytes
        )
    event_count = entries.rows - failures.metrics["entries"]
    result = FetchResult(
        cast_numeric_columns(events, event_schema),
        event_count,
        failed_units,
        failures.rows,
    )
    if failures.rows:
        if strict:
            raise MalformedResponseError(result.finding)
        log.warning("skipping %s", result.finding)
    return result


def _collect_sample_keys(keys: DataFrame) -> list[int]:
    """Collect the smallest few keys of a single-column DataFrame for log and error messages."""
    return [row[0] for row in keys.orderBy(*keys.columns).take(_MAX_KEYS_IN_MESSAGE)]
