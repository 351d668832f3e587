"""Decoding, validation and export queries over a dataset folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tremorlake.scope import MAX_PAGE_LIMIT
from tremorlake.scratch import create_scratch_folder
from tremorlake.sources import dataset
from tremorlake.sources.deliveries import count_malformed, flatten_deliveries
from tremorlake.sources.export import get_page, read_pages, write_pages
from tremorlake.sources.pages import scan_features, validate_fetches

log = logging.getLogger(__name__)


def geojson_features_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per feature in the saved pages, with its source page and position."""
    return scan_features(dataset.read_feed_pages(spark, folder))


def fetch_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result for each saved fetch."""
    return validate_fetches(dataset.read_feed_pages(spark, folder))


def flatten_features(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten and deduplicate valid deliveries, and log the number of malformed ones."""
    deliveries = dataset.feed_features(spark, folder)
    malformed_count = count_malformed(deliveries)
    log.log(
        logging.WARNING if malformed_count else logging.INFO,
        "skipping %d broken features",
        malformed_count,
    )
    return flatten_deliveries(deliveries, "delivery_id").distinct()


def time_ordered_page(
    spark: SparkSession, folder: str, offset: int = 1, page_limit: int = MAX_PAGE_LIMIT
) -> DataFrame:
    """Return one page of the catalog in time order."""
    return get_page(dataset.raw_events(spark, folder), offset, page_limit)


def time_ordered_page_export(
    spark: SparkSession, folder: str, page_limit: int = MAX_PAGE_LIMIT
) -> DataFrame:
    """Export the full catalog to GeoJSON pages and read it back."""
    export_path = f"{create_scratch_folder(spark, 'export')}/pages"
    write_pages(dataset.raw_events(spark, folder), export_path, page_limit)
    return read_pages(spark, export_path)
