"""An offline mirror of the feed, for test runs and clusters without access to the service."""

from __future__ import annotations

from datetime import timedelta

import pyarrow as pa
import pyarrow.dataset as arrow_dataset
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from tremorlake import files
from tremorlake.functions.geojson import feature_json
from tremorlake.functions.times import utc_date
from tremorlake.sources.feed import Feed, HttpFeed, Slice
from tremorlake.tables.dated import DATE, DatePartitionedTable


def write_mirror(events: DataFrame, folder: str) -> None:
    """Write events, which must be unique by id, as serialized GeoJSON plus filter columns."""
    mirror_rows = events.select(
        utc_date("event_time").alias(DATE),
        unix_millis("event_time").alias("time_ms"),
        "id",
        "mag",
        "latitude",
        "longitude",
        feature_json().alias("feature"),
    )
    table = DatePartitionedTable(
        events.sparkSession, folder, mirror_rows.schema, ["time_ms", "id"]
    )
    if table.dates():
        raise FileExistsError(f"{folder} already holds a mirror")
    table.create_if_missing()
    table.append(mirror_rows, events.count())


class MirrorFeed:
    """Serves pages from a folder written by ``write_mirror``, given as a fully qualified URI."""

    def __init__(self, uri: str) -> None:
        self.uri = uri
        self._latest: tuple[Slice, list[str]] | None = None

    def page(self, time_slice: Slice, offset: int, limit: int) -> str:
        """Return one page, ordered by time and id. The most recently read slice is cached."""
        if self._latest is None or self._latest[0] != time_slice:
            sort_keys = [("time_ms", "ascending"), ("id", "ascending")]
            days = [
                scan.to_table().sort_by(sort_keys)["feature"]
                for scan in self._scans(time_slice)
            ]
            self._latest = time_slice, [
                feature for day in days for feature in day.to_pylist()
            ]
        features = self._latest[1][offset - 1 : offset - 1 + limit]
        return '{"type":"FeatureCollection","features":[' + ",".join(features) + "]}"

    def holds_more_than(self, time_slice: Slice, events: int) -> bool:
        """Return whether the slice's event count exceeds ``events``, without loading features."""
        return sum(scan.count_rows() for scan in self._scans(time_slice)) > events

    def _scans(self, time_slice: Slice) -> list[arrow_dataset.Scanner]:
        """Return a filtered scanner for each date partition the slice overlaps, in date order."""
        south, north, west, east = time_slice.scope.box
        predicate = (
            _between("time_ms", time_slice.first_ms, time_slice.last_ms)
            & _between("latitude", south, north)
            & _between("longitude", west, east)
            & (arrow_dataset.field("mag") >= time_slice.scope.min_magnitude)
        )
        filesystem, root = arrow_fs.FileSystem.from_uri(
            self.uri.replace("s3a://", "s3://", 1)
        )
        start, end = (ts.date() for ts in time_slice.instants)
        folders = [
            f"{root}/{DATE}={start + timedelta(n)}"
            for n in range((end - start).days + 1)
        ]
        return [
            arrow_dataset.dataset(folder.path, filesystem=filesystem).scanner(
                columns=["time_ms", "id", "feature"],
                filter=predicate,
                use_threads=False,
            )
            for folder in filesystem.get_file_info(folders)
            if folder.type == arrow_fs.FileType.Directory
        ]


def _between(column: str, low: float, high: float) -> arrow_dataset.Expression:
    field = arrow_dataset.field(column)
    return (field >= pa.scalar(low)) & (field <= pa.scalar(high))


def open_feed(spark: SparkSession, location: str) -> Feed:
    """Return an ``HttpFeed`` for an HTTP(S) URL, or a ``MirrorFeed`` for a folder."""
    if location.startswith(("http://", "https://")):
        return HttpFeed(location)
    if not files.exists(spark, location):
        raise FileNotFoundError(f"there is no mirror at {location}")
    return MirrorFeed(files.qualify_path(spark, location))
