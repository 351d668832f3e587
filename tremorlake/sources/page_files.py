"""Read pages stored as individual GeoJSON files. Each directory represents one fetch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, xxhash64

from tremorlake.session import MAX_BATCH_BYTES, create_file_stream_reader


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's files as saved pages with a ``source_file`` column."""
    scan = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    pages = _select_page_bodies(scan, col("content").cast("string"))
    # Spark skips empty files, but an empty response is a malformed page and must be reported.
    empty_files = (
        _list_files(scan)
        .select(_normalize_source_file("uri"))
        .subtract(pages.select("source_file"))
    )
    return _with_page_and_fetch_ids(
        pages.unionByName(empty_files, allowMissingColumns=True)
    )


def stream_page_files(
    spark: SparkSession, folder: str, max_bytes: int | None = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream page files as they land in a folder. Unlike ``read_page_files``, skip empty files."""
    file_stream = create_file_stream_reader(spark, max_bytes).text(
        folder, wholetext=True, recursiveFileLookup=True
    )
    return _with_page_and_fetch_ids(_select_page_bodies(file_stream, col("value")))


def _list_files(scan: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a scan, keeping the file list in the JVM."""
    spark = scan.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")


def _normalize_source_file(uri_column: str) -> Column:
    """Normalize ``scheme:///`` to ``scheme:/``, since Spark reports URIs in both forms."""
    return regexp_replace(uri_column, ":///", ":/").alias("source_file")


def _select_page_bodies(scan: DataFrame, body: Column) -> DataFrame:
    fetched_at = col("_metadata.file_modification_time").alias("fetched_at")
    return scan.select(
        _normalize_source_file("_metadata.file_path"), fetched_at, body.alias("body")
    )


def _with_page_and_fetch_ids(pages: DataFrame) -> DataFrame:
    directory = regexp_replace("source_file", "/[^/]*$", "")
    return pages.select(
        xxhash64("source_file").alias("page_id"),
        xxhash64(directory).alias("fetch_id"),
        "*",
    )
