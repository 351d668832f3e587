"""Metadata helpers for any Hadoop-compatible file system (HDFS, S3, local, ...)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_TEMP_SUFFIX = ".draft"


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str, escaped: bool = True) -> str:
    """Return a fully qualified URI, for readers unaware of the cluster's default file system."""
    fs, hadoop_path = _resolve(spark, path)
    qualified_path = fs.makeQualified(hadoop_path)
    return (qualified_path.toUri() if escaped else qualified_path).toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths as one string; a Py4J call per name would take longer than the listing.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read the text last written by ``write_text``, or return None if it is missing or empty.

    Falls back to the temp file: outside HDFS, a writer can fail after deleting the old file but
    before renaming the temp file.
    """
    fs, hadoop_path = _resolve(spark, path)
    existing_path = next(
        filter(fs.exists, (hadoop_path, hadoop_path.suffix(_TEMP_SUFFIX))), None
    )
    if existing_path is None:
        return None
    stream = fs.open(existing_path)
    try:
        return bytes(stream.readAllBytes()).decode() or None
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file via a temp file and rename, to avoid exposing partial writes."""
    fs, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(_TEMP_SUFFIX)
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()

    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_enum = getattr(hadoop, "Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(temp_path, hadoop_path, rename_options)


class ManagedFolder:
    """A uniquely named folder owned by this run. The library deletes no other folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._location = _resolve(spark, self.path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
