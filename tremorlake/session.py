"""Spark session helpers. The library runs in any session; ``build_session`` is a convenience."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    # The library's own expressions ignore the session time zone, but analysts' SQL does not.
    "spark.sql.session.timeZone": "UTC",
    # Spark's default, INT96, has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single upsert overflows the default 100-class codegen cache, preventing reuse by the next.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Streams split a backlog larger than this into multiple micro-batches.
MAX_BATCH_BYTES = 16 * 2**30


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tremorlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def defaulting(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply SQL settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Create a session with the same cluster, catalog and SQL config, then apply ``settings``."""
    new_session = spark.newSession()
    inherited = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    for key, value in {**inherited, **settings}.items():
        new_session.conf.set(key, str(value))
    return new_session


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_width(spark: SparkSession) -> int:
    """Return the number of partitions to use for a shuffle stage."""
    return max(core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame with a DDL schema, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame from a Parquet scan with no input files."""
    return spark.read.schema(schema).parquet()


def create_file_stream_reader(
    spark: SparkSession, max_bytes: int | None = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Create a stream reader that reads files oldest first, about ``max_bytes`` per micro-batch.

    Unlike the default reader, it also picks up files more than a week old.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
