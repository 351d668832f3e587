"""A Parquet table partitioned by ``event_date`` and updated one whole partition at a time.

The data is plain Parquet that any engine can read. The schema and any pending rewrite are
recorded alongside it in ``<path>.meta``. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, struct
from pyspark.sql.types import IntegerType, StructField, StructType

from tremorlake import files
from tremorlake.scope import parse_date_window
from tremorlake.scratch import materialize_to
from tremorlake.session import (
    core_count,
    defaulting,
    create_empty_dataframe,
    shuffle_width,
)
from tremorlake.tables import catalog

log = logging.getLogger(__name__)

DATE = "event_date"

# Optional column in a rewrite that assigns each row to a write task by index.
TASK_COLUMN = "_task"

# About 128 MB of compressed events.
ROWS_PER_FILE = 4_000_000

# Writes up to this size produce one file per date, since no date can be too large for one task.
SMALL_WRITE_ROWS = 500_000
SMALL_WRITE_TASKS = 32

# Spark adds a 4 MB open cost per file when packing files into tasks. With many small files from
# low-volume dates, that would put all the high-volume dates into one task.
BALANCED_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}

# Spark's default, INT96, is larger and has to be converted value by value.
_TIMESTAMP_WRITE_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


def date_filter(dates: Collection[date | str]) -> Column:
    """Build a predicate matching rows whose ``event_date`` is in ``dates``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"{DATE} IN ({date_literals})") if dates else lit(False)


class DatePartitionedTable:
    """A date-partitioned table whose files are sorted by ``cluster_by``.

    ``declared`` is the initial schema; once the table exists, the stored schema takes precedence.
    Write methods use ``row_count`` to size output files. If it is omitted, the write is assumed to
    be large, unless ``is_summary`` marks the table as having only a few rows per date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declared: StructType,
        cluster_by: Sequence[str],
        is_summary: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.meta_path = f"{self.path}.meta"
        self.declared = declared
        self.cluster_by = list(cluster_by)
        self.is_summary = is_summary

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._description() is not None

    def create_if_missing(self) -> None:
        """Create an empty table. An existing table keeps its rows and schema.

        Rejects a non-empty directory with no table metadata, since later writes replace files.
        """
        if self.exists():
            return
        if files.list_child_names(self.spark, self.path):
            raise FileExistsError(
                f"{self.path} is not empty, and {self.meta_path} is missing"
            )
        files.make_folder(self.spark, self.path)
        self.set_schema(self.declared)

    @property
    def schema(self) -> StructType:
        """The current schema, including nullability and column comments."""
        metadata = self._description()
        return StructType.fromJson(metadata["schema"]) if metadata else self.declared

    def set_schema(self, schema: StructType) -> None:
        """Update the stored schema, which must be compatible with the existing data files."""
        self._describe({"schema": schema.jsonValue()})
        self._refresh_name()

    def publish(self, name: str, description: str, repoint: bool = False) -> None:
        """Register the table in the session catalog. Later writes refresh the entry."""
        self.create_if_missing()
        entry = {"name": name, "description": description}
        self._register(repoint=repoint, **entry)
        files.write_text(
            self.spark, f"{self.meta_path}/published.json", json.dumps(entry)
        )

    def dates(
        self, start: date | str = date.min, end: date | str = date.max
    ) -> set[date]:
        """Return the partition dates in an inclusive range, including empty partitions."""
        start_date, end_date = parse_date_window(start, end)
        prefix = f"{DATE}="
        names = [
            n
            for n in files.list_child_names(self.spark, self.path)
            if n.startswith(prefix)
        ]
        partition_dates = (
            date.fromisoformat(name.removeprefix(prefix)) for name in names
        )
        return {day for day in partition_dates if start_date <= day <= end_date}

    def read(self) -> DataFrame:
        """Read all rows. The DataFrame is valid until the next write to the table."""
        return self._current([self.path])

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Read the partitions for ``dates`` without listing files in other partitions."""
        return self._current(self._partitions(dates), dates)

    def read_window(self, start: date | str, end: date | str) -> DataFrame:
        """Read the rows in an inclusive date range."""
        start_date, end_date = parse_date_window(start, end)
        paths = [
            self._partition(day) for day in sorted(self.dates(start_date, end_date))
        ]
        return self._current(paths).filter(col(DATE).between(start_date, end_date))

    def count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""
        return self.read().count() if self.exists() else 0

    def layout(self) -> DataFrame:
        """Return the row count, file count and size in bytes of each non-empty partition."""
        file_col = struct("_metadata.file_path", "_metadata.file_size").alias("file")
        file_stats_df = (
            self._scan([self.path], self.schema).groupBy(DATE, file_col).count()
        )
        return file_stats_df.groupBy(DATE).agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("files"),
            F.sum("file.file_size").alias("bytes"),
        )

    def append(self, rows: DataFrame, row_count: int | None = None) -> None:
        """Append rows, matching columns to the table schema by position."""
        self.recover()
        schema = self.schema
        self._write(rows.toDF(*schema.names), schema, row_count, "append")

    def append_batches(self, rows: DataFrame, batch_col: str, batch_count: int) -> None:
        """Append small batches to separate files, using the zero-based index in ``batch_col``."""
        self.recover()
        assigned_df = rows.withColumn(TASK_COLUMN, col(batch_col).cast("int"))
        self._write(assigned_df, self.schema, None, "append", tasks=max(batch_count, 1))

    def overwrite(self, rows: DataFrame, row_count: int | None = None) -> None:
        """Replace all rows and discard any pending rewrite. ``rows`` must not read this table."""
        self.create_if_missing()
        schema = self.schema
        self.set_schema(schema)
        self._write(rows, schema, row_count, "overwrite")

    def truncate(self) -> None:
        """Delete all rows and partitions."""
        self.overwrite(create_empty_dataframe(self.spark, self.schema), 0)

    def replace_dates(
        self, dates: Collection[date], rows: DataFrame, row_count: int | None = None
    ) -> None:
        """Overwrite the partitions for ``dates``. ``rows`` must come from another table."""
        self._replace(dates, rows, self.schema, row_count)

    def delete_window(self, start: date | str, end: date | str) -> None:
        """Delete the rows in an inclusive date range."""
        self.recover()
        self._empty(self.dates(start, end), self.schema)

    def rewrite_dates(
        self, dates: Collection[date], rows: DataFrame, schema: StructType | None = None
    ) -> None:
        """Run a crash-safe ``replace_dates`` for rows whose only copy is in this table.

        Rows outside ``dates`` must be new. They are appended, leaving existing files in place.

        Partitions cannot be swapped atomically, so the new data is first staged alongside the table
        and recorded in its metadata. From that point readers see it, and ``recover`` can complete
        an interrupted rewrite. A new ``schema`` takes effect together with the rows.
        """
        staging_dir = files.ManagedFolder(self.spark, self.meta_path, "rewrite")
        task_metrics = (
            {"tasks": F.max(TASK_COLUMN) + 1} if TASK_COLUMN in rows.columns else {}
        )
        with defaulting(
            rows.sparkSession, BALANCED_SCAN_SETTINGS | _TIMESTAMP_WRITE_SETTINGS
        ):
            staged = materialize_to(
                rows, staging_dir.path, dates=collect_set(DATE), **task_metrics
            )
        rewrite = {
            "folder": staging_dir.name,
            "rows": staged.rows,
            "tasks": staged.metrics.get("tasks"),
            "dates": sorted(day.isoformat() for day in dates),
            "extended": sorted(
                day.isoformat() for day in set(staged.metrics["dates"]) - set(dates)
            ),
            "schema": (schema or self.schema).jsonValue(),
        }
        self._describe({"schema": self.schema.jsonValue(), "rewrite": rewrite})
        self._finish(
            rewrite, self._copy(rewrite).filter(date_filter(rewrite["extended"]))
        )
        staging_dir.remove()

    def recover(self) -> None:
        """Complete an interrupted rewrite, if any. Writers call this before reading the table."""
        rewrite = (self._description() or {}).get("rewrite")
        if rewrite:
            self._finish(rewrite, self._not_yet_appended(rewrite))
            staging_path = f"{self.meta_path}/{rewrite['folder']}"
            log.warning(
                "finished an interrupted rewrite; %s is no longer needed", staging_path
            )

    def _copy(self, rewrite: dict, *extra_fields: StructField) -> DataFrame:
        schema = StructType([*StructType.fromJson(rewrite["schema"]), *extra_fields])
        return self.spark.read.schema(schema).parquet(
            f"{self.meta_path}/{rewrite['folder']}"
        )

    def _not_yet_appended(self, rewrite: dict) -> DataFrame:
        append_df = self._copy(rewrite).filter(date_filter(rewrite["extended"]))
        paths = self._partitions(
            [date.fromisoformat(day) for day in rewrite["extended"]]
        )
        return append_df.exceptAll(
            self._scan(paths, append_df.schema).select(*append_df.columns)
        )

    def _finish(self, rewrite: dict, append_df: DataFrame) -> None:
        schema = StructType.fromJson(rewrite["schema"])
        if dates := set(map(date.fromisoformat, rewrite["dates"])):
            staged_df = self._copy(rewrite, StructField(TASK_COLUMN, IntegerType()))
            staged_df = staged_df.filter(~date_filter(rewrite["extended"]))
            self._replace(dates, staged_df, schema, rewrite["rows"], rewrite["tasks"])
        if rewrite["extended"]:
            self._write(append_df, schema, rewrite["rows"], "append")
        self.set_schema(schema)

    def _replace(
        self,
        dates: Collection[date],
        rows: DataFrame,
        schema: StructType,
        row_count: int | None,
        tasks: int | None = None,
    ) -> None:
        written_dates = self._write(
            rows, schema, row_count, "overwrite", "dynamic", tasks
        )
        # Dynamic partition overwrite only replaces partitions that received rows.
        self._empty(set(dates) - written_dates, schema)

    def _write(
        self,
        rows: DataFrame,
        schema: StructType,
        row_count: int | None,
        mode: str,
        partition_overwrite_mode: str = "static",
        tasks: int | None = None,
    ) -> set[date]:
        """Write rows with the table's partitioning and sort order, and return the dates written."""
        if tasks:
            repartitioned_df = rows.repartitionById(tasks, TASK_COLUMN).to(
                schema.toNullable()
            )
        else:
            repartitioned_df = self._distribute(rows.to(schema.toNullable()), row_count)
        observation = Observation()
        (
            repartitioned_df.observe(observation, collect_set(DATE).alias("dates"))
            .sortWithinPartitions(DATE, *self.cluster_by)
            .write.option("partitionOverwriteMode", partition_overwrite_mode)
            .parquet(self.path, mode=mode, partitionBy=DATE)
        )
        self._refresh_name()
        return set(observation.get["dates"])

    def _distribute(self, rows: DataFrame, row_count: int | None) -> DataFrame:
        """Repartition for writing, splitting high-volume dates into non-overlapping key ranges."""
        tasks = min(core_count(self.spark), SMALL_WRITE_TASKS)
        if self.is_summary or (row_count is not None and row_count <= SMALL_WRITE_ROWS):
            return rows.repartition(tasks, DATE)
        if row_count is None:
            tasks = shuffle_width(self.spark)
        else:
            tasks = max(tasks, math.ceil(row_count / ROWS_PER_FILE))
        return rows.repartitionByRange(tasks, DATE, *self.cluster_by)

    def _empty(self, dates: Collection[date], schema: StructType) -> None:
        """Truncate the non-empty partitions for ``dates`` in parallel, with one small job each."""
        if not dates or not (paths := self._partitions(dates)):
            return
        non_empty_partitions = (
            self._scan(paths, schema).select(DATE).distinct().collect()
        )
        empty_df = create_empty_dataframe(
            self.spark, StructType([f for f in schema if f.name != DATE])
        )

        @inheritable_thread_target(self.spark)
        def truncate_partition(day: date) -> None:
            empty_df.write.parquet(self._partition(day), mode="overwrite")

        with ThreadPoolExecutor(min(core_count(self.spark), SMALL_WRITE_TASKS)) as pool:
            list(
                pool.map(
                    truncate_partition, [row[DATE] for row in non_empty_partitions]
                )
            )
        self._refresh_name()

    def _current(
        self, paths: Sequence[str], dates: Collection[date] | None = None
    ) -> DataFrame:
        """Read ``paths``, applying any pending rewrite to the result."""
        metadata = self._description()
        if metadata is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        rewrite = metadata.get("rewrite")
        schema = StructType.fromJson((rewrite or metadata)["schema"])
        df = self._scan(paths, schema)
        if rewrite:
            is_replaced = date_filter(rewrite["dates"])
            pending_df = (
                self._copy(rewrite)
                .filter(is_replaced)
                .union(self._not_yet_appended(rewrite))
            )
            if dates is not None:
                pending_df = pending_df.filter(date_filter(dates))
            df = df.filter(~is_replaced).unionByName(pending_df)
        return df.to(schema.toNullable())

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        # By default Spark lists files with one task per partition, regardless of core count.
        parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
        with defaulting(self.spark, {parallelism_key: core_count(self.spark)}):
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )

    def _register(self, name: str, **options) -> None:
        location = files.qualify_path(self.spark, self.path, escaped=False)
        catalog.register_table(
            self.spark, name, location, self.schema, partition=DATE, **options
        )

    def _refresh_name(self) -> None:
        """Refresh the table's entry in the session catalog, if it is registered there."""
        if text := files.read_text(self.spark, f"{self.meta_path}/published.json"):
            entry = json.loads(text)
            location = files.qualify_path(self.spark, self.path, escaped=False)
            if catalog.get_registered_folder(self.spark, entry["name"]) == location:
                self._register(**entry)

    def _partitions(self, dates: Collection[date]) -> list[str]:
        return [self._partition(day) for day in sorted(self.dates() & set(dates))]

    def _partition(self, day: date) -> str:
        return f"{self.path}/{DATE}={day.isoformat()}"

    def _description(self) -> dict | None:
        text = files.read_text(self.spark, f"{self.meta_path}/table.json")
        return json.loads(text) if text else None

    def _describe(self, description: dict) -> None:
        files.write_text(
            self.spark, f"{self.meta_path}/table.json", json.dumps(description)
        )
