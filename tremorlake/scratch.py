"""Materialize intermediate results in the shared folder set by ``spark.checkpoint.dir``.

Results are written as Parquet instead of being cached. This survives executor loss, truncates
the lineage of iterative jobs, enables column pruning downstream, and gives the optimizer
accurate size statistics for choosing a join strategy.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tremorlake.files import ManagedFolder
from tremorlake.session import is_local_mode

_temp_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "short_lived", default=None
)


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized DataFrame with the row count and metrics observed during the write."""

    frame: DataFrame
    rows: int
    metrics: dict[str, Any]


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tremorlake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder, removed when the application or enclosing ``short_lived`` exits."""
    folder = ManagedFolder(spark, get_checkpoint_folder(spark), f"tremorlake-{label}")
    folder.remove_at_exit()
    scoped_folders = _temp_folders.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def short_lived() -> Iterator[None]:
    """On exit, remove the scratch folders created in the block. Required for long-running jobs."""
    scoped_folders: list[ManagedFolder] = []
    token = _temp_folders.set(scoped_folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize_to(df: DataFrame, path: str, **metrics: Column) -> MaterializedResult:
    """Overwrite ``path`` with ``df``, computing the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    observed = df.observe(observation, count("*").alias("rows"), *metric_columns)
    observed.write.mode("overwrite").parquet(path)
    metric_values = dict(observation.get)
    materialized = df.sparkSession.read.schema(df.schema).parquet(path)
    return MaterializedResult(materialized, metric_values.pop("rows"), metric_values)


def save(df: DataFrame, **metrics: Column) -> MaterializedResult:
    """Materialize ``df`` in a scratch folder so that it is computed only once."""
    return materialize_to(
        df, f"{create_scratch_folder(df.sparkSession, 'step')}/rows", **metrics
    )
