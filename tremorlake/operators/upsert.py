"""Upsert and conflict resolution rules for event versions.

A new id is inserted. An existing row is replaced in full, and only by a version whose ``updated``
is strictly later. A null ``updated`` on either side prevents the update, so a row stored without
one can never change. Each batch is deduplicated by id, keeping the greatest row by ``updated``
with the other columns as tie-breakers, so the result never depends on row order.

Deduplication uses ``max`` instead of a window, so an id with many rows is partially aggregated
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, struct, when

from tremorlake.functions.times import utc_date
from tremorlake.operators.running import max_before, min_before, with_running_aggregates

INSERT, UPDATE = "insert", "update"


def _values(columns: Sequence[str]) -> list[str]:
    """Return the columns that break ties between versions, in order of precedence."""
    return [name for name in columns if name not in ("id", "updated")]


def _reverse_arrival_order(arrival_cols: Sequence[str]) -> Column:
    """Invert the sort order of integer arrival columns, so that ``max`` selects the earliest."""
    return struct(*[bitwise_not(name).alias(name) for name in arrival_cols]).alias(
        "_earliness"
    )


def version_struct(columns: Sequence[str]) -> Column:
    """Pack a row's values into a struct that sorts by version precedence."""
    return struct("updated", *_values(columns))


def _version_column_paths(struct_name: str, columns: Sequence[str]) -> list[str]:
    return [name if name == "id" else f"{struct_name}.{name}" for name in columns]


def latest_versions(events: DataFrame, *summaries: Column) -> DataFrame:
    """Return the latest version of each id, followed by any named per-id ``summaries``."""
    latest = F.max(version_struct(events.columns)).alias("_winner")
    grouped = events.groupBy("id").agg(latest, *summaries)
    return grouped.select(
        *_version_column_paths("_winner", events.columns), *grouped.columns[2:]
    )


def merge_action() -> Column:
    """Derive an incoming row's upsert action from ``stored_date`` and ``stored_updated``."""
    incoming = col("updated")
    stored = col("stored_updated")
    return (
        when(col("stored_date").isNull(), INSERT)
        .when(incoming > stored, UPDATE)
        .when(incoming == stored, "skip_same")
        .when(incoming < stored, "skip_older")
        .otherwise("skip_unversioned")
    )


def is_change() -> Column:
    """Match rows whose planned ``action`` is an insert or an update."""
    return col("action").isin(INSERT, UPDATE)


def stored_keys(target: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the target's id, version and date for planning an upsert, plus ``extra_cols``."""
    is_partitioned = "event_date" in target.columns
    stored_date = col("event_date") if is_partitioned else utc_date("event_time")
    return target.select(
        "id",
        col("updated").alias("stored_updated"),
        stored_date.alias("stored_date"),
        *extra_cols,
    )


def plan_upsert(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the batch's latest row per id, with its ``action`` and the target's ``stored_date``."""
    joined = latest_versions(batch).join(stored_keys(target), "id", "left")
    return joined.select(*batch.columns, "stored_date", merge_action().alias("action"))


def plan_upsert_sequence(
    target: DataFrame, batches: DataFrame, arrival_cols: Sequence[str]
) -> DataFrame:
    """Like ``plan_upsert``, but for the net effect of multiple batches applied in arrival order.

    The batches need not be replayed one by one. The final row is the latest version, taken from
    the earliest batch that contains it, with one exception: a new id whose first batch has a null
    ``updated`` keeps that first version permanently. ``arrival_cols`` must be integer columns.
    """
    columns = [name for name in batches.columns if name not in arrival_cols]
    value_cols = _values(columns)
    arrival_priority = _reverse_arrival_order(arrival_cols)
    candidates = batches.groupBy("id").agg(
        F.max(struct(arrival_priority, version_struct(columns).alias("version"))).alias(
            "_first"
        ),
        F.max(struct("updated", arrival_priority, *value_cols))
        .dropFields("_earliness")
        .alias("_newest"),
    )
    is_unversioned_insert = (
        col("stored_date").isNull() & col("_first.version.updated").isNull()
    )
    final_version = when(is_unversioned_insert, col("_first.version")).otherwise(
        col("_newest")
    )
    return (
        candidates.join(stored_keys(target), "id", "left")
        .withColumn("_winner", final_version)
        .select(
            *_version_column_paths("_winner", columns), "stored_date", "stored_updated"
        )
        .select(*columns, "stored_date", merge_action().alias("action"))
    )


def apply_upsert(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the result of upserting ``batch`` into ``target``, computed with a single shuffle."""
    columns = target.columns
    version = version_struct(columns)
    combined = target.select("id", version.alias("_stored")).unionByName(
        batch.select("id", version.alias("_offered")), allowMissingColumns=True
    )
    stored = F.max("_stored")
    incoming = F.max("_offered")
    is_accepted = stored.isNull() | (incoming["updated"] > stored["updated"])
    merged = combined.groupBy("id").agg(
        when(is_accepted, incoming).otherwise(stored).alias("_winner")
    )
    return merged.select(*_version_column_paths("_winner", columns))


def accepted_versions(
    target: DataFrame, incoming: DataFrame, arrival_cols: Sequence[str], *, rows: int
) -> DataFrame:
    """Return the incoming versions that take effect when upserted one at a time in arrival order.

    ``target`` has the current row of each id, with the columns of ``incoming`` except
    ``arrival_cols``, which must be integer columns that uniquely order an id's incoming versions.
    ``rows`` is the approximate row count of ``incoming``. The result has an added ``previous``
    column holding the replaced version, or null for an insert.
    """
    value_cols = _values(target.columns)
    order_by = ["_is_offer", *arrival_cols]
    history = incoming.withColumn("_is_offer", lit(1)).unionByName(
        target.withColumn("_is_offer", lit(0)), allowMissingColumns=True
    )
    with_prior_versions = with_running_aggregates(
        history,
        ["id"],
        order_by,
        rows=rows,
        _first=min_before(struct(*order_by, "updated")),
        _newest=max_before(
            struct("updated", _reverse_arrival_order(order_by), *value_cols)
        ),
    )
    is_new = col("_first").isNull()
    is_newer = col("_first.updated").isNotNull() & (
        col("updated") > col("_newest.updated")
    )
    return with_prior_versions.filter(
        (col("_is_offer") == 1) & (is_new | is_newer)
    ).select(
        *incoming.columns, col("_newest").dropFields("_earliness").alias("previous")
    )
