"""Replay a sequence of loads in a single write while reporting metrics for each load.

The result for an id depends only on that id's rows. Instead of rewriting the raw table once per
load, these jobs compute every id's history in parallel and write only the final state. The
unpartitioned windows run over one row per load, never over events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from tremorlake.operators.filters import match_scopes
from tremorlake.operators.skew import broadcast_if_small, key_bytes, prefilter_by_id
from tremorlake.operators.upsert import accepted_versions, stored_keys
from tremorlake.plans.merge import merge_batch, reset_to_batch
from tremorlake.scope import resolve_requests
from tremorlake.scratch import save
from tremorlake.tables.warehouse import Warehouse

_BYTES_PER_RUN = 64


def replay_batches(warehouse: Warehouse, backlog_df: DataFrame) -> DataFrame:
    """Merge the batches of a backlog in ``batch_id`` order.

    Returns one row per batch with its ``staged_rows``, the number of ids ``inserted`` and
    ``replaced``, and the raw table's row count after that batch (``raw_total``).
    """
    warehouse.prepare()
    versions_df = backlog_df.groupBy("id", "batch_id").agg(
        F.max("updated").alias("updated")
    )
    candidates = save(versions_df, id_bytes=key_bytes("id"))
    existing_df = prefilter_by_id(
        warehouse.raw.read().select("id", "updated"),
        candidates.frame,
        candidates.metrics["id_bytes"],
    )
    accepted_df = accepted_versions(
        existing_df, candidates.frame, ["batch_id"], rows=candidates.rows
    )
    change_counts_df = accepted_df.groupBy("batch_id").agg(
        count_if(isnull("previous")).alias("inserted"),
        count("previous").alias("replaced"),
    )
    staged_counts_df = backlog_df.groupBy("batch_id").agg(
        count("*").alias("staged_rows")
    )
    # The counts depend on the current raw table, so materialize them before the merge changes it.
    batch_counts_df = save(
        staged_counts_df.join(change_counts_df, "batch_id", "left").fillna(0)
    ).frame

    merge_report = merge_batch(warehouse, backlog_df, arrival=["batch_id"])
    cumulative_inserts = F.sum("inserted").over(Window.orderBy("batch_id"))
    return batch_counts_df.withColumn(
        "raw_total",
        cumulative_inserts + (merge_report.raw_total - merge_report.inserted),
    )


def replay_runs(
    warehouse: Warehouse, feed_df: DataFrame, requests_df: DataFrame
) -> DataFrame:
    """Replay run requests in ``run_id`` order against a feed with one row per id.

    Returns one row per run with its ``outcome`` (``invalid``, ``empty`` or ``loaded``), the number
    of events ``fetched`` and ``affected``, and the raw table's resulting row count (``raw_total``).

    Each reset run that loads data starts a new table generation (the ``era`` column). The feed is
    static, so within a generation only the first run to fetch an event can affect it, and only the
    last generation determines the final state of the raw table.
    """
    warehouse.prepare()
    scopes_df = resolve_requests(requests_df)
    matches_df = save(
        match_scopes(feed_df, scopes_df).select("run_id", *feed_df.columns)
    ).frame

    is_loaded = isnotnull("fetched")
    runs = save(
        scopes_df.select("run_id", "is_valid", "reset_flag")
        .join(
            matches_df.groupBy("run_id").agg(count("*").alias("fetched")),
            "run_id",
            "left",
        )
        .withColumn(
            "era",
            count_if(is_loaded & col("reset_flag")).over(Window.orderBy("run_id")),
        ),
        last_era=F.max(when(is_loaded, col("era"))),
    )
    generations_df = broadcast_if_small(
        runs.frame.select("run_id", "era"), runs.rows * _BYTES_PER_RUN
    )
    matches_df = matches_df.join(generations_df, "run_id")

    initial_row_count = when(col("era") == 0, warehouse.raw.count()).otherwise(0)
    cumulative_inserts = F.sum("inserted").over(
        Window.partitionBy("era").orderBy("run_id")
    )
    outcome = (
        when(is_loaded, "loaded").when(col("is_valid"), "empty").otherwise("invalid")
    )
    report = save(
        runs.frame.withColumn("outcome", outcome)
        .join(_count_run_changes(warehouse, matches_df), "run_id", "left")
        .fillna(0)
        .withColumn("raw_total", initial_row_count + cumulative_inserts)
        .select("run_id", "outcome", "fetched", "affected", "raw_total")
    )

    last_generation = runs.metrics["last_era"]
    if last_generation is not None:
        load_batch = reset_to_batch if last_generation > 0 else merge_batch
        load_batch(warehouse, matches_df.filter(col("era") == last_generation))
    return report.frame


def _count_run_changes(warehouse: Warehouse, matches_df: DataFrame) -> DataFrame:
    """Count the events each run inserted and affected (inserted or replaced)."""
    first_fetches_df = matches_df.groupBy("era", "id", "updated").agg(
        F.min("run_id").alias("run_id")
    )
    is_insert = (col("era") > 0) | isnull("stored_date")
    is_newer = col("updated") > col("stored_updated")
    return (
        first_fetches_df.join(stored_keys(warehouse.raw.read()), "id", "left")
        .groupBy("run_id")
        .agg(
            count_if(is_insert).alias("inserted"),
            count_if(is_insert | is_newer).alias("affected"),
        )
    )
