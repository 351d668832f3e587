"""Pack document chunks into as few training sequences as possible with best-fit bin packing.

Best-fit decreasing takes chunks from longest to shortest and assigns each to the smallest gap (the
free space in a sequence) that fits it. This module processes all chunks in parallel, in
bulk-synchronous passes:

1. Open new sequences, using a lower bound on how many the longest pending chunks require.
2. Sort chunks and gaps together by descending size, split into ranges handled by separate tasks.
3. Sweep the sorted rows with a stack. A gap pushes a slot and a chunk pops one, which gives it the
   smallest fitting gap not taken by a higher-ranked chunk. The stack height is a prefix sum, so
   each range can be swept independently once its starting height is known. A chunk and its slot
   are then adjacent among the rows of equal height.
4. Subtract the placed chunks from their gaps, and repeat with the unmatched chunks.

The maximum pending length roughly halves every one or two passes, regardless of the chunk count.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    flatten,
    isnotnull,
    isnull,
    lag,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tremorlake.llm.frames import nest_columns, unnest_columns
from tremorlake.llm.text import SMALL_BATCH_CONF
from tremorlake.operators.skew import MAX_PIECES
from tremorlake.scratch import save
from tremorlake.session import defaulting, shuffle_width, create_small_dataframe

# Rows of the same size may be split into multiple ranges once their count exceeds this.
MIN_RANGE_ROWS = 256

_RANGE_KEYS = ["size", "is_gap", "part"]


def pack_best_fit(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length`` (1 to ``capacity``).

    Chunks are placed contiguously from offset 0. Duplicate rows are packed separately, ties are
    broken by the other columns, and the result is independent of row order. Existing columns with
    the output names are overwritten. All columns are shuffled in every pass, so omit token ids and
    join them back with ``assemble_sequences``.
    """
    spark = chunks.sparkSession
    null_long = lit(None).cast("long")
    initial_df = nest_columns(
        chunks,
        size=col("length").cast("long"),
        is_gap=lit(False),
        sequence_id=null_long,
        offset=null_long,
    )
    with defaulting(spark, SMALL_BATCH_CONF):
        state = save(initial_df, waiting=count_if(col("size").between(1, capacity)))
    if state.metrics["waiting"] < state.rows:
        raise ValueError(f"every length must lie in 1..{capacity}")

    is_placed = isnotnull("offset")
    placed_dfs = [state.frame.limit(0)]
    num_sequences = 0
    while state.metrics["waiting"]:
        pending_df = state.frame.filter(~is_placed)
        chunk_counts, gap_counts = _count_sizes(pending_df, capacity)
        num_new_sequences = _min_new_sequences(chunk_counts, gap_counts)
        new_gaps_df = spark.range(
            num_sequences, num_sequences + num_new_sequences
        ).select(
            col("id").alias("sequence_id"),
            lit(capacity).alias("size"),
            lit(True).alias("is_gap"),
        )
        gap_counts[capacity] += num_new_sequences
        num_sequences += num_new_sequences

        range_plan = _plan_ranges(
            chunk_counts, gap_counts, min(4 * shuffle_width(spark), MAX_PIECES)
        )
        plan_df = create_small_dataframe(
            spark, range_plan, "size long, is_gap boolean, parts int, step int"
        )
        rows = pending_df.unionByName(new_gaps_df, allowMissingColumns=True)
        rows = rows.join(broadcast(plan_df), ["size", "is_gap"])
        state = save(
            _fill_gaps(_sweep(rows), capacity), waiting=count_if(isnull("sequence_id"))
        )
        placed_dfs.append(state.frame.filter(is_placed))
    return unnest_columns(
        reduce(DataFrame.unionByName, placed_dfs),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )


def assemble_sequences(placements: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, ``doc_ids`` and chunk ``offsets``.

    ``placements`` is the output of ``pack_best_fit``, and ``chunks`` is the output of
    ``tokenize_and_split(with_ids=True)``.
    """
    join_key = struct("doc_id", "piece", "length", "ids_crc32").alias("key")
    token_ids_df = chunks.select(join_key, "ids").dropDuplicates(["key"])
    sorted_chunks = sort_array(collect_list(struct("offset", "key.doc_id", "ids")))
    return (
        placements.select(join_key, "sequence_id", "offset")
        .join(token_ids_df, "key")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("members"))
        .select(
            "sequence_id",
            flatten("members.ids").alias("ids"),
            col("members.doc_id").alias("doc_ids"),
            col("members.offset").alias("offsets"),
        )
    )


def _count_sizes(rows: DataFrame, capacity: int) -> np.ndarray:
    """Return the size histograms of chunks (row 0) and gaps (row 1)."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in rows.groupBy("is_gap", "size").count().collect():
        counts[int(is_gap), size] = count
    return counts


def _min_new_sequences(waiting: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed for chunks over half the maximum length.

    Chunks at or above each length must fit both by chunk count and by token count. Shorter chunks
    do not open sequences yet, since they may still fit in the gaps left by longer ones.
    """
    sizes = np.arange(len(gap_counts))
    capacity = len(gap_counts) - 1
    lengths = np.flatnonzero(waiting)
    bound = 0
    for length in lengths[lengths > lengths[-1] // 2].tolist():
        excess_chunks = int(waiting[length:].sum() - gap_counts @ (sizes // length))
        excess_tokens = int((waiting - gap_counts)[length:] @ sizes[length:])
        bound = max(
            bound,
            -(-excess_chunks // (capacity // length)),
            -(-excess_tokens // capacity),
        )
    return bound


def _plan_ranges(
    waiting: np.ndarray, gap_counts: np.ndarray, tasks: int
) -> list[tuple]:
    """Return the range count and the per-row stack height change for each ``(size, is_gap)``.

    A gap gets one slot per multiple of the longest chunk it can hold, capped once there are enough
    slots for all chunks. Gaps too small for any chunk are dropped, which closes their sequences.
    """
    lengths = np.flatnonzero(waiting)
    chunks_per_gap = np.arange(len(gap_counts)) // lengths[-1]
    max_slots = 1
    while (
        max_slots < chunks_per_gap[-1]
        and gap_counts @ np.minimum(chunks_per_gap, max_slots) < waiting.sum()
    ):
        max_slots *= 2
    slots = np.clip(chunks_per_gap, 1, max_slots).tolist()

    rows_per_range = max(MIN_RANGE_ROWS, (waiting.sum() + gap_counts.sum()) / tasks)
    usable_sizes = [
        size for size in np.flatnonzero(gap_counts).tolist() if size >= lengths[0]
    ]
    return [
        *[
            (size, False, math.ceil(waiting[size] / rows_per_range), -1)
            for size in lengths.tolist()
        ],
        *[
            (size, True, math.ceil(gap_counts[size] / rows_per_range), slots[size])
            for size in usable_sizes
        ],
    ]


def _sweep(rows: DataFrame) -> DataFrame:
    """Match chunks to gaps, assigning each the ``sequence_id`` of the slot it pops, if any."""
    sort_order = [desc("size"), desc("is_gap")]
    salted_df = rows.withColumn("part", pmod(xxhash64("sequence_id", "row"), "parts"))
    # This global window is bounded: one range per (size, is_gap), plus at most ``MAX_PIECES``.
    preceding_ranges = Window.orderBy(*sort_order, "part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_heights_df = (
        salted_df.groupBy(*_RANGE_KEYS)
        .agg(F.sum("step").alias("rise"))
        .select(
            *_RANGE_KEYS,
            coalesce(F.sum("rise").over(preceding_ranges), lit(0)).alias(
                "first_height"
            ),
        )
    )
    rank = (
        row_number().over(
            Window.partitionBy(*_RANGE_KEYS).orderBy("sequence_id", "row")
        )
        - 1
    )
    height = col("first_height") + col("rank") * col("step")
    pushed_levels = sequence(height + 1, height + col("step"))
    levels = when(col("is_gap"), pushed_levels).otherwise(array(height))

    # Within a stack level, slots and chunks alternate, with at most one of each per size.
    matched_sequence_id = lag("sequence_id").over(
        Window.partitionBy("level").orderBy(*sort_order)
    )
    return (
        salted_df.withColumn("rank", rank)
        .join(broadcast(start_heights_df), _RANGE_KEYS)
        .select(
            "row",
            "size",
            "is_gap",
            "sequence_id",
            posexplode(levels).alias("slot", "level"),
        )
        .withColumn("sequence_id", coalesce("sequence_id", matched_sequence_id))
        .filter(col("slot") == 0)
    )


def _fill_gaps(matched_df: DataFrame, capacity: int) -> DataFrame:
    """Assign offsets to the matched chunks and update the remaining size of each gap."""
    is_gap = col("is_gap")
    is_matched = isnotnull("sequence_id")
    window = Window.partitionBy("sequence_id", "salt").orderBy(desc("is_gap"), "row")
    free_space = F.sum(when(is_gap, col("size")).otherwise(-col("size")))
    free_before = free_space.over(window.rowsBetween(Window.unboundedPreceding, -1))
    free_after = free_space.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return matched_df.withColumn("salt", when(~is_matched, xxhash64("row"))).select(
        "row",
        when(is_gap, free_after).otherwise(col("size")).alias("size"),
        "is_gap",
        "sequence_id",
        when(is_matched & ~is_gap, capacity - free_before).alias("offset"),
    )
