"""Exact top-k search by inner product, with no-random-access aggregation (Fagin et al., 2003).

Candidates are partitioned into shards and queries into blocks, and each task searches one shard
for one block. A shard has one sorted list per dimension. The lists are scanned from both ends,
since weights can have either sign, so every unread value lies between the last two values read.
This gives each score a lower and an upper bound. A candidate is pruned once its upper bound falls
below the k-th best lower bound, and the scan stops when only k remain. Their exact scores are then
computed, and the per-shard results are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tremorlake.llm.text import positions_in_runs
from tremorlake.scratch import MaterializedResult, save
from tremorlake.session import register_pickle_by_value

# A shard or a block holds about this many components: 16,384 vectors of 64 dimensions.
COMPONENTS_PER_TASK = 2**20
MAX_ROWS_PER_TASK = 2**14

# Number of queries that share one scan of the sorted lists.
_QUERY_BATCH_SIZE = 128
_INT64_INFO = np.iinfo(np.int64)


def quantise(embedding: Column, scale: int = 256) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``; return null if any is null or non-finite."""
    doubles = embedding.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(scale * x)))


def top_k_search(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector``, an array of integers; other columns are ignored. A
    query never matches the candidate with the same id. Ranks start at 1, ties go to the smaller
    ``vec_id``, and a query with fewer than ``k`` candidates returns all of them.

    Rows with a null id, vector or component are dropped, and the rest are deduplicated by id,
    keeping the greatest vector. Short vectors are zero-padded. Scores are exact, except that those
    exceeding 64 bits are clamped to the range of a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_set = _save_valid_vectors(queries)
    candidate_set = _save_valid_vectors(candidates)
    width = max(query_set.metrics["width"] or 1, candidate_set.metrics["width"] or 1)
    rows_per_task = min(MAX_ROWS_PER_TASK, math.ceil(COMPONENTS_PER_TASK / width))
    blocks, shards = (
        max(1, math.ceil(side.rows / rows_per_task))
        for side in (query_set, candidate_set)
    )

    def hash_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")

    def all_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("vec_id"), width, k)

    register_pickle_by_value()
    blocks_df = query_set.frame.withColumns(
        {"block": hash_bucket(blocks), "shard": all_buckets(shards)}
    )
    shards_df = candidate_set.frame.withColumns(
        {"block": all_buckets(blocks), "shard": hash_bucket(shards)}
    )
    shard_top_k = (
        blocks_df.groupBy("block", "shard")
        .cogroup(shards_df.groupBy("block", "shard"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = shard_top_k.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


class SortedLists:
    """Vector components sorted in ascending order per dimension, with their source row indices."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.owners = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.owners, axis=0)

    def shortlist(
        self, weights: np.ndarray, is_allowed: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Scan the lists, pruning vectors that cannot reach the top ``k`` for any ``weights`` row.

        Returns the indices of the remaining vectors, a per-query mask over them, and the scan
        depth. More than ``k`` remain for a query only in case of ties.
        """
        size, width = self.values.shape
        seen_values = np.zeros_like(self.values)
        unread_mask = np.ones_like(self.values)
        candidates = np.arange(size)
        is_active = is_allowed
        depth = 0
        while 2 * depth < size and is_active.sum(axis=1).max() > k:
            # Each iteration scans half of the unread entries.
            next_depth = depth + max(1, (size - 2 * depth) // 4)
            for span in (
                slice(depth, next_depth),
                slice(size - next_depth, size - depth),
            ):
                seen_values[self.owners[span], np.arange(width)] = self.values[span]
                unread_mask[self.owners[span], np.arange(width)] = 0
            depth = next_depth

            bounds = (
                weights * self.values[depth - 1],
                weights * self.values[size - depth],
            )
            partial_scores = weights @ seen_values[candidates].T
            unread_dims = unread_mask[candidates].T
            lower = np.where(
                is_active, partial_scores + np.minimum(*bounds) @ unread_dims, -np.inf
            )
            upper = partial_scores + np.maximum(*bounds) @ unread_dims
            lower.partition(-k, axis=1)
            is_active = is_active & (upper >= lower[:, [-k]])
            keep_mask = is_active.any(axis=0)
            candidates = candidates[keep_mask]
            is_active = is_active[:, keep_mask]
        return candidates, is_active, depth


def _save_valid_vectors(vectors: DataFrame) -> MaterializedResult:
    typed = vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("vector").cast("array<long>").alias("vector"),
    )
    valid = typed.filter(
        isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull())
    )
    deduplicated = valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return save(deduplicated, width=F.max(F.size("vector")))


def _to_matrix(table: pa.Table, width: int) -> np.ndarray:
    lists = table["vector"].combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.repeat(np.arange(len(lists)), lengths), positions_in_runs(lengths)] = (
        lists.flatten()
    )
    return matrix


def _search_shard(block: pa.Table, shard: pa.Table, width: int, k: int) -> pa.Table:
    """Return the top ``k`` matches for each query in ``block``. ``shard`` must be sorted by id."""
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    weights, vectors = _to_matrix(block, width), _to_matrix(shard, width)
    # Doubles are fast and exact for integers up to 2**53. Fall back to Python ints beyond that.
    score_bound = width * math.prod(
        np.abs(m, dtype=float).max(initial=0) for m in (weights, vectors)
    )
    dtype = float if score_bound < 2**52 else object
    weights, vectors = weights.astype(dtype), vectors.astype(dtype)

    index = SortedLists(vectors)
    results = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        candidates, is_active, _ = index.shortlist(
            weights[batch], query_ids[batch, None] != vec_ids, k
        )
        scores = weights[batch] @ vectors[candidates].T
        top_indices = np.argsort(
            np.where(is_active, -scores, np.inf), axis=1, kind="stable"
        )[:, :k]
        query_idx, rank_idx = np.nonzero(
            np.take_along_axis(is_active, top_indices, axis=1)
        )
        match_idx = top_indices[query_idx, rank_idx]
        top_scores = np.clip(
            scores[query_idx, match_idx], _INT64_INFO.min, _INT64_INFO.max
        ).astype(np.int64)
        results.append(
            np.stack(
                [
                    query_ids[batch][query_idx],
                    vec_ids[candidates[match_idx]],
                    top_scores,
                ]
            )
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])
