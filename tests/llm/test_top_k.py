"""Tests that top-k search matches brute force and terminates early when possible."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_matches_sql, dataset_folder
from tests.llm.texts import with_conflicting_columns
from tests.rows import collect_tuples
from tremorlake.llm import expected_sql, queries, top_k
from tremorlake.llm.top_k import SortedLists, quantise, top_k_search
from tremorlake.session import create_small_dataframe

COLUMNS = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    expected = []
    for query_id, query in vectors.items():
        scores = {
            n: sum(a * b for a, b in zip(query, vector))
            for n, vector in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)
        ]
    return sorted(expected)


def test_query_matches_sql(spark):
    folder = dataset_folder("sf0.1")
    assert_matches_sql(
        queries.nearest_vectors(spark, folder), expected_sql.NEAREST_VECTORS, folder
    )


@pytest.mark.parametrize(("rows_per_task", "offset"), [(1000, 0), (40, 0), (40, 2**29)])
def test_handles_ties_sharding_and_large_values(
    spark, monkeypatch, rows_per_task, offset
):
    monkeypatch.setattr(top_k, "MAX_ROWS_PER_TASK", rows_per_task)
    rng = random.Random(4)
    vectors = {
        n: [offset + rng.randint(-3, 3) for _ in range(6)] for n in range(-20, 130)
    }
    vectors |= {n: [3, 3, 0, 0, -3, 1] for n in range(200, 275)}
    vectors |= {300: [0] * 6, 301: [5], 302: []}
    vectors_df = create_small_dataframe(spark, list(vectors.items()), COLUMNS)
    assert sorted(
        collect_tuples(top_k_search(vectors_df, vectors_df, 5))
    ) == brute_force_top_k(vectors, 5)


def test_scan_terminates_when_no_unseen_vector_can_qualify():
    vectors = np.random.default_rng(0).integers(-5, 6, (1000, 4)).astype(float)
    vectors[[7, 8]] = [[90, -90, 90, 90], [80, -80, 80, 80]]
    weights = np.array([[1.0, -2, 1, 3]])
    candidates, _, depth = SortedLists(vectors).shortlist(
        weights, np.ones((1, 1000), bool), 2
    )
    assert candidates.tolist() == [7, 8] and depth == 250


def test_excludes_invalid_vectors(spark):
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [1.0, 1.0]),
        (3, None),
        (4, [1.0, None]),
    ]
    rows += [
        (5, [math.nan, 1.0]),
        (6, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
        (7, [1e30, 0.0]),
    ]
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    )
    vectors_df = with_conflicting_columns(
        embeddings_df.withColumn("vector", quantise(col("embedding"))), "shard"
    )
    result_df = top_k_search(vectors_df.filter("vec_id in (1, 3, 5)"), vectors_df, 5)
    assert sorted(collect_tuples(result_df)) == [
        (1, 1, 7, 2**63 - 1),
        (1, 2, 2, 128 * 256 - 256),
    ]
    assert top_k_search(vectors_df.limit(0), vectors_df, 5).count() == 0
    assert top_k_search(vectors_df, vectors_df.limit(0), 5).count() == 0
