"""Test SimHash fingerprints, BK-tree search and near-duplicate groups against brute force."""

from __future__ import annotations

import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from tests import naive
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.rows import collect_tuples
from tremorlake.llm import queries, simhash
from tremorlake.llm.bk_tree import build_trees, search_trees
from tremorlake.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    shard_masks,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_groups_match_all_pairs_comparison(spark, monkeypatch, tmp_path, any_size):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 2)
    words = prose(0, 500).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d e",
        prose(1, 30_000),
        *[prose(2, 40)] * 40,
    ]
    texts += [" ".join(words[2 * n : 2 * n + 300]) for n in range(60)]
    texts += [prose(n, 30) for n in range(3, 30)]
    rows = [((n * 37) % 211 - 50, text) for n, text in enumerate(texts)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    groups = naive.components(edges)
    assert any(
        (fingerprints[n] ^ fingerprints[min(group)]).bit_count() > 4
        for n, group in groups.items()
    )
    expected = [(n, f"{fingerprints[n]:016x}", min(groups[n])) for n in fingerprints]
    assert sorted(
        collect_tuples(queries.simhash_groups(spark, str(tmp_path)))
    ) == sorted(expected)


def test_splitting_skewed_shard_preserves_all_edges(spark, monkeypatch, any_size):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 8)
    monkeypatch.setattr(simhash, "fingerprint", lambda *_: col("doc_id"))
    # The fingerprints differ only in their low bits, so all edges must come from one skewed shard.
    fingerprints = np.random.default_rng(2).choice(2**11, 150, replace=False).tolist()
    edges = [
        (a, b) for a in fingerprints for b in fingerprints if (a ^ b).bit_count() <= 1
    ]
    expected = [(n, n, min(group)) for n, group in naive.components(edges).items()]
    actual_df = near_duplicate_groups(
        documents(spark, [(n, "") for n in fingerprints]), max_distance=1
    )
    assert sorted(collect_tuples(actual_df)) == sorted(expected)


@pytest.mark.parametrize("mask", [0, 0b111])
def test_bk_tree_radius_search_matches_brute_force(mask):
    rng = np.random.default_rng(1)
    nodes, probes = rng.integers(0, 2**14, (2, 700)).astype(np.uint64)
    nodes[1], probes[1] = ~nodes[0], ~nodes[0]
    edges = build_trees(nodes, np.uint64(mask))
    batches = search_trees(nodes, edges, np.uint64(mask), probes, 3)
    actual = sorted([probe, node] for batch in batches for probe, node in zip(*batch))
    differing_bits = probes[:, None] ^ nodes
    is_match = (np.bitwise_count(differing_bits) <= 3) & (differing_bits & mask == 0)
    assert actual == np.argwhere(is_match).tolist()


@pytest.mark.parametrize(
    ("fingerprints", "count"), [(10**3, 5), (10**8, 15), (10**10, 35)]
)
def test_near_duplicate_fingerprints_match_under_at_least_one_mask(fingerprints, count):
    masks = np.array(shard_masks(fingerprints, 4)).view(np.uint64)
    bit_flips = np.array(
        [sum(bits) for bits in combinations([2**n for n in range(64)], 4)], np.uint64
    )
    assert len(masks) == count and (bit_flips[:, None] & masks == 0).any(axis=1).all()


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text, other_text = prose(1, 200), prose(2, 200)
    rows = [(3, text), (2, text), (2, text), (4, other_text), (4, "cut")]
    rows += [(5, None), (6, ""), (None, text)]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id", "count"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    actual = collect_tuples(deduped_df.orderBy("doc_id").select("doc_id", "text"))
    assert actual == [(None, text), (2, text), (4, other_text), (5, None)]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
