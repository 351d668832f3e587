"""Test min-cost flow against brute force, and validate shard contents after resharding."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tremorlake.llm.min_cost_flow import min_cost_flow
from tremorlake.llm.sharding import ShardedCorpus

ROWS = [(n, prose(n % 1400, 3 + n % 1400 % 40)) for n in range(1500)]


def validate_shards(
    shards: ShardedCorpus, expected_rows: list[tuple]
) -> tuple[dict, list[int]]:
    """Validate rows and slot numbering; return the doc-to-shard map and shard sizes in bytes."""
    stored_rows = shards.read().collect()
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    assert Counter((row.doc_id, row.text) for row in stored_rows) == Counter(
        expected_rows
    )
    for row in stored_rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += len((row.text or "").encode()) + 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {row.doc_id: row.shard for row in stored_rows}, [
        sizes[shard] for shard in sorted(sizes)
    ]


def test_min_cost_flow_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(60):
        supplies = rng.multinomial(5, [1 / 3] * 3)
        capacities = rng.multinomial(6, [1 / 4] * 4)
        costs = rng.integers(0, 9, (3, 4))
        flow = min_cost_flow(supplies, capacities, costs)
        assert (flow.sum(axis=1) == supplies).all() and (
            flow.sum(axis=0) <= capacities
        ).all()
        assignments = np.array(list(permutations(np.repeat(range(4), capacities), 5)))
        min_cost = costs[np.repeat(range(3), supplies), assignments].sum(axis=1).min()
        assert flow.min() >= 0 and (flow * costs).sum() == min_cost


def test_adding_shard_minimizes_data_movement_and_reuses_unaffected_files(
    spark, tmp_path
):
    shards = ShardedCorpus(spark, str(tmp_path), file_bytes=10_000)
    shards.write(documents(spark, ROWS), 3)
    before, _ = validate_shards(shards, ROWS)
    old_files = {path.parent for path in tmp_path.rglob("*.parquet")}
    report = shards.reshard(4)
    after, sizes = validate_shards(shards, ROWS)

    moved_bytes = sum(
        len(text.encode()) + 1 for n, text in ROWS if before[n] != after[n]
    )
    assert sizes == report.shard_bytes and max(sizes) < 1.01 * min(sizes)
    assert moved_bytes == report.moved_bytes == sizes[3] <= report.optimal_bytes
    assert all(after[n] == after[n + 1400] for n in range(100))
    reused_files = old_files - set(map(Path, report.superseded_files))
    active_files = {
        Path(uri.removeprefix("file:")).parent for uri in shards.read().inputFiles()
    }
    assert (
        active_files & old_files == reused_files
        and len(reused_files) > len(old_files) / 2
    )
    assert {row.doc_id for row in shards.read(3).collect()} == {
        n for n in after if after[n] == 3
    }


def test_shrinking_to_unequal_capacities_splits_large_duplicate_group(spark, tmp_path):
    rows = [*ROWS, *[(n, prose(1, 30)) for n in range(2000, 3000)]]
    shards = ShardedCorpus(spark, str(tmp_path))
    shards.write(documents(spark, rows), 5)
    total_bytes = sum(len(text.encode()) + 1 for _, text in rows)
    capacities = [total_bytes // 2, total_bytes // 3, total_bytes // 6 + 2]
    shards.reshard(capacities)
    assert validate_shards(shards, rows)[1] == pytest.approx(capacities, rel=0.01)
    with pytest.raises(ValueError, match="must hold"):
        shards.reshard([total_bytes - 1])


def test_failed_reshard_preserves_existing_shards(spark, tmp_path, monkeypatch):
    shards = ShardedCorpus(spark, str(tmp_path))
    shards.write(documents(spark, ROWS), 2)
    monkeypatch.setattr(shards, "_publish", None)
    with pytest.raises(TypeError):
        shards.reshard(3)
    assert len(validate_shards(shards, ROWS)[1]) == 2


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, None), (9, "long " * 300_000)],
    ],
)
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    docs = with_conflicting_columns(documents(spark, rows), "block", "size", "number")
    shards = ShardedCorpus(spark, str(tmp_path))
    shards.write(docs.selectExpr("*", "'old' AS shard"), 3)
    shards.reshard(2)
    assert set(validate_shards(shards, rows)[0].values()) <= {0, 1}
    assert shards.read().columns == [*docs.columns, "shard", "slot"]
