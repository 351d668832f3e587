"""Test that source mixing meets its entropy target and per-source token budgets."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.rows import get_physical_plan, collect_tuples
from tremorlake.llm.mixing import MixTarget, mix_sources
from tremorlake.session import create_small_dataframe

COLUMNS = "doc_id long, text string, source string"
SOURCES = ["web"] * 800 + ["books"] * 150 + [None] * 40 + [""] * 10


@pytest.fixture
def docs(spark):
    rows = [(n, "word " * (n % 19), source) for n, source in enumerate(SOURCES)]
    return create_small_dataframe(spark, rows, COLUMNS)


def test_meets_entropy_target_and_fills_source_budgets(docs, any_size):
    target = MixTarget(entropy=0.8, max_epochs=20, budget_tokens=12_000)
    mix = mix_sources(docs, target, block_tokens=200)
    sources = mix.sources.collect()
    sampled_rows = mix.documents.collect()

    assert sum(-s.weight * math.log(s.weight, 4) for s in sources) == pytest.approx(
        0.8, abs=1e-5
    )
    normalizer = sum(s.tokens**mix.exponent for s in sources)
    for source in sources:
        assert source.weight == pytest.approx(source.tokens**mix.exponent / normalizer)
        source_rows = sorted(
            (r for r in sampled_rows if r.source == source.source),
            key=lambda r: r.position,
        )
        used_tokens = 0
        for row in source_rows:
            assert row.n_tokens == row.doc_id % 19 + 1
            assert row.position == pytest.approx(used_tokens / source.budget)
            assert row.epoch == used_tokens // source.tokens
            used_tokens += row.n_tokens
        assert source.budget - 19 < used_tokens <= source.budget
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)

    null_source_rows = sorted(
        (row.position, row.epoch, row.doc_id)
        for row in sampled_rows
        if row.source is None
    )
    epoch_orderings = {
        tuple(n for _, e, n in null_source_rows if e == epoch) for epoch in range(3)
    }
    assert len(epoch_orderings) > 1


def test_max_epochs_overrides_entropy_target(docs):
    mix = mix_sources(docs, MixTarget(entropy=1.0, max_epochs=3))
    assert mix.sources.agg(F.max("epochs")).first()[0] == pytest.approx(3, abs=0.01)
    assert mix.documents.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 3
    assert not any(
        operator in get_physical_plan(mix.documents)
        for operator in ("Python", "Arrow", "Pandas")
    )


def test_sampling_depends_on_seed_not_partitioning(docs):
    def collect_sample(df, seed):
        return sorted(
            collect_tuples(
                mix_sources(df, seed=seed).documents.select("doc_id", "position")
            )
        )

    assert (
        collect_sample(docs, 0)
        == collect_sample(docs.repartition(5), 0)
        != collect_sample(docs, 1)
    )


def test_noop_mix_preserves_edge_case_rows(spark):
    rows = [(n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, None, None),
        (7, "same", "b"),
        (7, "same", "b"),
        (8, "long " * 300_000, "b"),
    ]
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, COLUMNS), "key", "size", "block", "EPOCH"
    )
    mix = mix_sources(docs, MixTarget(entropy=0))
    actual_df = mix.documents.select("doc_id", "text", "source", "size", "epoch")
    assert mix.exponent == 1
    assert Counter(collect_tuples(actual_df)) == Counter(
        (*row, "mine", 0) for row in rows
    )


def test_handles_empty_input_and_rejects_invalid_targets(docs):
    assert mix_sources(docs.limit(0)).documents.count() == 0
    with pytest.raises(ValueError, match="do not fill"):
        mix_sources(docs, MixTarget(max_epochs=2, budget_tokens=2001), tokens=lit(None))
    with pytest.raises(ValueError, match="out of range"):
        MixTarget(entropy=2)
