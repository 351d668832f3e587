"""Test rule statistics against manual counts and SQL, and the isolation forest on held-out data."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import avg, expr

from tests.compare import assert_matches_sql, dataset_folder
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_labelled_corpus,
    prose,
    with_conflicting_columns,
)
from tests.rows import get_physical_plan, collect_tuples
from tremorlake.llm import corpus, expected_sql, queries
from tremorlake.llm.isolation_forest import IsolationForest
from tremorlake.llm.quality_rules import (
    QualityRules,
    apply_rules,
    fit_rules,
    filter_by_rules,
)
from tremorlake.scratch import save
from tremorlake.session import create_small_dataframe

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_statistics_match_manual_counts(spark):
    distinct_words = [f"w{n:02}" for n in range(50)]
    cases = [
        *zip(EDGE_CASE_TEXTS, [(0, 0, 0, 0, 0, True)] * 3),
        (EDGE_CASE_TEXTS[4], (2, 8, 0, 0, 0, True)),
        (EDGE_CASE_TEXTS[5], (6, 20, 0, 0, 0, True)),
        ("a b c x a b c <#é!>", (8, 12, 3, 0, 6, True)),
        ("a a a a", (4, 4, 0, 0, 4, True)),
        ("a b\n \na b\n \na b \nA b", (8, 8, 0, 1, 6, True)),
        (" ".join(distinct_words[:49]), (49, 147, 0, 0, 0, True)),
        (" ".join(distinct_words[:25] + ["x"] * 25), (50, 100, 0, 0, 25, False)),
        (" ".join(distinct_words[:24] + ["x"] * 26), (50, 98, 0, 0, 26, True)),
        (
            " ".join(f"{n:06}" for n in range(200_000)) + " |",
            (200_001, 1_200_001, 1, 0, 0, False),
        ),
    ]
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    actual_df = apply_rules(docs, QualityRules()).orderBy("doc_id")
    assert collect_tuples(actual_df.select(*BASE_COLUMNS, "kept")) == [
        (*row, not row[-1]) for _, row in cases
    ]


def test_quality_query_matches_reference_sql_and_labels(spark):
    dataset_dir = dataset_folder("sf0.01")
    actual_df = save(queries.quality_verdicts(spark, dataset_dir)).frame
    assert_matches_sql(
        actual_df.select("doc_id", *BASE_COLUMNS),
        expected_sql.RULE_STATISTICS,
        dataset_dir,
    )
    eval_df = actual_df.filter("not base_failed").join(
        corpus.read_labels(spark, dataset_dir), "doc_id"
    )
    assert eval_df.agg(avg(expr("int(kept = (quality = 1))"))).first()[0] > 0.99


def test_filters_unlabelled_low_quality_documents_and_preserves_columns(spark):
    docs, labels_df = make_labelled_corpus(spark, 600)
    edge_case_labels_df = create_small_dataframe(
        spark, [(1, 1), (2, None), (None, 0)], "doc_id long, quality int"
    )
    docs = with_conflicting_columns(docs, "statistics", "kept", "is_good")
    rules = fit_rules(
        docs,
        with_conflicting_columns(
            labels_df.filter("doc_id < 300").union(edge_case_labels_df), "text"
        ),
    )

    held_out_df = docs.filter("doc_id >= 300")
    filtered_df = filter_by_rules(held_out_df.union(held_out_df), rules)
    assert filtered_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        filtered_df
    )
    expected = [(n, "mine") for n in range(300, 600) if n % 5] * 2
    assert sorted(collect_tuples(filtered_df.select("doc_id", "kept"))) == sorted(
        expected
    )


def test_falls_back_to_base_rules_without_labels_or_documents(spark):
    docs = documents(spark, [(None, prose(1, 80)), (2, "short")])
    empty_labels_df = create_small_dataframe(spark, [], "doc_id long, quality int")
    assert (
        fit_rules(docs, empty_labels_df)
        == fit_rules(docs.limit(0), empty_labels_df)
        == QualityRules()
    )
    assert collect_tuples(filter_by_rules(docs, QualityRules()).select("doc_id")) == [
        (None,)
    ]
    assert apply_rules(docs.limit(0), QualityRules()).count() == 0


def test_path_length_decreases_with_distance_from_inliers():
    inliers = np.random.default_rng(0).normal(size=(2000, 3)) * [1, 1, 0]
    forest = IsolationForest.grow(inliers, trees=50, rows_per_tree=128, resolution=0.05)
    for rows in ([[x, 0, 0] for x in (0, 2, 5, 50)], [[0, 0, z] for z in (0, 0.01, 1)]):
        assert (np.diff(forest.path_lengths(np.array(rows, float))) < 0).all()
