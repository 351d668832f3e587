"""Test the quality classifier's gradients, attention weights and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, when

from tests.compare import dataset_folder
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    make_labelled_corpus,
    prose,
    with_conflicting_columns,
)
from tests.rows import collect_tuples
from tremorlake.llm import corpus, queries
from tremorlake.llm.attention_model import AttentionModel, Bags
from tremorlake.llm.quality_classifier import fit_classifier, score_documents
from tremorlake.session import create_small_dataframe

LABEL_SCHEMA = "doc_id long, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = Bags(rng.normal(size=(9, 5)), np.array([1, 5, 3]))
    labels = np.array([1, 0, 1])
    model = AttentionModel.train(bags, labels, steps=5)

    def compute_loss() -> float:
        scores = model.forward(bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(bags, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        model.weights[name] += step
        loss_plus = compute_loss()
        model.weights[name] -= 2 * step
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-14
        )
        model.weights[name] += step


def test_attention_identifies_low_quality_passage(spark):
    def make_text(n: int) -> str:
        passages = [prose(10 * n + index, 64) for index in range(7)]
        if n % 2:
            passages[n % 7] = junk(4 * n, 64)
        return " ".join(passages)

    docs = documents(spark, [(n, make_text(n)) for n in range(200)])
    model = fit_classifier(
        docs,
        create_small_dataframe(
            spark, [(n, 1 - n % 2) for n in range(150)], LABEL_SCHEMA
        ),
    )
    for row in score_documents(docs.filter("doc_id >= 150"), model).collect():
        assert row.n_passages == 7 and (row.score < 0.5) == row.doc_id % 2
        assert row.score > 0.5 or (
            row.top_passage == row.doc_id % 7 and row.top_attention > 0.4
        )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    dataset_dir = dataset_folder("sf0.01")
    labels_df = corpus.read_labels(spark, dataset_dir)
    scores_df = queries.quality_scores(spark, dataset_dir)
    eval_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    assert eval_df.agg(avg(expr("int(predicted = quality)"))).first()[0] > 0.97

    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = corpus.documents(spark, dataset_dir).select("doc_id", "text")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(
        collect_tuples(queries.quality_scores(spark, str(tmp_path)))
    ) == sorted(collect_tuples(scores_df))


def test_scores_all_edge_case_rows(spark):
    docs, labels_df = make_labelled_corpus(spark, 100)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (103, "one"),
        (None, None),
        (200, prose(1, 200_000)),
    ]
    edge_case_df = documents(spark, rows)
    labels_df = labels_df.union(
        create_small_dataframe(
            spark, [(100, 0), (103, 0), (200, 1), (104, None)], LABEL_SCHEMA
        )
    )
    docs = with_conflicting_columns(docs.union(edge_case_df), "size")
    model = fit_classifier(docs, labels_df, max_bytes=10**5, steps=200)

    scored = score_documents(
        with_conflicting_columns(edge_case_df, "scored", "score"), model
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1
    assert {row.scored for row in scored} == {"mine"} and scored[-1].n_passages == 3125


def test_empty_training_set_gives_neutral_scores(spark):
    docs, labels_df = make_labelled_corpus(spark, 3)
    model = fit_classifier(docs.limit(0), labels_df.limit(0))
    assert collect_tuples(score_documents(docs, model).select("score")) == [(0.5,)] * 3
    assert score_documents(docs.limit(0), model).count() == 0
