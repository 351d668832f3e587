"""Test that StagedRun resumes after a failure and rejects another corpus's output directory."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import assert_true, col

from tests.llm.texts import documents
from tremorlake.llm.stages import StagedRun


@pytest.fixture
def staged(spark, tmp_path) -> StagedRun:
    docs = documents(spark, [(n, "text") for n in range(12)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return StagedRun(spark, str(tmp_path), str(tmp_path / "output"))


def make_drop_multiples_stage(factor: int):
    return lambda spark, docs, folder: docs.filter(col("doc_id") % factor != 0)


def failing(spark, docs, folder):
    return docs.filter(assert_true(col("doc_id") < 9, "stopped on purpose").isNull())


def ids(docs) -> list[int]:
    return sorted(row.doc_id for row in docs.collect())


def test_retry_resumes_from_failed_stage(staged):
    with pytest.raises(Exception, match="stopped on purpose"):
        staged.run([("twos", make_drop_multiples_stage(2)), ("threes", failing)])
    assert [(result.name, result.rows) for result in staged.finished()] == [("twos", 6)]

    assert ids(
        staged.run([("twos", failing), ("threes", make_drop_multiples_stage(3))])
    ) == [1, 5, 7, 11]
    assert ids(staged.run([("twos", failing), ("threes", failing)])) == [1, 5, 7, 11]


def test_new_stage_reruns_downstream_stages_and_preserves_old_tables(staged):
    staged.run(
        [
            ("twos", make_drop_multiples_stage(2)),
            ("threes", make_drop_multiples_stage(3)),
        ]
    )
    previous_result = staged.finished()[-1]
    rerun_df = staged.run(
        [
            ("fives", make_drop_multiples_stage(5)),
            ("threes", make_drop_multiples_stage(3)),
        ]
    )
    assert ids(rerun_df) == [1, 2, 4, 7, 8, 11]
    assert ids(staged.read(previous_result)) == [1, 5, 7, 11]


def test_rejects_output_directory_of_another_corpus(spark, staged):
    staged.run([("twos", make_drop_multiples_stage(2))])
    with pytest.raises(FileExistsError, match="holds the results"):
        StagedRun(spark, "elsewhere", staged.output).run(
            [("twos", make_drop_multiples_stage(2))]
        )
