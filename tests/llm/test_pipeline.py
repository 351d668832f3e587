"""Test the corpus pipeline end to end, checking that each stage's output feeds the next."""

from __future__ import annotations

from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import EDGE_CASE_TEXTS, junk, prose, with_conflicting_columns
from tests.rows import collect_tuples
from tremorlake.llm.queries import tokenizer_file
from tremorlake.session import create_small_dataframe

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(
    spark, corpus_dir, texts: list[tuple], labels: list[tuple]
) -> list[str]:
    rows = [
        (n, text, None, "web" if n % 4 else None, len(text or "")) for n, text in texts
    ]
    docs = create_small_dataframe(spark, rows, COLUMNS)
    docs = with_conflicting_columns(docs, "kept", "removed_words", "epoch", "length")
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return docs.columns


def test_each_stage_handles_injected_cases(spark, tmp_path, monkeypatch):
    clean_texts = {n: prose(n, 120 + n) for n in range(200)}
    injected_texts = {
        300: clean_texts[1],
        301: f"{prose(301, 150)}\n{clean_texts[2]}",
        302: f"{clean_texts[3]} {clean_texts[5]}",
        303: prose(303, 5000),
    }
    low_quality_texts = {n: junk(n, 100) for n in range(400, 440)} | dict(
        enumerate(EDGE_CASE_TEXTS, 500)
    )
    labels = [(n, 1) for n in range(150)] + [(n, 0) for n in range(400, 420)]
    texts = [
        *(clean_texts | injected_texts | low_quality_texts).items(),
        (7, clean_texts[7]),
    ]
    columns = write_corpus(spark, tmp_path, texts, labels)

    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, corpus_dir: stage_inputs.append(docs) or stage(
            spark, docs, corpus_dir
        )

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    placements_df = corpus_pipeline.run(spark, str(tmp_path))

    assert all(docs.columns == columns for docs in stage_inputs)
    _, filtered, near_deduped, passage_deduped, mixed = (
        collect_tuples(docs.select("doc_id", "text")) for docs in stage_inputs
    )
    assert dict(filtered) == clean_texts | injected_texts
    assert sorted(n for n, _ in near_deduped) == [*clean_texts, 301, 302, 303]
    assert dict(passage_deduped) == clean_texts | {
        301: f"{prose(301, 150)}\n",
        303: injected_texts[303],
    }
    assert (
        stage_inputs[4].filter("n_chars != length(text) or epoch != 'mine'").isEmpty()
    )
    sample_counts = Counter(n for n, _ in mixed)
    assert set(mixed) < set(passage_deduped) and sample_counts[4] > 1
    assert (
        Counter(
            n
            for (n,) in collect_tuples(
                placements_df.filter("piece = 0").select("doc_id")
            )
        )
        == sample_counts
    )


def test_cli_writes_tokens_for_every_sampled_document(spark, tmp_path, capsys):
    write_corpus(spark, tmp_path, [(n, prose(n, 100)) for n in range(40)], [])
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "output")])
    stdout_rows = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    table_paths = {name: path for name, _, path in stdout_rows}

    actual = Counter()
    for row in spark.read.parquet(table_paths["token_sequences"]).collect():
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        ):
            actual[(doc_id, *row.ids[start:stop])] += 1
    encode = Tokenizer.from_file(tokenizer_file()).encode
    mixed = collect_tuples(
        spark.read.parquet(table_paths["temperature_mixing"]).select("doc_id", "text")
    )
    expected = Counter(
        (n, *encode(text, add_special_tokens=False).ids, 0) for n, text in mixed
    )
    assert actual == expected and max(actual.values()) > 1


def test_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
