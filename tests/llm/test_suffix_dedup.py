"""Tests that suffix array deduplication matches a brute-force sliding-window reference."""

from __future__ import annotations

import random

import pytest

from tests.compare import assert_matches_sql, dataset_folder
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.rows import collect_tuples
from tremorlake.llm import expected_sql, queries, suffix_dedup
from tremorlake.llm.suffix_array import SamplingConfig
from tremorlake.llm.suffix_dedup import remove_repeats


def reference_suffix_dedup(
    texts: dict[int, str], window_size: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed_indices = text.split(), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(window)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    return deduplicated


def test_query_matches_sql(spark):
    folder = dataset_folder("sf0.001")
    result_df = queries.texts_without_repeats(spark, folder).select(
        "doc_id", "removed_words"
    )
    assert_matches_sql(result_df, expected_sql.REMOVED_WORDS, folder)


@pytest.mark.parametrize(
    ("window", "seed", "seed_rows"), [(9, 3, 1024), (9, 2, 5), (7, 7, 1)]
)
def test_matches_reference_on_overlapping_duplicates(
    spark, monkeypatch, window, seed, seed_rows
):
    monkeypatch.setattr(suffix_dedup, "SEED_ROWS", seed_rows)
    monkeypatch.setattr(suffix_dedup, "BUCKET_ROWS", 60)
    rng = random.Random(seed)
    doc_ids = rng.sample(range(99), 70)
    texts = {n: " ".join(rng.choices("abc", k=rng.randrange(90))) for n in doc_ids}
    texts |= {
        100: "a " * 60,
        101: "x y z " * 30 + "q " + "x y z " * 9,
        102: "x y z " * 4,
    }
    result_df = remove_repeats(
        documents(spark, texts.items()), SamplingConfig(window, seed)
    )
    assert {
        row.doc_id: row.text.split() for row in result_df.collect()
    } == reference_suffix_dedup(texts, window)


def test_keeps_only_first_occurrence_of_duplicate_passage(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(suffix_dedup, "SEED_ROWS", 8)
    monkeypatch.setattr(suffix_dedup, "BUCKET_ROWS", 16)
    passage = prose(1, 50)
    short_passage = prose(2, 49)
    rows = [
        (n, f" head{n}\n{passage}\n tail{n}  {short_passage} end{n}\n")
        for n in range(60)
    ]
    actual = remove_repeats(documents(spark, rows[::-1])).orderBy("doc_id").collect()
    assert tuple(actual[0]) == (*rows[0], 0, [])
    for n in range(1, 60):
        assert tuple(actual[n]) == (
            n,
            f" head{n}\ntail{n}  {short_passage} end{n}\n",
            50,
            [(1, 51)],
        )


def test_handles_edge_case_rows(spark):
    long_text, text = prose(1, 200_000), prose(2, 70)
    suffix = " ".join(long_text.split()[-55:])
    unchanged = [(None, text), *enumerate(EDGE_CASE_TEXTS), (10, long_text), (11, text)]
    rows = [
        *unchanged,
        (11, text),
        (12, text.replace(" ", "\t ")),
        (13, f"{suffix} more"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "entries", "start", "removed_words"
    )
    result_df = (
        remove_repeats(docs_df)
        .sort("doc_id")
        .select("doc_id", "text", "removed_words", "start")
    )
    expected = [*[(*row, 0) for row in unchanged], (12, "", 70), (13, "more", 55)]
    assert collect_tuples(result_df) == [(*row, "mine") for row in expected]
    assert remove_repeats(docs_df.limit(0)).count() == 0
