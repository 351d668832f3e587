"""Test token chunks against a reference tokenizer, and packing against sequential best fit."""

from __future__ import annotations

import bisect
import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.rows import collect_tuples
from tremorlake.llm import packing, tokens
from tremorlake.llm.packing import assemble_sequences, pack_best_fit
from tremorlake.llm.queries import tokenizer_file
from tremorlake.llm.tokens import Encoder, tokenize_and_split
from tremorlake.session import create_small_dataframe

TEXTS = [*EDGE_CASE_TEXTS, "It's 'll <|endoftext|>x ΟΔΟΣ İ \u0301a"]
TEXTS += [prose(n, 9 * n) for n in range(20)]


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_count_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("remembered", [100, 10**6])
def test_word_cache_does_not_change_token_ids(monkeypatch, name, remembered):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", remembered)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = Encoder(tokenizer.to_str())
    for batch in (TEXTS[1:3], TEXTS[1:10], TEXTS[10:], TEXTS[1:]):
        ids, offsets = encoder.encode(pa.array([text.encode() for text in batch]))
        actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


def test_encoder_matches_reference_tokenizer_on_random_text():
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    parts = [
        *map(chr, range(128)),
        *"éİΣ\u0301\u00a0",
        "'s",
        "'ll",
        "<|endoftext|>",
        "the",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(20_000)]
    ids, offsets = Encoder(tokenizer.to_str()).encode(
        pa.array([text.encode() for text in texts])
    )
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *enumerate(TEXTS),
        (9, TEXTS[9]),
        (None, "no id"),
        (50, "a " * 63),
        (51, "a " * 64),
    ]
    rows.append((52, prose(1, 20_000)))
    docs = with_conflicting_columns(documents(spark, rows), "length", "piece")
    placements_df = pack_best_fit(tokenize_and_split(docs, tokenizer_file(), 64), 64)
    chunks_df = tokenize_and_split(docs, tokenizer_file(), 64, with_ids=True)
    sequences = dict(
        collect_tuples(
            assemble_sequences(placements_df, chunks_df).select("sequence_id", "ids")
        )
    )

    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, s // 64, s, *ids[s : s + 64]) for s in range(0, len(ids), 64)
        )
    placements = placements_df.collect()
    actual = Counter()
    for row in placements:
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        actual[(row.doc_id, row.piece, row.start, *ids)] += 1
    assert actual == expected and validate_and_count_sequences(placements, 64) == len(
        sequences
    )


@pytest.mark.parametrize("longest", [3, 60, 100])
def test_sequence_count_is_within_one_percent_of_sequential_best_fit(
    spark, monkeypatch, longest
):
    monkeypatch.setattr(packing, "MIN_RANGE_ROWS", 4)
    rng = random.Random(longest)
    lengths = [rng.randint(1, longest) for _ in range(1000)] + [1] * 500
    chunks_df = create_small_dataframe(
        spark, list(enumerate(lengths)), "size long, length long"
    )
    placements = pack_best_fit(chunks_df, 100).collect()
    assert sorted(row[:2] for row in placements) == list(enumerate(lengths))
    assert validate_and_count_sequences(placements, 100) <= 1.01 * sequential_best_fit(
        lengths, 100
    )


def test_assigns_each_chunk_to_best_fitting_sequence(spark):
    chunks_df = create_small_dataframe(
        spark, [(n,) for n in (90, 80, 70, 60, 19, 18, 5)], "length long"
    )
    sequence_ids = {
        row.length: row.sequence_id for row in pack_best_fit(chunks_df, 100).collect()
    }
    assert [sequence_ids[19], sequence_ids[18], sequence_ids[5]] == [
        sequence_ids[80],
        sequence_ids[70],
        sequence_ids[90],
    ]


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_best_fit(
            tokenize_and_split(documents(spark, []), tokenizer_file(), 8), 8
        ).count()
        == 0
    )
    for length in (None, 0, 9):
        with pytest.raises(ValueError, match="every length"):
            pack_best_fit(create_small_dataframe(spark, [(length,)], "length long"), 8)
