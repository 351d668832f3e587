"""Tests that word array operations match plain Python when run on very small chunks."""

from __future__ import annotations

from collections import Counter
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tremorlake.llm import simhash, text
from tremorlake.llm.text import Words, byte_classes

text_strategy = st.text("aAé# \n\t", max_size=40).map(str.encode)
text_list_strategy = st.lists(text_strategy, min_size=1, max_size=4)
part_size_strategy = st.integers(1, 50)


@settings(deadline=None, database=None)
@given(text_strategy, st.integers(1, 5), part_size_strategy)
def test_shingles_span_chunk_boundaries(data, shingle_size, chunk_size):
    words = data.lower().split()
    expected = [
        words[n : n + shingle_size]
        for n in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    with patch.object(text, "SLICE_BYTES", chunk_size):
        assert [
            list(shingle)
            for batch in simhash.iter_shingles(data, shingle_size)
            for shingle in batch
        ] == expected


@settings(deadline=None, database=None)
@given(text_list_strategy, part_size_strategy)
def test_counts_bytes_per_text(texts, chunk_size):
    words = Words.of(pa.array(texts))
    with patch.object(text, "SLICE_BYTES", chunk_size):
        counts = words.count_bytes(words.owners, len(texts), byte_classes(b"A", b"#"))
    assert counts[:, 1:].tolist() == [
        [data.count(b"A"), data.count(b"#")] for data in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=15), min_size=1))
def test_detects_repeated_trigrams_per_text(texts):
    expected = []
    for words in texts:
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        windows = (trigrams[max(n - 2, 0) : n + 1] for n in range(len(words)))
        expected += [
            any(counts[trigram] > 1 for trigram in window) for window in windows
        ]
    actual = Words.of(
        pa.array([b" ".join(words) for words in texts])
    ).in_repeated_triple()
    assert actual.tolist() == expected
