"""Tests for the word token cache, using a plain dictionary as the reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tremorlake.llm.word_memory import UNKNOWN, WordTokenCache

MAX_TOKEN_ID = 70_000


def make_colliding_words(words) -> tuple[pa.Array, np.ndarray]:
    """Return the words with deliberately weak hashes so that most of them collide."""
    hashes = np.array([2**64 - 1 - len(word) % 3 for word in words], np.uint64)
    return pa.array(list(words), pa.large_binary()), hashes


def add(cache: WordTokenCache, entries: dict[bytes, list[int]]) -> None:
    cache.add(
        *make_colliding_words(entries),
        pa.array(list(entries.values()), pa.list_(pa.int32())),
    )


def lookup_cached_tokens(
    cache: WordTokenCache, words: list[bytes]
) -> dict[bytes, list[int]]:
    rows = cache.find(*make_colliding_words(words))
    lookups = zip(words, rows, cache.ids(rows).to_pylist())
    return {word: token_ids for word, row, token_ids in lookups if row != UNKNOWN}


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.binary(max_size=8), st.lists(st.integers(0, MAX_TOKEN_ID), max_size=5)
    )
)
def test_resolves_hash_collisions_and_respects_capacity(entries):
    cache = WordTokenCache(6, MAX_TOKEN_ID)
    pairs = list(entries.items())
    for start in range(0, len(pairs) + 4, 4):
        add(cache, dict(pairs[start : start + 4]))
    assert lookup_cached_tokens(cache, [*entries, b"never added"]) == dict(pairs[:6])


def test_oversized_entries_do_not_block_later_inserts():
    cache = WordTokenCache(3, MAX_TOKEN_ID)
    for entries in ({b"x" * 100: [1]}, {b"many": [1] * 100}, {b"small": [2]}):
        add(cache, entries)
    assert lookup_cached_tokens(cache, [b"x" * 100, b"many", b"small"]) == {
        b"small": [2]
    }
