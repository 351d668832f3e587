"""Vectorised suffix sampling and matching for a word-level sparse suffix array.

A *window* is ``window_words`` consecutive words, and a *seed* is ``seed_words`` consecutive words.
A window's minimiser is its seed with the lowest hash (Roberts et al., 2004). Identical windows have
their minimiser at the same offset, so only suffixes that start at a minimiser need to be sampled.
The *context* of such a suffix is the text covered by its windows; matching never needs to extend
beyond it.

Positions are 0-based word offsets within a document, and a span's ``stop`` is exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from tremorlake.llm.text import Words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)
_NO_WORD = -1


@dataclass(frozen=True)
class SamplingConfig:
    """Minimum repeat length and seed length, in words. The defaults sample one suffix in 20."""

    window_words: int = 50
    seed_words: int = 12

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.window_words:
            raise ValueError("a seed must have from 1 to window_words words")

    @property
    def seeds_per_window(self) -> int:
        """The number of possible minimiser offsets in a window."""
        return self.window_words - self.seed_words + 1


def select_suffixes(
    doc_ids: np.ndarray, texts: pa.Array, sampling: SamplingConfig
) -> pa.RecordBatch:
    """Return ``doc_id``, ``seed``, ``position`` and the context bounds of each sampled suffix.

    A context seen earlier in the same document is a known duplicate and needs no cross-document
    match. Consecutive duplicates are merged into one span with a null seed, so even periodic text
    produces few rows.
    """
    words = Words.of(texts)
    seeds = _seed_hashes(words, sampling.seed_words)
    doc_ends = words.starts[words.owners + 1]
    windows = np.flatnonzero(np.arange(len(seeds)) + sampling.window_words <= doc_ends)
    minimisers = _sliding_argmin(seeds, sampling.seeds_per_window)[windows]

    is_first = np.diff(minimisers, prepend=-1) != 0
    is_last = np.diff(minimisers, append=-1) != 0
    position = minimisers[is_first]
    start = windows[is_first]
    stop = windows[is_last] + sampling.window_words
    doc_idx = words.owners[position]

    is_duplicate = np.zeros(len(position), bool)
    seen = set()
    is_candidate = pd.DataFrame({"owner": doc_idx, "seed": seeds[position]}).duplicated(
        keep=False
    )
    for row in np.flatnonzero(is_candidate).tolist():
        context = (doc_idx[row], words.codes[start[row] : stop[row]].tobytes())
        is_duplicate[row] = context in seen
        seen.add(context)
    is_continuation = np.zeros(len(position), bool)
    is_continuation[1:] = is_duplicate[1:] & is_duplicate[:-1]
    is_run_start = ~is_continuation
    is_run_end = ~np.roll(is_continuation, -1)

    doc_start = words.starts[doc_idx[is_run_start]]
    return pa.record_batch(
        {
            "doc_id": doc_ids[doc_idx[is_run_start]],
            "seed": pa.array(
                seeds[position[is_run_start]].view(np.int64),
                mask=is_duplicate[is_run_start],
            ),
            "position": (position[is_run_start] - doc_start).astype(np.int32),
            "start": (start[is_run_start] - doc_start).astype(np.int32),
            "stop": (stop[is_run_end] - doc_start).astype(np.int32),
        }
    )


def match_suffixes(bucket: pa.Table, sampling: SamplingConfig) -> pa.Table:
    """Sort a bucket of suffixes and find the spans that have an earlier occurrence in it.

    Input rows have ``doc_id``, ``position``, ``start``, the ``context`` text and ``is_shared``,
    which flags seeds that also appear in other buckets. Repeated spans are returned as ``doc_id``,
    ``start``, ``stop`` and a null ``digest``. For a shared seed, a window's first occurrence in
    this bucket may not be the first overall, so it is returned with a digest of its words.
    """
    bucket = bucket.sort_by([("doc_id", "ascending"), ("position", "ascending")])
    doc_id = bucket["doc_id"].to_numpy()
    position = bucket["position"].to_numpy()
    words = Words.of(bucket["context"].combine_chunks())
    anchor = words.starts[:-1] + position - bucket["start"].to_numpy()
    has_window, is_repeat = _extend_matches(words, anchor, sampling)

    # All windows of a suffix contain its seed, so the repeated ones form a single span.
    window_size = sampling.window_words
    matched = np.flatnonzero(is_repeat.any(axis=1))
    min_left = is_repeat[matched].argmax(axis=1)
    max_left = sampling.seeds_per_window - 1 - is_repeat[matched, ::-1].argmax(axis=1)

    row, left = np.nonzero(
        has_window & ~is_repeat & bucket["is_shared"].to_numpy()[:, None]
    )
    digests = [
        xxhash.xxh3_128_digest(
            words.vocabulary_hashes[words.codes[start : start + window_size]].tobytes()
        )
        for start in (anchor[row] - left).tolist()
    ]
    starts = np.concatenate([position[matched] - max_left, position[row] - left])
    stops = (
        np.concatenate([position[matched] - min_left, position[row] - left])
        + window_size
    )
    return pa.table(
        {
            "doc_id": doc_id[np.concatenate([matched, row])],
            "start": starts.astype(np.int32),
            "stop": stops.astype(np.int32),
            "digest": pa.array([None] * len(matched) + digests, pa.binary()),
        }
    )


def _seed_hashes(words: Words, seed_words: int) -> np.ndarray:
    """Hash the seed starting at each word. Hashes that cross a text boundary are invalid."""
    word_count = len(words.codes)
    hashes = np.pad(words.vocabulary_hashes[words.codes], (0, seed_words))
    seeds = np.zeros(word_count, np.uint64)
    for shift in range(seed_words):
        seeds += hashes[shift : shift + word_count]
        seeds *= _HASH_MULTIPLIER
    return seeds


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, leftmost on ties."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _POSITION_MASK).astype(np.int64)


def _extend_matches(
    words: Words, anchor: np.ndarray, sampling: SamplingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of valid windows and repeated windows, indexed by suffix and left offset.

    The contexts in ``words`` must be in corpus order, with their suffixes starting at ``anchor``.
    """

    def gather_codes(offsets: np.ndarray) -> np.ndarray:
        indices = anchor[:, None] + offsets
        in_bounds = (indices >= words.starts[:-1, None]) & (
            indices < words.starts[1:, None]
        )
        return np.where(in_bounds, words.codes.take(indices, mode="clip"), _NO_WORD)

    suffix_count = len(anchor)
    window_size = sampling.window_words
    right_codes = gather_codes(np.arange(window_size))
    left_codes = gather_codes(-np.arange(sampling.seeds_per_window))
    suffix_array = np.lexsort(right_codes.T[::-1])
    matches_previous = right_codes[suffix_array[1:]] == right_codes[suffix_array[:-1]]
    lcp_array = np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1)

    has_window = (left_codes != _NO_WORD) & (
        right_codes[:, ::-1][:, : left_codes.shape[1]] != _NO_WORD
    )
    is_repeat = np.zeros_like(has_window)
    left_group, right_group = np.zeros((2, suffix_count), np.int64)
    for left in range(sampling.seeds_per_window):
        # Suffixes with a long enough common prefix are adjacent in the suffix array. Each extra
        # word on the left refines the groups that have matched on that side so far.
        right_group[suffix_array[1:]] = np.cumsum(lcp_array < window_size - left)
        left_group, _ = pd.factorize(left_codes[:, left] * suffix_count + left_group)
        rows = np.flatnonzero(has_window[:, left])
        _, first_idx = np.unique(
            right_group[rows] * suffix_count + left_group[rows], return_index=True
        )
        is_repeat[np.delete(rows, first_idx), left] = True
    return has_window, is_repeat
