"""Word-level text utilities for column expressions and for arrays inside Python tasks.

A word is a maximal run of characters other than ASCII whitespace. A null text has no words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_extract_all

from tremorlake.session import register_pickle_by_value

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text a task processes at a time, to bound array sizes. A longer text gets its own slice.
SLICE_BYTES = 2**20

# By default Spark sends 64 MB batches to Python, and both sides hold several copies of each batch.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 * SLICE_BYTES}

_WHITESPACE_BYTE_RE = re.compile(WHITESPACE_PATTERN.encode())


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split a text column into an array of words."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def to_utf8(text: Column | str) -> Column:
    """Cast text to non-null binary for Python tasks. The bytes may not be valid UTF-8."""
    return null_to_empty(text).cast("binary")


def iter_batch_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``limit`` bytes each, without splitting any text."""
    offsets = run_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Split a text at word boundaries into chunks of about ``SLICE_BYTES``."""
    start = 0
    while space := _WHITESPACE_BYTE_RE.search(text, start + SLICE_BYTES):
        yield text[start : space.start()]
        start = space.start()
    yield text[start:]


def release_memory() -> None:
    """Release unused Arrow memory, so reused Python workers do not stay at their peak size."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], kind: str
) -> Column:
    """Apply ``func`` to slices of UTF-8 texts in an Arrow UDF with return type ``kind``."""

    def map_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_batch_slices(texts)]
        )
        release_memory()
        return results

    register_pickle_by_value()
    return arrow_udf(map_slices, kind)(to_utf8(text))


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run, given the run lengths."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the 0-based dense rank of each value. Uses less memory than hashing."""
    order = np.argsort(values)
    is_new_value = np.diff(values[order]) != 0
    ranks = np.zeros(len(values), np.int64)
    ranks[order[1:]] = is_new_value.cumsum(dtype=np.int32)
    return ranks


def count_by_group(
    groups: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return a matrix of occurrence counts, indexed by group and value."""
    return np.bincount(
        groups * shape[1] + values, minlength=shape[0] * shape[1]
    ).reshape(shape)


def byte_classes(*byte_sets: bytes) -> np.ndarray:
    """Map each byte to the 1-based index of the last set that contains it, or 0 if none does."""
    lookup = np.zeros(256, np.uint8)
    for class_id, byte_set in enumerate(byte_sets, 1):
        lookup[list(byte_set)] = class_id
    return lookup


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened and dictionary-encoded."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split UTF-8 texts into words and dictionary-encode them."""
        split = pc.ascii_split_whitespace(
            texts.cast(pa.large_binary()).view(pa.large_string())
        )
        encoded = split.flatten().view(pa.large_binary()).dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty entry.
        is_word = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
        starts = run_offsets(is_word)[split.offsets.to_numpy()]
        return cls(encoded.dictionary, codes[is_word].astype(np.int64), starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each vocabulary entry, deterministic across tasks."""
        entries = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return pc.utf8_length(self.vocabulary.view(pa.large_string())).to_numpy()[
            self.codes
        ]

    def count_bytes(
        self, groups: np.ndarray, group_count: int, classes: np.ndarray
    ) -> np.ndarray:
        """Count bytes by class (see ``byte_classes``) for each group of consecutive words."""
        words = self.vocabulary.take(self.codes)
        word_offsets = np.searchsorted(groups, np.arange(group_count + 1))
        byte_offsets = run_offsets(pc.binary_length(words).to_numpy())[word_offsets]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8, byte_offsets[-1])
        counts = np.zeros((group_count, int(classes.max()) + 1), np.int64)
        for start in range(0, len(data), SLICE_BYTES):
            stop = start + SLICE_BYTES
            byte_groups = np.repeat(
                np.arange(group_count), np.diff(byte_offsets.clip(start, stop))
            )
            counts += count_by_group(
                byte_groups, classes[data[start:stop]], counts.shape
            )
        return counts

    def stutters(self) -> np.ndarray:
        """Flag words that equal the previous word in the same text."""
        return (np.diff(self.codes, prepend=-1) == 0) & (
            np.diff(self.owners, prepend=-1) == 0
        )

    def in_repeated_triple(self) -> np.ndarray:
        """Flag words that belong to a trigram occurring at least twice in the same text."""
        vocab_size = len(self.vocabulary)
        # Rank the bigrams first so the trigram keys fit in 64 bits.
        bigram_ids = dense_ranks(
            (self.owners[:-2] * vocab_size + self.codes[:-2]) * vocab_size
            + self.codes[1:-1]
        )
        trigram_starts = np.flatnonzero(self.owners[:-2] == self.owners[2:])
        trigram_ids = dense_ranks(
            (bigram_ids * vocab_size + self.codes[2:])[trigram_starts]
        )
        trigram_starts = trigram_starts[(np.bincount(trigram_ids) > 1)[trigram_ids]]
        is_repeated = np.zeros(len(self.codes), bool)
        for shift in range(3):
            is_repeated[trigram_starts + shift] = True
        return is_repeated
