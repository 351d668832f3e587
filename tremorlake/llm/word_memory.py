"""A fixed-size, preallocated cache that maps words to token ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Average space reserved per cached word. The OS only commits pages that are written to.
_BYTES_PER_WORD = 12
_IDS_PER_WORD = 6
_SLOTS_PER_WORD = 2

UNKNOWN = 0


class _RaggedArray:
    """Variable-length numeric lists, appended in place. Row ``UNKNOWN`` is an empty list."""

    def __init__(self, max_lists: int, max_values: int, kind: np.dtype) -> None:
        self._values = np.zeros(max_values, kind)
        self._starts = np.zeros(max_lists + 2, np.int32)
        self.count = 1

    def room_for(self, lengths: np.ndarray) -> int:
        """Return how many lists of the given ``lengths``, taken in order, still fit."""
        available = len(self._values) - int(self._starts[self.count])
        return min(
            int((lengths.cumsum() <= available).sum()),
            len(self._starts) - 1 - self.count,
        )

    def append(self, values: np.ndarray, lengths: np.ndarray) -> None:
        """Append lists of the given ``lengths``, taken from the start of ``values``."""
        offset = int(self._starts[self.count])
        size = int(lengths.sum())
        self._values[offset : offset + size] = values[:size]
        self._starts[self.count + 1 :][: len(lengths)] = offset + lengths.cumsum()
        self.count += len(lengths)

    def as_lists(self) -> pa.Array:
        """Return a zero-copy view of all rows as an Arrow list array."""
        return pa.ListArray.from_arrays(self._starts[: self.count + 1], self._values)

    def as_bytes(self) -> pa.Array:
        """Return a zero-copy view of all rows as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self._starts), pa.py_buffer(self._values)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers)


class WordTokenCache:
    """Cache token ids, at most ``max_token_id``, for up to ``capacity`` words, without eviction.

    Uses linear probing and compares full words, so hash collisions never cause a false match.
    """

    def __init__(self, capacity: int, max_token_id: int) -> None:
        self._words = _RaggedArray(
            capacity, capacity * _BYTES_PER_WORD, np.dtype(np.uint8)
        )
        self._ids = _RaggedArray(
            capacity, capacity * _IDS_PER_WORD, np.min_scalar_type(max_token_id)
        )
        self._rows = np.zeros(capacity * _SLOTS_PER_WORD + 1, np.int32)

    def find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the row index of each word, or ``UNKNOWN`` on a cache miss."""
        cached = self._words.as_bytes()
        slots = self._slots(hashes)
        pending = np.arange(len(words))
        while len(pending):
            rows = self._rows[slots[pending]]
            is_mismatch = pc.not_equal(cached.take(rows), words.take(pending))
            pending = pending[
                is_mismatch.to_numpy(zero_copy_only=False) & (rows != UNKNOWN)
            ]
            slots[pending] = self._slots(slots[pending] + 1)
        return self._rows[slots]

    def ids(self, rows: np.ndarray) -> pa.Array:
        """Return the token ids stored at the given row indices."""
        return self._ids.as_lists().take(rows)

    def add(self, words: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        """Insert ``words`` until the cache is full. They must be distinct and not yet cached."""
        sizes = pc.binary_length(words).to_numpy()
        id_counts = ids.value_lengths().to_numpy()
        count = min(self._words.room_for(sizes), self._ids.room_for(id_counts))
        rows = self._words.count + np.arange(count)
        slots = self._slots(hashes[:count])
        word_bytes = b"".join(words[:count].to_numpy(zero_copy_only=False))
        self._words.append(np.frombuffer(word_bytes, np.uint8), sizes[:count])
        self._ids.append(ids.flatten().to_numpy(), id_counts[:count])
        while len(rows):
            is_free = self._rows[slots] == UNKNOWN
            self._rows[slots[is_free]] = rows[is_free]
            has_collision = self._rows[slots] != rows
            rows = rows[has_collision]
            slots = self._slots(slots[has_collision] + 1)

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return (values % len(self._rows)).astype(np.int64)
