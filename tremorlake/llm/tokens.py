"""Tokenise documents with a ``tokenizers`` file and split them into pieces of bounded length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tremorlake.llm.text import (
    Words,
    positions_in_runs,
    release_memory,
    iter_batch_slices,
    run_offsets,
    to_utf8,
)
from tremorlake.llm.word_memory import UNKNOWN, WordTokenCache
from tremorlake.session import register_pickle_by_value

# Each Python worker caches token ids for this many words, using about 70 MB.
REMEMBERED_WORDS = 2_000_000

_ENCODE_SLICE_BYTES = 5 * 2**19
_ENCODE_BATCH_BYTES = 2**15
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_PROBE_TEXT = b" One  two,\tthree's\n\nfour 56 . "


class Encoder:
    """Encodes texts as token ids.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded only once, which is several times faster. Otherwise, each text is
    encoded in full.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        by_text, by_word = (
            self._encode(pa.array(texts))
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._ignores_spaces = by_text.flatten().equals(by_word.flatten())
        self._memory = WordTokenCache(
            REMEMBERED_WORDS, max(self._tokenizer.get_vocab().values())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and their offsets (see ``run_offsets``)."""
        if self._ignores_spaces:
            words = Words.of(texts)
            id_lists = self._recall(words).take(words.codes)
            text_starts = words.starts
        else:
            id_lists = self._encode(texts)
            text_starts = np.arange(len(texts) + 1)
        return (
            id_lists.flatten().to_numpy(),
            id_lists.offsets.to_numpy().astype(np.int64)[text_starts],
        )

    def _recall(self, words: Words) -> pa.Array:
        """Return the token ids of each vocabulary entry, encoding only cache misses."""
        cache_rows = self._memory.find(words.vocabulary, words.vocabulary_hashes)
        is_miss = cache_rows == UNKNOWN
        new_words = words.vocabulary.filter(is_miss)
        new_ids = self._encode(new_words)
        self._memory.add(new_words, words.vocabulary_hashes[is_miss], new_ids)
        indices = np.where(
            is_miss, len(cache_rows) + is_miss.cumsum() - 1, np.arange(len(cache_rows))
        )
        return pa.concat_arrays(
            [self._memory.ids(cache_rows).cast(_TOKEN_IDS_TYPE), new_ids]
        ).take(indices)

    def _encode(self, texts: pa.Array) -> pa.Array:
        id_lists = [pa.array([], _TOKEN_IDS_TYPE)]
        for row_slice in iter_batch_slices(texts, _ENCODE_BATCH_BYTES):
            raw_texts = texts[row_slice].to_numpy(zero_copy_only=False)
            strings = [text.decode(errors="replace") for text in raw_texts]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_lists.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_lists)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    *,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Encode each ``text``, append ``end_id``, and split it into pieces of ``max_length`` tokens.

    Only the last piece of a document may be shorter. Each piece has ``doc_id``, ``piece``
    (0-based), ``start`` (its token offset in the document), ``length`` and ``ids_crc32``, the
    checksum of its ids as little-endian 32-bit integers. Set ``with_ids`` to also return ``ids``.
    A null or empty text yields only ``end_id``. Every row is processed, including duplicates and
    rows with a null id; other columns are ignored. ``tokenizer_file`` is only needed on the driver.
    """
    # Python workers keep broadcast values between tasks, which preserves the encoder's cache.
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            # Each task has one core, so tokenizer threads would only add contention.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            # Arrow's default allocator retains memory from earlier slices.
            release_memory()
            pa.set_memory_pool(pa.system_memory_pool())
            worker_state["encoder"] = Encoder(worker_state["definition"])
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], _ENCODE_SLICE_BYTES):
                ids, offsets = worker_state["encoder"].encode(batch["text"][row_slice])
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                pieces = _build_piece_batch(
                    batch["doc_id"][row_slice],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    max_length,
                )
                yield pieces if with_ids else pieces.drop_columns("ids")
                release_memory()

    register_pickle_by_value()
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), to_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition, f"{schema}, ids array<int>" if with_ids else schema
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = positions_in_runs(piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_idx] - piece_idx * max_length, max_length
    )
    offsets = run_offsets(piece_lengths)
    checksums = [
        zlib.crc32(piece) for piece in np.split(ids.astype("<u4"), offsets[1:-1])
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_length,
            "length": piece_lengths,
            "ids_crc32": pa.array(checksums, pa.int64()),
            "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
        }
    )
