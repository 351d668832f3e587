"""Score document quality using all passages of each document.

Each text is split into passages of up to 64 words, with character, word and repetition features
computed per passage. The ``attention_model`` learns passage weights from document-level labels
alone, so a low-quality section is not averaged out by the rest of a long document.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, octet_length

from tremorlake.llm.attention_model import AttentionModel, Bags
from tremorlake.llm.frames import (
    bounded_sample,
    nest_columns,
    evaluate_once,
    resolve_quality_labels,
    unnest_columns,
)
from tremorlake.llm.text import (
    Words,
    byte_classes,
    map_texts,
    positions_in_runs,
    run_offsets,
    count_by_group,
)
from tremorlake.scratch import save, short_lived
from tremorlake.session import create_small_dataframe

PASSAGE_WORDS = 64

_CHARACTER_SETS = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_BYTE_CLASSES = byte_classes(*map(str.encode, (*_CHARACTER_SETS, *string.punctuation)))
_WORD_LENGTH_BINS = 12
_WORD_BUCKETS = 64

# Character classes, word length bins, word hash buckets, three repetition rates and passage length.
NUM_FEATURES = int(_BYTE_CLASSES.max()) + 1 + _WORD_LENGTH_BINS + _WORD_BUCKETS + 3 + 1

# Minimum size counted per text, since the features of a single passage use this much memory.
_MIN_TRAINING_BYTES = 4 * NUM_FEATURES


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each text evenly into passages and compute features. An empty text has one passage."""
    words = Words.of(texts)
    bag_sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    offsets = run_offsets(bag_sizes)
    text_ids = words.owners
    passage_ids = (
        offsets[text_ids]
        + positions_in_runs(words.counts)
        * bag_sizes[text_ids]
        // words.counts[text_ids]
    )
    num_passages = int(offsets[-1])

    def normalize_rows(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def compute_frequencies(values: np.ndarray, num_bins: int) -> np.ndarray:
        return normalize_rows(
            count_by_group(
                passage_ids, values.astype(np.int64), (num_passages, num_bins)
            )
        )

    is_duplicate = (
        pd.Series(passage_ids * len(words.vocabulary) + words.codes)
        .duplicated()
        .to_numpy()
    )
    repetition_masks = (is_duplicate, words.stutters(), words.in_repeated_triple())
    features = np.column_stack(
        [
            normalize_rows(words.count_bytes(passage_ids, num_passages, _BYTE_CLASSES)),
            compute_frequencies(
                np.clip(words.lengths(), 1, _WORD_LENGTH_BINS) - 1, _WORD_LENGTH_BINS
            ),
            compute_frequencies(
                (words.vocabulary_hashes % _WORD_BUCKETS)[words.codes], _WORD_BUCKETS
            ),
            *[compute_frequencies(mask, 2)[:, 1] for mask in repetition_masks],
            np.bincount(passage_ids, minlength=num_passages) / PASSAGE_WORDS,
        ]
    )
    # The square root stabilizes the variance across rare and common events.
    return Bags(np.sqrt(features).astype(np.float32), bag_sizes)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 24 * 2**20,
    steps: int = 1500,
) -> AttentionModel:
    """Train on documents with a ``quality`` label in ``labels``, using only text features.

    Training runs on the driver, on a deterministic sample of at most ``max_documents`` labeled
    documents and ``max_bytes`` of text. With no labeled documents, the model always predicts 0.5.
    """
    size = greatest(octet_length("text"), lit(_MIN_TRAINING_BYTES))
    sizes_df = docs.groupBy("doc_id").agg(F.sum(size).alias("size"))
    with short_lived():
        labeled = save(sizes_df.join(resolve_quality_labels(labels), "doc_id"))
        candidates = bounded_sample(
            labeled.frame, labeled.rows, max_documents
        ).collect()
    selected, remaining_bytes = [], max_bytes
    for row in candidates:
        if row.size <= remaining_bytes:
            selected.append((row.doc_id, row.is_good))
            remaining_bytes -= row.size

    def featurize_batch(texts: pa.Array) -> pa.Array:
        bags = extract_passage_features(texts)
        offsets = (run_offsets(bags.sizes) * NUM_FEATURES).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, bags.features.ravel())

    sample_df = broadcast(
        create_small_dataframe(
            docs.sparkSession, selected, "doc_id long, is_good boolean"
        )
    )
    examples = (
        docs.select("doc_id", "text")
        .join(sample_df, "doc_id")
        .select(
            "doc_id",
            "is_good",
            map_texts("text", featurize_batch, "array<float>").alias("features"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    feature_lists = examples["features"].combine_chunks()
    bag_sizes = feature_lists.value_lengths().to_numpy() // NUM_FEATURES
    bags = Bags(feature_lists.flatten().to_numpy().reshape(-1, NUM_FEATURES), bag_sizes)
    return AttentionModel.train(bags, examples["is_good"].to_numpy(), steps)


def score_documents(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is good quality, without a shuffle.

    Also adds ``n_passages``, ``top_passage`` (the zero-based index of the passage with the highest
    attention weight, the first on ties) and ``top_attention`` (that weight). Null text is treated
    as empty, and identical texts get identical scores. Existing columns with these names are
    overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        bags = extract_passage_features(texts)
        output = model.forward(bags)
        # Round off floating-point noise that depends on the other texts in the batch.
        scores = output.scores.round(9)
        attention = output.attention.round(9)
        max_attention = bags.reduce(attention, np.maximum)
        top_indices = np.where(
            attention == bags.spread(max_attention),
            positions_in_runs(bags.sizes),
            len(attention),
        )
        columns = [
            scores,
            bags.sizes,
            bags.reduce(top_indices, np.minimum),
            max_attention,
        ]
        return pa.StructArray.from_arrays(columns, list(output_types))

    output_types = {
        "score": "double",
        "n_passages": "long",
        "top_passage": "long",
        "top_attention": "double",
    }
    scores_col = map_texts(
        "text",
        score_batch,
        ", ".join(f"{name} {dtype}" for name, dtype in output_types.items()),
    )
    nested_df = nest_columns(docs, scored=evaluate_once(scores_col))
    return unnest_columns(
        nested_df, **{name: col("scored")[name] for name in output_types}
    )
