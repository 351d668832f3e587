"""Filter out documents whose text statistics are outliers relative to good-quality text.

Two fixed rules apply first: a document must have at least 50 words, and at most half of them may
be in repeated word trigrams. The remaining documents are scored by an isolation forest on ratios
such as symbols per word, which avoids hand-tuning a limit for each ratio. The anomaly threshold is
calibrated on labeled documents.
"""

from __future__ import annotations

import logging
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, count_if, floor, lit

from tremorlake.llm.frames import (
    bounded_sample,
    nest_columns,
    evaluate_once,
    resolve_quality_labels,
    unnest_columns,
)
from tremorlake.llm.isolation_forest import IsolationForest
from tremorlake.llm.text import Words, byte_classes, map_texts
from tremorlake.operators.skew import prefilter_by_key
from tremorlake.scratch import save, short_lived

log = logging.getLogger(__name__)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"

STATISTICS = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words in trigrams that occur more than once
    "n_lines",  # non-blank lines
    "n_capitals",  # A to Z
    "n_punctuation",  # ASCII punctuation, excluding SYMBOLS
    "n_short_words",  # words of two or three code points, a proxy for function words
    "n_stutters",  # words identical to the previous word
)

_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)
_BYTE_CLASSES = byte_classes(
    *map(str.encode, (string.ascii_uppercase, string.punctuation, SYMBOLS))
)

# Ratios range from 0 to about 1. Differences well below this resolution are noise.
_RESOLUTION = 0.05
_THRESHOLD_STEPS = 1000
_SCORING_BATCH_SIZE = 1024


@dataclass(frozen=True)
class QualityRules:
    """An isolation forest and its rejection threshold. With no forest, only fixed rules apply."""

    forest: IsolationForest | None = None
    threshold: float = 1.0

    def anomaly_scores(self, statistics: pa.StructArray) -> pa.Array:
        """Return the anomaly score for each row of statistics, or nulls if there is no forest."""
        if self.forest is None:
            return pa.nulls(len(statistics), pa.float64())
        batches = np.array_split(
            _ratio_features(statistics), len(statistics) // _SCORING_BATCH_SIZE + 1
        )
        return pa.array(np.concatenate([self.forest.score(batch) for batch in batches]))


def fit_rules(
    docs: DataFrame, labels: DataFrame, num_trees: int = 100, rows_per_tree: int = 256
) -> QualityRules:
    """Fit on documents that have a ``quality`` label in ``labels`` and pass the fixed rules.

    The forest is trained on a sample of at most ``num_trees * rows_per_tree`` good documents. The
    threshold minimizes misclassifications over all labeled examples. No forest is trained if there
    are fewer than two good documents.
    """
    resolved_labels = resolve_quality_labels(labels)
    with short_lived():
        candidates_df = prefilter_by_key(
            docs.select("doc_id", "text"), resolved_labels, ["doc_id"]
        )
        stats_col = evaluate_once(
            map_texts("text", _compute_statistics, _STATISTICS_SCHEMA)
        ).alias("statistics")
        stats_df = candidates_df.select("doc_id", stats_col).filter(
            ~_fails_fixed_rules()
        )
        examples = save(
            stats_df.join(resolved_labels, "doc_id"), good=count_if("is_good")
        )
        if examples.metrics["good"] < 2:
            log.warning(
                "too few good documents are labelled; only the fixed rules will apply"
            )
            return QualityRules()

        good_df = examples.frame.filter("is_good")
        sample = bounded_sample(
            good_df, examples.metrics["good"], num_trees * rows_per_tree
        ).toArrow()
        features = _ratio_features(sample["statistics"].combine_chunks())
        forest = IsolationForest.grow(features, num_trees, rows_per_tree, _RESOLUTION)
        return QualityRules(forest, _calibrate_threshold(forest, examples.frame))


def apply_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the ``STATISTICS``, ``base_failed``, ``kept`` and ``anomaly_score``, without a shuffle.

    The result depends only on each row's full ``text``, so duplicate rows get the same values. Null
    text is treated as empty and fails the fixed rules. Existing columns with these names are
    overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        statistics = _compute_statistics(texts)
        columns = [*statistics.flatten(), rules.anomaly_scores(statistics)]
        return pa.StructArray.from_arrays(columns, [*STATISTICS, "anomaly_score"])

    stats_col = map_texts(
        "text", score_batch, f"{_STATISTICS_SCHEMA}, anomaly_score double"
    )
    score = col("statistics.anomaly_score")
    return unnest_columns(
        nest_columns(docs, statistics=evaluate_once(stats_col)),
        **{name: col("statistics")[name] for name in STATISTICS},
        base_failed=_fails_fixed_rules(),
        kept=~_fails_fixed_rules() & coalesce(score < rules.threshold, lit(True)),
        anomaly_score=score,
    )


def filter_by_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows that ``apply_rules`` marks as ``kept``, with their columns unchanged."""
    return unnest_columns(
        apply_rules(nest_columns(docs, text=col("text")), rules).filter("kept")
    )


def _fails_fixed_rules() -> Column:
    num_words = col("statistics.n_words")
    num_repeated = col("statistics.n_repeat_words")
    return (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEATED_PERCENT * num_words
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    """Compute the ``STATISTICS`` for each text."""
    words = Words.of(texts)
    lengths = words.lengths()
    _, capitals, punctuation, symbols = words.count_bytes(
        words.owners, len(texts), _BYTE_CLASSES
    ).T
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.to_pylist()
    ]

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, len(texts))

    counts = {
        "n_words": words.counts,
        "word_chars": sum_by_text(lengths),
        "n_symbols": symbols,
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": sum_by_text(words.in_repeated_triple()),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_capitals": capitals,
        "n_punctuation": punctuation,
        "n_short_words": sum_by_text((lengths == 2) | (lengths == 3)),
        "n_stutters": sum_by_text(words.stutters()),
    }
    columns = [np.array(counts[name], np.int64) for name in STATISTICS]
    return pa.StructArray.from_arrays(columns, STATISTICS)


def _ratio_features(statistics: pa.StructArray) -> np.ndarray:
    """Build the forest's feature matrix from ratios that are independent of document length."""

    def ratio(numerator: str, denominator: str) -> np.ndarray:
        return statistics.field(numerator).to_numpy() / np.maximum(
            statistics.field(denominator).to_numpy(), 1
        )

    return np.column_stack(
        [
            ratio("word_chars", "n_words") / 10,
            ratio("n_symbols", "n_words"),
            ratio("n_dup_lines", "n_lines"),
            ratio("n_repeat_words", "n_words"),
            ratio("n_capitals", "word_chars"),
            ratio("n_punctuation", "word_chars"),
            ratio("n_short_words", "n_words"),
            ratio("n_stutters", "n_words"),
        ]
    )


def _calibrate_threshold(forest: IsolationForest, examples: DataFrame) -> float:
    """Return the threshold with the fewest misclassifications, taking the middle one on ties."""

    def score_batch(statistics: pa.Array) -> pa.Array:
        return QualityRules(forest).anomaly_scores(statistics)

    score_bin = floor(
        arrow_udf(score_batch, "double")("statistics") * _THRESHOLD_STEPS
    ).alias("step")
    bad_counts, good_counts = histogram = np.zeros((2, _THRESHOLD_STEPS + 1), np.int64)
    for row in (
        examples.select("is_good", score_bin)
        .groupBy("is_good", "step")
        .count()
        .collect()
    ):
        histogram[int(row.is_good), row.step] = row["count"]
    errors = np.cumsum(bad_counts) + good_counts.sum() - np.cumsum(good_counts)
    best_bins = np.flatnonzero(errors == errors.min())
    return (int(best_bins[len(best_bins) // 2]) + 1) / _THRESHOLD_STEPS
