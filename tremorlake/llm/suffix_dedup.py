"""Remove long repeated passages from a corpus (Lee et al., 2022) using a sparse suffix array.

1. Sample each document's suffixes at minimiser positions, as compact numeric rows.
2. Drop suffixes whose seed occurs only once, and join the rest to their text.
3. Bucket the suffixes by seed. Sort each bucket, compare adjacent suffixes word by word, and extend
   matches to the left and right.
4. Frequent seeds are salted across buckets, so compare their first occurrences in an extra step.
5. Merge each document's spans and remove them from its text.

The sampling is lossless: the result is the same as comparing all pairs of windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tremorlake.llm.frames import (
    ROW_BYTES,
    nest_columns,
    deduplicate_by_id,
    unnest_columns,
)
from tremorlake.llm.suffix_array import SamplingConfig, match_suffixes, select_suffixes
from tremorlake.llm.text import (
    SMALL_BATCH_CONF,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    release_memory,
    iter_batch_slices,
    to_utf8,
    split_words,
)
from tremorlake.operators.skew import broadcast_if_small, join_skewed, prefilter_by_id
from tremorlake.scratch import MaterializedResult, save
from tremorlake.session import defaulting, register_pickle_by_value

# Average suffixes per bucket, and the approximate maximum that one seed contributes to a bucket.
BUCKET_ROWS = 4096
SEED_ROWS = 1024

_BYTES_PER_ENTRY = 48


def repeated_spans(
    docs: DataFrame, sampling: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return the word spans (``doc_id``, ``start``, ``stop``) that repeat an earlier passage.

    A word is in a span if it belongs to a window of ``sampling.window_words`` words that also
    starts earlier in the same document or in a document with a smaller id. Words must match
    exactly; whitespace between them is ignored. Spans are maximal. Ids must be unique.
    """
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text").dropna()
    suffixes = _sample_suffixes(texts, sampling)

    def match_bucket(bucket: pa.Table) -> pa.Table:
        return match_suffixes(bucket, sampling)

    matches = save(
        _bucket_suffixes(texts, suffixes)
        .groupBy("bucket")
        .applyInArrow(match_bucket, "doc_id long, start int, stop int, digest binary")
    ).frame
    # Each bucket emits a given digest at most once.
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy("doc_id", "start")
    )
    first_occurrences = matches.filter(isnotnull("digest")).withColumn(
        "place", row_number
    )
    span_columns = ["doc_id", "start", "stop"]
    return _merge_spans(
        suffixes.frame.filter(isnull("seed"))
        .select(span_columns)
        .union(matches.filter(isnull("digest")).select(span_columns))
        .union(first_occurrences.filter(col("place") > 1).select(span_columns))
    )


def remove_repeats(
    docs: DataFrame, sampling: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Remove the ``repeated_spans`` and their trailing whitespace from ``text``.

    Adds ``removed_words`` and ``removed_spans``, overwriting any input columns with those names. A
    fully duplicated document is kept with empty text. Null, empty and short texts are unchanged, as
    are rows with a null id. Rows are first deduplicated by id, keeping the longest text.
    """
    unique_docs = deduplicate_by_id(docs)
    doc_spans = _collect_by_document(
        repeated_spans(unique_docs, sampling), "start", "stop"
    )
    spans_df = broadcast_if_small(doc_spans.frame, doc_spans.metrics["size"])
    joined = nest_columns(unique_docs, doc_id=col("doc_id")).join(
        spans_df, "doc_id", "left"
    )
    text = col("row.text")
    spans = coalesce("entries", array())
    lengths = transform(spans, lambda span: span["stop"] - span["start"])
    return unnest_columns(
        joined,
        text=when(isnull("entries"), text).otherwise(
            _remove_spans(text, col("entries"))
        ),
        removed_words=aggregate(lengths, lit(0).cast("long"), lambda acc, x: acc + x),
        removed_spans=spans,
    )


def _sample_suffixes(texts: DataFrame, sampling: SamplingConfig) -> MaterializedResult:
    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for row_slice in iter_batch_slices(batch["text"]):
                yield select_suffixes(
                    doc_ids[row_slice], batch["text"][row_slice], sampling
                )
            release_memory()

    register_pickle_by_value()
    schema = "doc_id long, seed long, position int, start int, stop int"
    with defaulting(texts.sparkSession, SMALL_BATCH_CONF):
        return save(
            texts.withColumn("text", to_utf8("text")).mapInArrow(
                sample_partition, schema
            )
        )


def _bucket_suffixes(texts: DataFrame, suffixes: MaterializedResult) -> DataFrame:
    """Return suffixes whose seed occurs at least twice, with their ``context`` and ``bucket``."""
    seeded = suffixes.frame.filter(isnotnull("seed"))
    seed_counts = seeded.groupBy("seed").count()
    repeated_seeds = save(seed_counts.filter(col("count") > 1), suffixes=F.sum("count"))
    bucket_count = math.ceil((repeated_seeds.metrics["suffixes"] or 1) / BUCKET_ROWS)
    candidates = join_skewed(
        seeded,
        repeated_seeds.frame,
        ["seed"],
        rows=suffixes.rows,
        other_bytes=repeated_seeds.rows * ROW_BYTES,
    )
    salt = pmod(xxhash64("doc_id", "position"), ceil(col("count") / SEED_ROWS))
    bucketed = candidates.withColumns(
        {
            "bucket": pmod(xxhash64("seed", salt), lit(bucket_count)),
            "is_shared": col("count") > SEED_ROWS,
        }
    )
    doc_suffixes = _collect_by_document(
        bucketed, "position", "start", "stop", "bucket", "is_shared"
    )

    def add_contexts(doc_words: Column) -> Column:
        def add_context(suffix: Column) -> Column:
            context_words = F.slice(
                doc_words, suffix["start"] + 1, suffix["stop"] - suffix["start"]
            )
            return suffix.withField(
                "context", array_join(context_words, " ").cast("binary")
            )

        return transform("entries", add_context)

    # Bind the words to a lambda argument so each text is split only once for all its suffixes.
    entries = transform(array(split_words("text")), add_contexts)[0]
    # The suffix table grows with the corpus, so use a shuffle join. Texts without candidate
    # suffixes are filtered out at the scan.
    candidate_texts = prefilter_by_id(
        texts, doc_suffixes.frame, doc_suffixes.rows * ROW_BYTES, "doc_id"
    )
    return candidate_texts.join(doc_suffixes.frame.hint("merge"), "doc_id").select(
        "doc_id", inline(entries)
    )


def _collect_by_document(rows: DataFrame, *columns: str) -> MaterializedResult:
    """Collect ``columns`` into sorted ``entries`` per document and estimate ``size`` in bytes."""
    entries = sort_array(collect_list(struct(*columns))).alias("entries")
    size_bytes = coalesce(F.sum(ROW_BYTES + size("entries") * _BYTES_PER_ENTRY), lit(0))
    return save(rows.groupBy("doc_id").agg(entries), size=size_bytes)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = count_if(col("start") > col("reach")).over(doc_window)
    return (
        spans.withColumn("reach", prev_max_stop)
        .withColumn("gaps_before", gap_count)
        .groupBy("doc_id", "gaps_before")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("gaps_before")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove word spans from a text. The spans must be sorted and disjoint."""

    def join_remaining(words: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], size(words))
        segments = zip_with(
            starts, stops, lambda start, stop: F.slice(words, start + 1, stop - start)
        )
        return array_join(flatten(segments), "")

    spaced_words = regexp_extract_all(
        text, lit(f"{WHITESPACE_PATTERN}*+{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    return transform(array(spaced_words), join_remaining)[0]
