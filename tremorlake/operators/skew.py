"""Join helpers that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tremorlake.scratch import save
from tremorlake.session import shuffle_width

BROADCAST_BYTES = 64 * 2**20

# A group below this size is never worth splitting.
MIN_TASK_ROWS = 50_000

# Approximate limit on the total number of splits across all hot groups. It keeps the tables of
# split metadata small enough to broadcast.
MAX_PIECES = 2**16

_PIECES_PER_TASK = 4
_SAMPLES_PER_PIECE = 32

# The Bloom filter is a table of 64-bit words, and each id sets a few bits in one word.
_BYTES_PER_WORD = 32
_IDS_PER_WORD = 4
_BITS_PER_ID = 3

# Hash table overhead per key, excluding the key's own bytes.
_BYTES_PER_KEY = 64


def key_bytes(key: Column | str) -> Column:
    """Return an aggregate estimating the broadcast size of a string column's non-null values."""
    return coalesce(F.sum(octet_length(key) + _BYTES_PER_KEY), lit(0))


def fits_broadcast(size_bytes: float) -> bool:
    """Return whether ``size_bytes`` is within the broadcast threshold."""
    return size_bytes <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``size_bytes`` is within the threshold, else a sort-merge join."""
    return broadcast(df) if fits_broadcast(size_bytes) else df.hint("merge")


def prefilter_by_id(
    table: DataFrame, batch: DataFrame, id_bytes: int, key: str = "id"
) -> DataFrame:
    """Drop rows whose ``key`` is definitely not in ``batch``, without shuffling ``table``.

    ``id_bytes`` is the ``key_bytes`` of the batch's ids. If they are too large to broadcast, a
    bounded-size Bloom filter is used instead. Its false positive rate is about 1% up to eight
    million ids and 50% at sixty million; the caller's exact join removes the false positives.
    """
    if fits_broadcast(id_bytes):
        ids = batch.select(col(key).alias("_id"))
        return table.join(broadcast(ids), col(key) == col("_id"), "left_semi")

    target_words = id_bytes // (_BYTES_PER_KEY * _IDS_PER_WORD)
    word_idx = pmod(
        xxhash64(key),
        lit(max(1, min(target_words, BROADCAST_BYTES // _BYTES_PER_WORD))),
    )
    mask = expr(
        " | ".join(f"shiftleft(1L, hash({n}, {key}) & 63)" for n in range(_BITS_PER_ID))
    )
    bloom = batch.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    may_match = (word_idx == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return table.join(broadcast(bloom), may_match, "left_semi")


def prefilter_by_key(
    table: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``prefilter_by_id``, but on hashes of any join keys; a no-op if too many to broadcast."""
    key_hash = xxhash64(*keys)
    hashes = save(other.select(key_hash.alias("_hash")).distinct())
    if not fits_broadcast(hashes.rows * _BYTES_PER_KEY):
        return table
    return table.join(broadcast(hashes.frame), key_hash == col("_hash"), "left_semi")


def fair_share(spark: SparkSession, rows: int) -> int | None:
    """Return the per-key row count above which a task becomes a straggler, given ``rows`` in total.

    Returns None if the input is so small that detecting hot keys would cost more than the skew.
    """
    if rows <= _PIECES_PER_TASK * MIN_TASK_ROWS:
        return None
    num_splits = min(_PIECES_PER_TASK * shuffle_width(spark), MAX_PIECES)
    return max(MIN_TASK_ROWS, math.ceil(rows / num_splits))


def sample_for_group_sizes(df: DataFrame, share: int) -> tuple[DataFrame, int]:
    """Return a sample for estimating group sizes, and the sampled row count per ``share`` rows.

    The sample only affects partitioning. Results are always computed from all rows.
    """
    samples_per_split = min(share, _SAMPLES_PER_PIECE)
    return df.sample(fraction=samples_per_split / share, seed=0), samples_per_split


def salt_hot_keys(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    share: int,
    deal_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt an equi-join so that no task gets much more than ``share`` rows of one key.

    Rows of ``skewed`` with a hot key, including null, are distributed over several salts, and the
    matching rows of ``other`` are replicated per salt. The salt is a hash of the row, or of its
    ``deal_by`` columns, so task retries are deterministic. Returns both sides and the join keys.
    """
    keys = list(keys)
    sample, samples_per_split = sample_for_group_sizes(skewed.select(*keys), share)
    num_salts = ceil(count("*") / samples_per_split).alias("_salts")
    hot_keys = save(
        sample.groupBy(struct(*keys).alias("_hot"))
        .agg(num_salts)
        .filter(col("_salts") > 1)
    )
    if not hot_keys.rows:
        return skewed, other, keys

    def with_salt_count(df: DataFrame) -> DataFrame:
        # Struct equality is null-safe.
        is_hot = struct(*keys) == col("_hot")
        return df.join(broadcast(hot_keys.frame), is_hot, "left").fillna({"_salts": 1})

    hashed_salt = pmod(xxhash64(*(deal_by or skewed.columns)), col("_salts"))
    exploded_salts = explode(sequence(lit(0), col("_salts") - 1))
    return (
        with_salt_count(skewed).select(*skewed.columns, hashed_salt.alias("_salt")),
        with_salt_count(other).select(*other.columns, exploded_salts.alias("_salt")),
        [*keys, "_salt"],
    )


def join_skewed(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    rows: int,
    other_bytes: float = math.inf,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Run an inner, left, semi or anti join with a skewed left side of about ``rows`` rows.

    If ``other`` is known to be small, it is broadcast and no salting is needed.
    """
    if fits_broadcast(other_bytes):
        other = broadcast(other)
    elif share := fair_share(skewed.sparkSession, rows):
        skewed, other, keys = salt_hot_keys(skewed, other, keys, share, deal_by)
    return skewed.join(other, list(keys), how).drop("_salt")
