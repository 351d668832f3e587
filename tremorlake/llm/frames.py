"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from tremorlake.operators.skew import broadcast_if_small
from tremorlake.scratch import MaterializedResult, save

# Estimated size of a row with a few numeric columns in a broadcast hash table.
ROW_BYTES = 64

_SAMPLE_HASH_BUCKETS = 2**40


def nest_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with ``temp_cols``."""
    aliased_cols = [column.alias(name) for name, column in temp_cols.items()]
    return df.select(struct("*").alias("row"), *aliased_cols)


def unnest_columns(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo ``nest_columns`` and add ``result_cols``, replacing input columns of the same name."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns |= {name: column.alias(name) for name, column in result_cols.items()}
    return df.select(*columns.values())


def evaluate_once(column: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters do not recompute it."""
    return explode(array(column))


def filter_by_ids(docs: DataFrame, ids: MaterializedResult, how: str) -> DataFrame:
    """Return rows whose ``doc_id`` is (``semi``) or is not (``anti``) in ``ids``."""
    ids_df = broadcast_if_small(ids.frame, ids.rows * ROW_BYTES)
    return unnest_columns(
        nest_columns(docs, doc_id=col("doc_id")).join(ids_df, "doc_id", how)
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row with the longest text.

    All rows with a null id are kept. Only rows with a duplicate id are shuffled.
    """
    id_counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = save(id_counts.filter(col("count") > 1).select("doc_id"))
    if not duplicate_ids.rows:
        return docs
    duplicates = nest_columns(
        filter_by_ids(docs, duplicate_ids, "semi"), doc_id=col("doc_id")
    )
    sort_key = struct(length("row.text"), to_json("row"))
    deduplicated = duplicates.groupBy("doc_id").agg(
        max_by("row", sort_key).alias("row")
    )
    return filter_by_ids(docs, duplicate_ids, "anti").union(
        unnest_columns(deduplicated)
    )


def resolve_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one ``is_good`` per ``doc_id``, ignoring nulls and resolving conflicts to false."""
    non_null = labels.select(
        "doc_id", (col("quality").cast("int") > 0).alias("is_good")
    ).dropna()
    return non_null.groupBy("doc_id").agg(F.min("is_good").alias("is_good"))


def bounded_sample(df: DataFrame, n_rows: int, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` of ``n_rows`` input rows, chosen and ordered by ``doc_id`` hash.

    The sample does not depend on the partitioning. Rows are filtered before the sort, so about
    ``2 * max_rows`` rows are shuffled regardless of the number of partitions.
    """
    bucket = pmod(xxhash64("doc_id"), lit(_SAMPLE_HASH_BUCKETS))
    candidates = df.filter(
        bucket
        < math.ceil(_SAMPLE_HASH_BUCKETS * min(1, (2 * max_rows + 64) / max(n_rows, 1)))
    )
    return candidates.orderBy(bucket, *df.columns).limit(max_rows)
