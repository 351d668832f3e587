"""Store a corpus in shards, and change the shard count or sizes with minimal data movement.

Documents are hash-partitioned by text into *blocks*, the unit of data movement. A file contains
several blocks, and a shard contains several files. Resharding solves a minimum-cost flow from the
old shard sizes to the new capacities, approximates that flow with whole blocks from as few files
as possible, and rewrites only those files.

``manifest.json`` lists the current files. It is replaced last, so an interrupted job leaves the
existing shards intact. Superseded files are not deleted, since readers may still be using them.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from tremorlake import files
from tremorlake.llm.frames import nest_columns, unnest_columns
from tremorlake.llm.min_cost_flow import min_cost_flow
from tremorlake.llm.text import null_to_empty
from tremorlake.scratch import save, short_lived
from tremorlake.session import create_small_dataframe

FILE_BYTES = 32 * 2**20

# There are at most three times as many blocks as hash buckets, which bounds the manifest size.
MAX_BUCKETS = 2**18
_BUCKETS_PER_SHARD = 512
_BUCKETS_PER_FILE = 16

# A transfer may fall short by this fraction of its bytes to avoid rewriting another file.
_TOLERANCE = 0.002

# Metadata columns: a stored row's file, block and position within the block.
_FILE = "shard_file"
_BLOCK = "shard_block"
_PLACE = "shard_block_place"


def document_size() -> Column:
    """Return the UTF-8 size of ``text`` plus one separator byte. Null text is treated as empty."""
    return octet_length(null_to_empty("text")).cast("long") + 1


@dataclass(frozen=True)
class ReshardReport:
    """Optimal and actual bytes moved by a reshard, the new shard sizes and the superseded files."""

    optimal_bytes: int
    moved_bytes: int
    shard_bytes: list[int]
    superseded_files: list[str]


class ShardedCorpus:
    """A sharded corpus stored under a root directory. Concurrent writers are not supported."""

    def __init__(
        self, spark: SparkSession, root: str, file_bytes: int = FILE_BYTES
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.file_bytes = file_bytes
        self._manifest_path = f"{self.root}/manifest.json"

    def write(self, docs: DataFrame, shard_count: int) -> None:
        """Overwrite the corpus with ``docs``, split into ``shard_count`` shards.

        ``docs`` must have ``doc_id`` and ``text`` columns. Blocks are assigned round-robin; use
        ``reshard`` to balance shard sizes. Identical texts are co-located in one block, unless they
        would fill a file or half a shard. All rows are stored, including duplicates and rows with
        nulls. Existing ``shard``, ``slot`` and row location metadata columns are overwritten.
        """
        if shard_count < 1:
            raise ValueError("there must be at least one shard")
        nested_df = nest_columns(
            docs,
            content=xxhash64("text"),
            salt=xxhash64("doc_id"),
            size=document_size(),
        )
        with short_lived():
            sizes = save(nested_df.drop("row"), total=coalesce(F.sum("size"), lit(0)))
            buckets = self._plan_buckets(
                sizes.frame, sizes.metrics["total"], shard_count
            )
            rows_by_block = self._in_blocks(sizes.frame, buckets).groupBy("block")
            block_stats_df = rows_by_block.agg(
                count("*").alias("rows"), F.sum("size").alias("bytes")
            )
            blocks = block_stats_df.toArrow().to_pandas()
        blocks["shard"] = blocks["block"] % shard_count
        written_blocks, schema = self._write_files(
            self._in_blocks(nested_df, buckets), blocks
        )
        self._publish(written_blocks, schema, shard_count)

    def reshard(
        self, capacities: int | Sequence[int], costs: np.ndarray | None = None
    ) -> ReshardReport:
        """Rebalance to ``capacities``: either bytes per shard, or a number of equal-sized shards.

        Shards keep their ids, and those beyond the new count are drained. ``costs`` is the per-byte
        cost of moving from each old shard (row) to each new shard (column); by default any move
        costs 1. Blocks are never split, so sizes match the capacities to within a few blocks.
        """
        blocks, schema, old_count = self._manifest()
        sizes = _shard_bytes(blocks["shard"], blocks["bytes"], old_count)
        if isinstance(capacities, int):
            capacities = [-(-int(sizes.sum()) // capacities) for _ in range(capacities)]
        if len(capacities) < 1:
            raise ValueError("there must be at least one shard")
        is_cross_shard = 1 - np.eye(old_count, len(capacities), dtype=np.int64)
        flow = min_cost_flow(
            sizes, np.array(capacities), is_cross_shard if costs is None else costs
        )
        targets = _assign_blocks(blocks, flow, np.array(capacities))

        is_moved = targets != blocks["shard"]
        superseded_files = blocks["file"][is_moved].unique().tolist()
        is_affected = blocks["file"].isin(superseded_files)
        current_blocks = [blocks[~is_affected]]
        if superseded_files:
            stored_df = self._scan(superseded_files, schema).drop(_PLACE)
            affected_blocks = blocks.assign(shard=targets)[is_affected]
            current_blocks.append(
                self._write_files(
                    nest_columns(stored_df, block=col(_BLOCK)), affected_blocks
                )[0]
            )
        self._publish(pd.concat(current_blocks), schema, len(capacities))
        return ReshardReport(
            optimal_bytes=int((flow * is_cross_shard).sum()),
            moved_bytes=int(blocks["bytes"][is_moved].sum()),
            shard_bytes=_shard_bytes(
                targets, blocks["bytes"], len(capacities)
            ).tolist(),
            superseded_files=[f"{self.root}/{name}" for name in superseded_files],
        )

    def read(self, shard: int | None = None) -> DataFrame:
        """Read one or all shards, adding ``shard`` and ``slot``, a contiguous index per shard."""
        blocks, schema, _ = self._manifest()
        blocks["first_slot"] = blocks.groupby("shard")["rows"].cumsum() - blocks["rows"]
        if shard is not None:
            blocks = blocks[blocks["shard"] == shard]
        stored_df = self._scan(blocks["file"].unique().tolist(), schema)
        joined_df = nest_columns(stored_df, block=col(_BLOCK), place=col(_PLACE)).join(
            self._broadcast(blocks[["block", "shard", "first_slot"]]), "block"
        )
        slot = col("first_slot") + col("place")
        return unnest_columns(
            joined_df, shard=col("shard").cast("int"), slot=slot
        ).drop(_BLOCK, _PLACE)

    def _plan_buckets(
        self, sizes_df: DataFrame, total_bytes: int, shard_count: int
    ) -> pd.DataFrame:
        """Return each hash bucket's block count and first block id, splitting skewed buckets."""
        target_buckets = max(
            _BUCKETS_PER_SHARD * shard_count,
            _BUCKETS_PER_FILE * total_bytes / self.file_bytes,
        )
        num_buckets = min(math.ceil(target_buckets), MAX_BUCKETS)
        bucket = pmod("content", lit(num_buckets)).alias("bucket")
        bucket_stats = (
            sizes_df.groupBy(bucket).agg(F.sum("size").alias("bytes")).toArrow()
        )
        bucket_bytes = np.zeros(num_buckets, np.int64)
        bucket_bytes[bucket_stats["bucket"].to_numpy()] = bucket_stats[
            "bytes"
        ].to_numpy()

        mean_bytes = total_bytes // num_buckets + 1
        is_skewed = bucket_bytes > max(
            2 * mean_bytes, min(self.file_bytes, total_bytes / shard_count / 2)
        )
        block_counts = np.where(is_skewed, -(-bucket_bytes // mean_bytes), 1)
        first_block_ids = block_counts.cumsum() - block_counts
        return pd.DataFrame(
            {
                "bucket": range(num_buckets),
                "parts": block_counts,
                "first": first_block_ids,
            }
        )

    def _in_blocks(self, df: DataFrame, buckets: pd.DataFrame) -> DataFrame:
        bucketed_df = df.withColumn("bucket", pmod("content", lit(len(buckets))))
        block_id = col("first") + pmod("salt", "parts")
        return bucketed_df.join(self._broadcast(buckets), "bucket").withColumn(
            "block", block_id
        )

    def _write_files(
        self, nested_df: DataFrame, blocks: pd.DataFrame
    ) -> tuple[pd.DataFrame, StructType]:
        """Write nested rows to new files. Return ``blocks`` with file paths, and the schema."""
        blocks = blocks.sort_values(["shard", "block"])
        bytes_by_shard = blocks.groupby("shard")["bytes"]
        shard_bytes = bytes_by_shard.transform("sum")
        file_idx = (bytes_by_shard.cumsum() - blocks["bytes"]) // (
            shard_bytes / np.ceil(shard_bytes / self.file_bytes)
        )
        file_ids = blocks.groupby([blocks["shard"], file_idx]).ngroup()
        generation = f"generation-{uuid.uuid4().hex}"

        block_window = Window.partitionBy("number", "block").orderBy(
            "row.doc_id", "row.text"
        )
        file_lookup_df = self._broadcast(blocks[["block"]].assign(number=file_ids))
        partitioned_df = (
            nested_df.select("row", "block")
            .join(file_lookup_df, "block")
            .withColumn("number", col("number").cast("int"))
            .repartitionById(max(file_ids.nunique(), 1), "number")
            .withColumn("place", row_number().over(block_window) - 1)
        )
        metadata_columns = {
            _BLOCK: col("block"),
            _PLACE: col("place"),
            _FILE: col("number"),
        }
        output_df = unnest_columns(partitioned_df, **metadata_columns).drop(
            "shard", "slot"
        )
        output_df.write.parquet(
            f"{self.root}/{generation}", partitionBy=_FILE, compression="zstd"
        )
        file_names = [f"{generation}/{_FILE}={file_id}" for file_id in file_ids]
        return blocks.assign(file=file_names), output_df.drop(_FILE).schema

    def _scan(self, file_names: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.root}/{name}" for name in file_names]
        )

    def _broadcast(self, lookup: pd.DataFrame) -> DataFrame:
        schema = ", ".join(f"{name} long" for name in lookup.columns)
        return broadcast(
            create_small_dataframe(self.spark, lookup.to_numpy().tolist(), schema)
        )

    def _publish(
        self, blocks: pd.DataFrame, schema: StructType, shard_count: int
    ) -> None:
        block_metadata = blocks[["block", "shard", "rows", "bytes", "file"]].to_dict(
            "list"
        )
        manifest = {
            "shards": shard_count,
            "schema": schema.jsonValue(),
            "blocks": block_metadata,
        }
        files.write_text(self.spark, self._manifest_path, json.dumps(manifest))

    def _manifest(self) -> tuple[pd.DataFrame, StructType, int]:
        """Load the blocks (in slot order per shard), schema and shard count from the manifest."""
        text = files.read_text(self.spark, self._manifest_path)
        if text is None:
            raise FileNotFoundError(f"there are no shards at {self.root}")
        manifest = json.loads(text)
        dtypes = dict.fromkeys(["block", "shard", "rows", "bytes"], np.int64)
        blocks = pd.DataFrame(manifest["blocks"]).astype(dtypes)
        return blocks, StructType.fromJson(manifest["schema"]), manifest["shards"]


def _shard_bytes(
    shards: Sequence[int], sizes: Sequence[int], shard_count: int
) -> np.ndarray:
    totals = np.zeros(shard_count, np.int64)
    np.add.at(totals, np.asarray(shards), np.asarray(sizes))
    return totals


def _assign_blocks(
    blocks: pd.DataFrame, flow: np.ndarray, capacities: np.ndarray
) -> np.ndarray:
    """Return each block's target shard, chosen so that the transfers approximate ``flow``.

    Blocks are taken from a shard's last files first, so few files are rewritten and most rows keep
    their slots.
    """
    sources = blocks["shard"].to_numpy()
    sizes = blocks["bytes"].to_numpy()
    move_order = np.lexsort([-sizes, -pd.factorize(blocks["file"])[0]])
    targets = sources.copy()
    for source, target in np.argwhere(flow > 0):
        if source == target:
            continue
        remaining_bytes = flow[source, target]
        for block in move_order[
            (sources[move_order] == source) & (targets[move_order] == source)
        ]:
            if sizes[block] <= remaining_bytes:
                targets[block] = target
                remaining_bytes -= sizes[block]
            if remaining_bytes <= _TOLERANCE * flow[source, target]:
                break

    # Rounding can leave blocks in a removed shard. Move each to the shard with the most free space.
    is_orphaned = targets >= len(capacities)
    free_bytes = capacities - _shard_bytes(
        targets[~is_orphaned], sizes[~is_orphaned], len(capacities)
    )
    for block in sorted(np.flatnonzero(is_orphaned), key=lambda block: -sizes[block]):
        targets[block] = free_bytes.argmax()
        free_bytes[targets[block]] -= sizes[block]
    return targets
