"""Group near-duplicate documents using SimHash (Charikar, 2002) and BK-tree search.

Fingerprints are deduplicated first, so a group of exact duplicates costs as much as one document.
The bits are then divided into blocks. Two fingerprints within the radius differ in at most
``radius`` blocks (Manku, Jain and Das Sarma, 2007), so fingerprints are sharded by each combination
of all but ``radius`` blocks, and each fingerprint is only looked up in the trees of its own shard.

A shard is probed in the task that builds its trees. A skewed shard is split into parts, which must
also probe each other: its trees are built once and broadcast, or shuffled if their measured size is
too large to broadcast. Each task emits only a spanning forest of its matches, so the number of
links is not quadratic in the group size. The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tremorlake.llm.bk_tree import build_trees, search_trees
from tremorlake.llm.frames import ROW_BYTES, filter_by_ids, deduplicate_by_id
from tremorlake.llm.text import SMALL_BATCH_CONF, map_texts, iter_text_chunks
from tremorlake.operators.graphs import connected_components
from tremorlake.operators.skew import fits_broadcast, join_skewed
from tremorlake.scratch import MaterializedResult, save
from tremorlake.session import defaulting, shuffle_width

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Average fingerprints per shard. A shard over four times this size is split into parts.
SHARD_ROWS = 4096

# Target tree size. Blocks are added to reach it: more blocks shrink trees but increase replication.
TREE_ROWS = 256

# Size of a node in a broadcast row: its id, fingerprint and edge, plus offsets and null flags.
_NODE_BYTES = 48

_PART_KEYS = ["mask", "shard", "part"]


def iter_shingles(text: bytes, size: int) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield the shingles of a text one chunk at a time to bound memory use on long texts."""
    words, is_short = [], True
    for chunk in iter_text_chunks(text):
        words = words[max(len(words) - size + 1, 0) :] + chunk.lower().split()
        is_short = is_short and len(words) < size
        yield zip(*[words[shift:] for shift in range(size)])
    if is_short and words:
        yield [words]


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a long column.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words is joined with spaces
    and hashed with XXH64. A shorter text forms a single shingle. A bit is set if it is set in more
    than half of the hashes, so a text that is null or has no words gets 0.
    """

    def simhash(data: bytes) -> np.ndarray:
        bit_votes = np.zeros(64, np.int64)
        for shingles in iter_shingles(data, shingle_words):
            digests = map(
                xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
            )
            bits = np.unpackbits(
                np.fromiter(digests, np.uint64).view(np.uint8)
            ).reshape(-1, 64)
            bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
        return np.packbits(bit_votes > 0).view(np.int64)

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([simhash(data) for data in texts.to_pylist()]))

    return map_texts(text, simhash_batch, "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each
    component is identified by its smallest ``doc_id``. Null and empty texts share fingerprint 0.
    Rows are deduplicated by id, keeping the longest text. Rows with a null id are never linked and
    get a null component. Other columns are ignored.
    """
    return _group(
        deduplicate_by_id(docs.select("doc_id", "text")), shingle_words, max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from ``near_duplicate_groups``."""
    unique_docs = deduplicate_by_id(docs)
    groups = _group(unique_docs, shingle_words, max_distance)
    duplicate_ids = save(
        groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    )
    return filter_by_ids(unique_docs, duplicate_ids, "anti")


def shard_masks(fingerprint_count: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match on at least one."""
    if not 0 <= radius < 16:
        raise ValueError("the distance must lie in 0..15")
    key_blocks = 1
    while key_blocks < 4 and fingerprint_count > TREE_ROWS * 2 ** (
        64 * key_blocks / (radius + key_blocks)
    ):
        key_blocks += 1
    total_blocks = radius + key_blocks
    blocks = [
        2 ** (64 * (n + 1) // total_blocks) - 2 ** (64 * n // total_blocks)
        for n in range(total_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _group(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    doc_id = col("doc_id").cast("long").alias("doc_id")
    with defaulting(docs.sparkSession, SMALL_BATCH_CONF):
        hashed = save(
            docs.select(doc_id, fingerprint("text", shingle_words).alias("fingerprint"))
        )
        nodes_df = (
            hashed.frame.dropna()
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("node"))
        )
        nodes = save(nodes_df)
        components = connected_components(_find_links(nodes, radius))
    labels = nodes.frame.join(components, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    return join_skewed(
        hashed.frame, labels, ["fingerprint"], "left", rows=hashed.rows
    ).select(
        "doc_id",
        "fingerprint",
        when(isnotnull("doc_id"), col("component_id")).alias("component_id"),
    )


def _find_links(nodes: MaterializedResult, radius: int) -> DataFrame:
    """Return node pairs that connect all fingerprints within ``radius`` of each other."""
    shard_count = max(1, math.ceil(nodes.rows / SHARD_ROWS))
    masks = shard_masks(nodes.rows, radius)
    shard_key = col("fingerprint").bitwiseAND(col("mask"))
    replicas = nodes.frame.withColumn("mask", explode(lit(masks).cast("array<long>")))
    replicas = replicas.withColumn("shard", pmod(xxhash64(shard_key), lit(shard_count)))

    part_count = ceil(count("*") / (4 * SHARD_ROWS)).alias("parts")
    is_skewed = col("parts") > 1
    skewed_shards = save(
        replicas.groupBy("mask", "shard").agg(part_count).filter(is_skewed)
    )
    sharded = join_skewed(
        replicas,
        skewed_shards.frame,
        ["mask", "shard"],
        "left",
        rows=nodes.rows * len(masks),
        other_bytes=skewed_shards.rows * ROW_BYTES,
    ).fillna({"parts": 1})

    links = _search_trees(
        _build_trees(sharded.filter(~is_skewed)).withColumn("probes", col("members")),
        radius,
    )
    if not skewed_shards.rows:
        return links
    skewed_trees = save(
        _build_trees(sharded.filter(is_skewed)),
        size=F.sum(F.size("members")) * _NODE_BYTES,
    )
    return links.union(_search_trees(_with_probes(skewed_trees), radius))


def _build_trees(sharded: DataFrame) -> DataFrame:
    """Build BK-trees as one row of ``members`` and ``edges`` per ``(mask, shard, part)``."""

    def build_edges(members: pa.Array, masks: pa.Array) -> pa.Array:
        pairs = zip(members, masks.to_numpy().view(np.uint64))
        return pa.array(
            [build_trees(_unpack_members(group)[1], mask) for group, mask in pairs]
        )

    part = pmod(xxhash64("node"), "parts").alias("part")
    members = sort_array(collect_list(struct("node", "fingerprint")))
    grouped = sharded.groupBy("mask", "shard", "parts", part).agg(
        members.alias("members")
    )
    return grouped.withColumn(
        "edges", arrow_udf(build_edges, "array<long>")("members", "mask")
    )


def _with_probes(trees: MaterializedResult) -> DataFrame:
    """Join each part's trees to their ``probes``: its own members and those of later parts."""
    part = col("part")
    probes = trees.frame.select(
        "mask", "shard", part.alias("probe_part"), col("members").alias("probes")
    )
    target_part = explode(sequence(lit(0), "probe_part"))
    if fits_broadcast(trees.metrics["size"]):
        partition_count = shuffle_width(probes.sparkSession)
        repartitioned = probes.repartition(
            partition_count, "mask", "shard", "probe_part"
        )
        return repartitioned.withColumn("part", target_part).join(
            broadcast(trees.frame), _PART_KEYS
        )
    replicas = trees.frame.withColumn(
        "probe_part", explode(sequence(part, col("parts") - 1))
    )
    return probes.withColumn("part", target_part).join(
        replicas.hint("merge"), [*_PART_KEYS, "probe_part"]
    )


def _search_trees(trees: DataFrame, radius: int) -> DataFrame:
    """Look up each row's ``probes`` in its trees and link them to their matches."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, mask in enumerate(batch["mask"].to_numpy().view(np.uint64)):
                node_ids, nodes = _unpack_members(batch["members"][row])
                probe_ids, probes = _unpack_members(batch["probes"][row])
                edges = batch["edges"][row].values.to_numpy()
                matches = search_trees(nodes, edges, mask, probes, radius)
                yield _spanning_links(probe_ids, node_ids, matches)

    return trees.select("mask", "members", "edges", "probes").mapInArrow(
        search_partition, "a long, b long"
    )


def _unpack_members(members: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    node_ids, fingerprints = members.values.flatten()
    return node_ids.to_numpy(), fingerprints.to_numpy().view(np.uint64)


def _spanning_links(
    probe_ids: np.ndarray,
    node_ids: np.ndarray,
    matches: Iterator[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Run union-find over ``matches`` and link each matched id to its component's smallest id."""
    ids, inverse = np.unique(np.concatenate([probe_ids, node_ids]), return_inverse=True)
    parent = np.arange(len(ids))
    for probe_idx, node_idx in matches:
        pairs = np.stack([inverse[probe_idx], inverse[len(probe_ids) + node_idx]])
        while (pairs := pairs[:, parent[pairs[0]] != parent[pairs[1]]]).size:
            np.minimum.at(parent, parent[pairs].max(axis=0), parent[pairs].min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
    is_linked = ids != ids[parent]
    return pa.record_batch({"a": ids[parent][is_linked], "b": ids[is_linked]})
