"""Graph algorithms that take O(log n) passes, regardless of path length or node degree.

Every pass is materialized in the shared scratch directory, which truncates the lineage and limits
recomputation after an executor loss to one pass.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tremorlake.operators.skew import fits_broadcast, join_skewed
from tremorlake.scratch import MaterializedResult, save

# A fixed hash order contracts a hub in two passes, whereas reseeding each pass would only halve it.
_PASSES_PER_ORDER = 4

_BYTES_PER_LINK = 256


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` and the component's ``size``.

    ``links`` is an undirected edge list with two columns of the same type. Each component is
    identified by its smallest node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each pass merges every node into
    its lowest-hash neighbour, which removes a constant fraction of the nodes, until no edges
    remain.
    """
    edges = save(_simple_edges(links.toDF("a", "b")))
    mappings: list[MaterializedResult] = []
    while edges.rows or not mappings:
        seed = len(mappings) // _PASSES_PER_ORDER
        mappings.append(save(_choose_representatives(edges.frame, seed=seed)))
        edges = save(_contract(edges, mappings[-1].frame))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = save(_propagate_labels(mapping, labels.frame))

    components = labels.frame.groupBy("representative").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    labelled = join_skewed(
        labels.frame, components, ["representative"], rows=labels.rows
    )
    return labelled.drop("representative")


def _simple_edges(links: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    edges = links.filter(col("a") != col("b"))
    return edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours."""
    sort_keys = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), least(*sort_keys).alias("best")
    )
    return endpoints.groupBy("node").agg(F.min("best")["node"].alias("representative"))


def _contract(edges: MaterializedResult, representatives: DataFrame) -> DataFrame:
    """Contract the graph by replacing each edge's endpoints with their representatives."""
    contracted = edges.frame
    for endpoint in ("a", "b"):
        mapping = representatives.withColumnRenamed("node", endpoint)
        contracted = join_skewed(contracted, mapping, [endpoint], rows=edges.rows)
        contracted = contracted.drop(endpoint).withColumnRenamed(
            "representative", endpoint
        )
    return _simple_edges(contracted)


def _propagate_labels(mapping: MaterializedResult, labels: DataFrame) -> DataFrame:
    """Reverse one contraction pass, assigning each node its representative's final label."""
    lookup = labels.toDF("representative", "final")
    joined = join_skewed(
        mapping.frame, lookup, ["representative"], "left", rows=mapping.rows
    )
    return joined.select(
        "node", coalesce("final", "representative").alias("representative")
    )


def trace_roots(links: MaterializedResult) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for each child in a forest of (child, parent) links.

    Uses pointer jumping, which doubles the distance covered in each pass. While the forest is too
    large to broadcast, leaves are pruned first, so the cost of a pass depends only on the remaining
    nodes. Pruned nodes inherit their roots from their ancestors at the end.
    """
    initial = links.frame.select("*", lit(1)).toDF("node", "root", "depth")
    levels = [MaterializedResult(initial, links.rows, {})]
    while levels[-1].rows and not fits_broadcast(levels[-1].rows * _BYTES_PER_LINK):
        nodes = levels[-1].frame
        ancestors = nodes.select(col("root").alias("node")).distinct()
        internal_nodes = save(nodes.join(ancestors, "node", "left_semi"))
        levels.append(
            save(
                _jump_pointers(
                    internal_nodes, internal_nodes.frame, internal_nodes.rows
                )
            )
        )
    resolved = _jump_to_roots(levels[-1])
    for level, internal_nodes in reversed(list(pairwise(levels))):
        resolved = save(_jump_pointers(level, resolved, internal_nodes.rows)).frame
    return resolved


def _jump_pointers(
    nodes: MaterializedResult, ancestors: DataFrame, ancestor_rows: int
) -> DataFrame:
    """Replace each node's pointer with its ancestor's, if that ancestor is in ``ancestors``."""
    next_hops = ancestors.toDF("root", "next_root", "next_depth")
    size_bytes = ancestor_rows * _BYTES_PER_LINK
    joined = join_skewed(
        nodes.frame,
        next_hops,
        ["root"],
        "left",
        rows=nodes.rows,
        other_bytes=size_bytes,
    )
    return joined.select("node", *_columns_after_jump())


def _columns_after_jump() -> list[Column]:
    return [
        coalesce("next_root", "root").alias("root"),
        (col("depth") + coalesce("next_depth", lit(0))).alias("depth"),
    ]


def _jump_to_roots(links: MaterializedResult) -> DataFrame:
    """Repeat pointer jumping until all roots are resolved. Resolved nodes only serve as lookups."""
    state = links.frame.withColumn("arrived", lit(False))
    pending_count, resolved_dfs = links.rows, []
    while pending_count:
        ancestors = reduce(DataFrame.union, resolved_dfs, state)
        next_state = join_skewed(
            state.filter(~col("arrived")),
            ancestors.toDF("root", "next_root", "next_depth", "next_arrived"),
            ["root"],
            "left",
            rows=pending_count,
        ).select(
            "node",
            *_columns_after_jump(),
            coalesce("next_arrived", lit(True)).alias("arrived"),
        )
        resolved_dfs.append(state.filter("arrived"))
        saved = save(next_state, travelling=count_if(~col("arrived")))
        state = saved.frame
        pending_count = saved.metrics["travelling"]
    return reduce(DataFrame.union, resolved_dfs, state).drop("arrived")
