"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, stored in a single array.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, for a query
at distance ``d`` from a node, all matches within ``radius`` are in the subtrees keyed
``d - radius`` to ``d + radius``, so a search follows only those edges.

Fingerprints that agree in the bits of a ``mask`` form one tree. Construction and search are
vectorized across trees and queries, one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tremorlake.llm.text import positions_in_runs

ROOT = -1

_NUM_DISTANCES = 65
_VISIT_BATCH_SIZE = 2**15


def build_trees(nodes: np.ndarray, mask: np.uint64) -> np.ndarray:
    """Return each node's incoming edge, encoded as ``65 * parent + distance``, or ``ROOT``."""
    edges = np.full(len(nodes), ROOT)
    pending = np.arange(len(nodes))
    branch_keys = nodes & mask
    while len(pending):
        # The first node on each branch becomes its subtree root; the rest are inserted below it.
        _, first_idx, branch_idx = np.unique(
            branch_keys, return_index=True, return_inverse=True
        )
        parents = pending[first_idx][branch_idx]
        pending, parents = pending[parents != pending], parents[parents != pending]
        branch_keys = parents * _NUM_DISTANCES + np.bitwise_count(
            nodes[pending] ^ nodes[parents]
        )
        edges[pending] = branch_keys
    return edges


def search_trees(
    nodes: np.ndarray,
    edges: np.ndarray,
    mask: np.uint64,
    queries: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, node) indexes for matches within ``radius`` in each query's tree."""
    children = np.argsort(edges)
    sorted_edges = edges[children]
    roots = np.flatnonzero(edges == ROOT)
    roots = roots[np.argsort(nodes[roots] & mask)]
    root_idx = roots[
        np.minimum(np.searchsorted(nodes[roots] & mask, queries & mask), len(roots) - 1)
    ]
    has_tree = (nodes[root_idx] ^ queries) & mask == 0

    stack = [(np.flatnonzero(has_tree), root_idx[has_tree])]
    while stack:
        query_idx, node_idx = stack.pop()
        distance = np.bitwise_count(queries[query_idx] ^ nodes[node_idx]).astype(
            np.int64
        )
        yield query_idx[distance <= radius], node_idx[distance <= radius]

        min_edge = node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
        max_edge = node_idx * _NUM_DISTANCES + np.minimum(
            distance + radius, _NUM_DISTANCES - 1
        )
        first_child = np.searchsorted(sorted_edges, min_edge)
        child_counts = np.searchsorted(sorted_edges, max_edge, "right") - first_child
        query_idx = np.repeat(query_idx, child_counts)
        node_idx = children[
            np.repeat(first_child, child_counts) + positions_in_runs(child_counts)
        ]
        for start in range(0, len(query_idx), _VISIT_BATCH_SIZE):
            batch = slice(start, start + _VISIT_BATCH_SIZE)
            stack.append((query_idx[batch], node_idx[batch]))
