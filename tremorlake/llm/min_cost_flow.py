"""Minimum-cost flow for the transportation problem, using successive shortest paths."""

from __future__ import annotations

import numpy as np

_SOURCE = -1


def min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost flow from each supplier (row) to each receiver (column).

    All supply is assigned and no capacity is exceeded. ``costs`` are per unit and must be
    non-negative integers.
    """
    excess = np.array(supplies, np.int64)
    residual_capacity = np.array(capacities, np.int64)
    if (
        excess.sum() > residual_capacity.sum()
        or (residual_capacity < 0).any()
        or (costs < 0).any()
    ):
        raise ValueError(
            "the capacities must hold the supplies, and nothing may be negative"
        )

    # A zero-cost flow is optimal for its flow value, so it is a valid initial solution.
    flow = np.zeros(costs.shape, np.int64)
    for supplier, receiver in np.argwhere(costs == 0):
        flow[supplier, receiver] = amount = min(
            excess[supplier], residual_capacity[receiver]
        )
        excess[supplier] -= amount
        residual_capacity[receiver] -= amount

    while excess.any():
        suppliers, receivers = _shortest_augmenting_path(
            excess > 0, residual_capacity > 0, flow, costs
        )
        reverse_edges = suppliers[:-1], receivers[1:]
        amount = min(
            residual_capacity[receivers[0]], excess[suppliers[-1]], *flow[reverse_edges]
        )
        flow[suppliers, receivers] += amount
        flow[reverse_edges] -= amount
        excess[suppliers[-1]] -= amount
        residual_capacity[receivers[0]] -= amount
    return flow


def _shortest_augmenting_path(
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
    flow: np.ndarray,
    costs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suppliers and receivers on the shortest augmenting path, in reverse order.

    Uses Bellman-Ford because reverse edges in the residual graph can have negative costs.
    """
    supplier_dist = np.where(has_supply, 0, np.inf)
    receiver_dist = np.full(len(has_capacity), np.inf)
    prev_receiver = np.full(len(has_supply), _SOURCE)
    prev_supplier = np.full(len(has_capacity), _SOURCE)
    reverse_costs = np.where(flow > 0, -costs, np.inf).T

    def relax(
        candidate_dist: np.ndarray, dist: np.ndarray, predecessors: np.ndarray
    ) -> bool:
        is_shorter = candidate_dist.min(axis=0) < dist
        dist[is_shorter] = candidate_dist[:, is_shorter].min(axis=0)
        predecessors[is_shorter] = candidate_dist[:, is_shorter].argmin(axis=0)
        return bool(is_shorter.any())

    while relax(supplier_dist[:, None] + costs, receiver_dist, prev_supplier):
        relax(receiver_dist[:, None] + reverse_costs, supplier_dist, prev_receiver)

    path = []
    receiver = np.where(has_capacity, receiver_dist, np.inf).argmin()
    while receiver != _SOURCE:
        path.append((prev_supplier[receiver], receiver))
        receiver = prev_receiver[prev_supplier[receiver]]
    suppliers, receivers = np.array(path).T
    return suppliers, receivers
