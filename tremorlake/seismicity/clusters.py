"""Exact spatiotemporal density-based clustering (DBSCAN) without enumerating all neighbours.

Space and time are divided into boxes small enough that all events in a box are neighbours (Gan and
Tao, 2015). A box with enough events is *dense*: they are all core events of one cluster, so the box
collapses to a single graph node. Only events in sparse boxes need a pairwise neighbour search, and
the grid geometry bounds the number of such events around any point.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tremorlake.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    squared_chord,
    km_to_squared_chord,
    squared_length,
)
from tremorlake.functions.times import HOUR_MS
from tremorlake.operators.graphs import connected_components
from tremorlake.operators.proximity import Grid, locate, pair_up
from tremorlake.operators.skew import join_skewed, prefilter_by_key
from tremorlake.scratch import MaterializedResult, save

# Switch to pairwise event comparison once the cost is within both limits: COMPARISONS_PER_PAIR
# for any pair of boxes, and COMPARISONS_PER_EVENT times the catalog's event count in total.
COMPARISONS_PER_PAIR = 1_000_000
COMPARISONS_PER_EVENT = 64

_DIMENSIONS = ("time_ms", *AXES)
_NODES = ["origin_node", "other_node"]


@dataclass(frozen=True)
class Neighbourhood:
    """DBSCAN neighbourhood parameters.

    Events within both ``reach_km`` and ``reach_ms`` are neighbours. A core event has at least
    ``min_neighbours`` neighbours, excluding itself.
    """

    reach_km: float = 10.0
    reach_ms: int = HOUR_MS
    min_neighbours: int = 3

    def holds(self, first: str, second: str) -> Column:
        """Return whether two events, given as join aliases or struct names, are neighbours."""
        gap_ms = F.abs(col(f"{first}.time_ms") - col(f"{second}.time_ms"))
        is_near = squared_chord(first, second) <= km_to_squared_chord(self.reach_km)
        return (gap_ms <= self.reach_ms) & is_near

    def box(self, level: int = 0) -> Column:
        """Return the row's box key, with each side halved ``level`` times.

        At level 0, the box's spatial diagonal is just under ``reach_km``.
        """
        side = (
            0.999 * 2 * math.sin(self.reach_km / (2 * EARTH_RADIUS_KM)) / math.sqrt(3)
        )
        sides = dict(zip(_DIMENSIONS, (self.reach_ms, side, side, side)))
        return struct(
            *[
                floor(col(name) / s * 2.0**level).alias(name)
                for name, s in sides.items()
            ]
        )


DEFAULT_NEIGHBOURHOOD = Neighbourhood()


def find_clusters(
    events: DataFrame, rule: Neighbourhood = DEFAULT_NEIGHBOURHOOD
) -> DataFrame:
    """Return each event's ``role`` (core, border or noise) and ``cluster_id``.

    A cluster is identified by its smallest core event id. A border event adjacent to several
    clusters is assigned to the one with the smallest id.
    """
    with_box = locate(events).withColumn("box", rule.box())
    dense_boxes = (
        with_box.groupBy("box")
        .agg(F.min("id").alias("box_node"), F.count("*").alias("events"))
        .filter(col("events") > rule.min_neighbours)
    )
    points = save(
        join_skewed(with_box, dense_boxes, ["box"], "left", rows=events.count()).select(
            "id",
            coalesce("box_node", "id").alias("node"),
            isnotnull("box_node").alias("is_dense"),
            "latitude",
            "longitude",
            *_DIMENSIONS,
        )
    )
    sparse_neighbours = save(_find_sparse_neighbours(points, rule)).frame
    non_core_nodes = sparse_neighbours.filter(~col("is_core")).select(
        col("id").alias("node")
    )
    edges_to_cores = (
        sparse_neighbours.select("id", "is_core", explode("nodes").alias("node"))
        .join(non_core_nodes, "node", "left_anti")
        .select("id", "node", "is_core")
    )
    edges = (
        edges_to_cores.filter("is_core")
        .drop("is_core")
        .union(_find_dense_links(points, rule))
    )
    clusters = save(connected_components(edges).drop("size")).frame

    # An isolated core node forms its own cluster.
    cluster_id = coalesce("component", "node")
    border_labels = (
        edges_to_cores.filter(~col("is_core"))
        .join(clusters, "node", "left")
        .groupBy("id")
        .agg(F.min(cluster_id))
        .toDF("node", "cluster_id")
    )
    role = when(isnull("cluster_id"), "noise").otherwise("border")
    non_core_labels = non_core_nodes.join(border_labels, "node", "left").select(
        "node", role, "cluster_id"
    )
    core_points = points.frame.select("id", "node").join(
        non_core_nodes.toDF("id"), "id", "left_anti"
    )
    return (
        join_skewed(core_points, clusters, ["node"], "left", rows=points.rows)
        .select("id", lit("core").alias("role"), cluster_id.alias("cluster_id"))
        .union(non_core_labels)
    )


def _find_sparse_neighbours(
    points: MaterializedResult, rule: Neighbourhood
) -> DataFrame:
    """Return ``is_core`` and the neighbouring ``nodes`` for each event in a sparse box.

    The collected set is bounded: each box has at most a few nodes, and only a limited number of
    boxes are in range.
    """
    grid = Grid(4 * rule.reach_km, 3 * rule.reach_ms)
    time_ms = col("time_ms")
    sparse_points = points.frame.filter(~col("is_dense"))
    search_cells = grid.reached(
        sparse_points, rule.reach_km, time_ms - rule.reach_ms, time_ms + rule.reach_ms
    )
    return (
        pair_up(search_cells, grid.home(points.frame), grid.keys, points.rows)
        .filter(rule.holds("origin", "other"))
        .groupBy("origin.id")
        .agg(
            (F.count("*") > rule.min_neighbours).alias("is_core"),
            array_remove(collect_set("other.node"), col("origin.id")).alias("nodes"),
        )
    )


def _find_dense_links(points: MaterializedResult, rule: Neighbourhood) -> DataFrame:
    """Return the pairs of dense nodes connected by at least one pair of neighbouring events.

    Box pairs are pruned by their bounds or linked by comparing their first and last events.
    Unresolved pairs are subdivided and rechecked until pairwise event comparison is cheap.
    """
    dense_points = points.frame.filter("is_dense")
    boxes = save(_summarize(dense_points, rule.box().alias("box")))
    located_boxes = boxes.frame.select(
        "*", "first.time_ms", "first.latitude", "first.longitude"
    )
    # Each box spans up to reach_km, so the first events of linked boxes are within 3 * reach_km.
    grid = Grid(3 * rule.reach_km, rule.reach_ms)
    time_range = (
        col("low.time_ms") - rule.reach_ms,
        col("high.time_ms") + rule.reach_ms,
    )
    search_cells = grid.reached(located_boxes, 3 * rule.reach_km, *time_range)
    pairs = pair_up(search_cells, grid.home(located_boxes), grid.keys, boxes.rows)
    pairs = pairs.filter(col("origin.node") < col("other.node"))

    edges = []
    for level in count():
        cost = when(~col("is_linked"), col("comparisons"))
        classified = save(
            _classify(pairs, rule), total=F.sum(cost), largest=F.max(cost)
        )
        edges.append(classified.frame.filter("is_linked").select(*_NODES).distinct())
        if not classified.metrics["total"]:
            break
        unresolved = classified.frame.join(edges[-1], _NODES, "left_anti")
        parent = rule.box(level).alias("parent")
        if (
            classified.metrics["largest"] <= COMPARISONS_PER_PAIR
            and classified.metrics["total"] <= COMPARISONS_PER_EVENT * points.rows
        ):
            neighbours = _expand_box_pairs(unresolved, dense_points.select("*", parent))
            neighbours = neighbours.filter(rule.holds("origin", "other"))
            edges.append(neighbours.select("origin.node", "other.node").distinct())
            break
        child_boxes = _summarize(dense_points, rule.box(level + 1).alias("box"), parent)
        pairs = _expand_box_pairs(unresolved, child_boxes)
    return reduce(DataFrame.union, edges)


def _summarize(dense_points: DataFrame, *box_keys: Column) -> DataFrame:
    """Return each box's node, event count, bounds, and first and last events."""
    event = struct(*_DIMENSIONS, "latitude", "longitude")
    return dense_points.groupBy("node", *box_keys).agg(
        F.count("*").alias("events"),
        struct(*[F.min(name).alias(name) for name in _DIMENSIONS]).alias("low"),
        struct(*[F.max(name).alias(name) for name in _DIMENSIONS]).alias("high"),
        F.min(event).alias("first"),
        F.max(event).alias("last"),
    )


def _classify(pairs: DataFrame, rule: Neighbourhood) -> DataFrame:
    """Keep box pairs whose bounds are in range; flag those linked by their first or last events."""
    gap_ms, *axis_gaps = [
        greatest(
            col(f"origin.low.{name}") - col(f"other.high.{name}"),
            col(f"other.low.{name}") - col(f"origin.high.{name}"),
            lit(0),
        )
        for name in _DIMENSIONS
    ]
    bounds_in_range = squared_length(*axis_gaps) <= km_to_squared_chord(rule.reach_km)
    endpoint_checks = [
        rule.holds(f"origin.{origin_event}", f"other.{other_event}")
        for origin_event, other_event in product(("first", "last"), repeat=2)
    ]
    return pairs.filter((gap_ms <= rule.reach_ms) & bounds_in_range).select(
        col("origin.node").alias("origin_node"),
        col("other.node").alias("other_node"),
        col("origin.box").alias("origin_box"),
        col("other.box").alias("other_box"),
        (col("origin.events").cast("double") * col("other.events")).alias(
            "comparisons"
        ),
        greatest(*endpoint_checks).alias("is_linked"),
    )


def _expand_box_pairs(box_pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Expand each pair of boxes into all pairs of their ``children``, joined on ``parent``.

    Only the children of those boxes are shuffled, and a skewed box is spread over several tasks.
    """
    pairs = box_pairs.select("origin_box", "other_box")
    parents = pairs.select(explode(array(*pairs.columns)).alias("parent"))
    filtered_children = save(prefilter_by_key(children, parents, ["parent"]))
    for side in ("origin", "other"):
        join_key = f"{side}_box"
        members = filtered_children.frame.select(
            col("parent").alias(join_key), struct("*").alias(side)
        )
        pairs = join_skewed(members, pairs, [join_key], rows=filtered_children.rows)
    return pairs
