"""Link each event to its likely trigger and trace each chain to its root event."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    nanvl,
    pmod,
    struct,
)

from tremorlake.functions.geo import AXES, km_to_squared_chord, unit_vector
from tremorlake.functions.times import HOUR_MS
from tremorlake.operators.graphs import trace_roots
from tremorlake.operators.proximity import Grid, Sites, locate, pair_up, within_km
from tremorlake.operators.skew import join_skewed, prefilter_by_key
from tremorlake.scratch import MaterializedResult, save
from tremorlake.session import register_pickle_by_value, shuffle_width

# The initial scan checks up to this many preceding events in each event's cell.
RECENT_EVENTS = 4096
_MAX_STRIDE = 256
_EVENTS_PER_PARTITION = 250_000

# Each search pass extends the lookback by this factor.
GROWTH_FACTOR = 8

# The first pass uses time slots short enough that an event typically shares its cell with about
# TYPICAL_CROWD others, and no cell has more than LARGEST_CROWD events.
TYPICAL_CROWD, LARGEST_CROWD = 64, 4096


def trace_triggers(
    events: DataFrame, reach_km: float = 10.0, memory_ms: int = 6 * HOUR_MS
) -> DataFrame:
    """Return each event's ``parent_id``, ``root_id``, ``generation`` and ``family_size``.

    The parent is the latest strictly earlier event of at least the same magnitude within
    ``reach_km`` and the ``memory_ms`` lookback window. Ties are broken by smallest id.
    """
    sites = Sites(events)
    parents = save(sites.share(_find_parents(sites.distinct, reach_km, memory_ms)))
    lineages = parents.frame.join(
        trace_roots(parents).toDF("id", "root_id", "generation"), "id"
    )
    members = save(
        locate(events)
        .join(lineages, "id", "left")
        .select(
            "id", "parent_id", coalesce("root_id", "id").alias("root_id"), "generation"
        )
        .fillna({"generation": 0})
    )
    family_sizes = members.frame.groupBy("root_id").agg(count("*").alias("family_size"))
    with_family_size = join_skewed(
        members.frame, family_sizes, ["root_id"], rows=members.rows
    )
    return with_family_size.select(*members.frame.columns, "family_size")


def _find_parents(
    points: MaterializedResult, reach_km: float, memory_ms: int
) -> DataFrame:
    """Return the ``id`` and ``parent_id`` of each event that has a parent.

    In a dense sequence the parent is nearly always among the last few events, and elsewhere the
    whole lookback window contains only a few. A single sorted scan therefore resolves most events,
    and the rest fall back to joins.
    """
    scan_result = save(
        _search_recent_events(points, reach_km, memory_ms), open=count_if("is_open")
    )
    resolved = scan_result.frame.filter(~col("is_open")).drop("is_open")
    if not scan_result.metrics["open"]:
        return resolved
    unresolved_ids = scan_result.frame.filter("is_open")
    unresolved = save(
        prefilter_by_key(points.frame, unresolved_ids, ["id"]).join(
            unresolved_ids, "id", "left_semi"
        )
    ).frame
    grid = Grid(4 * reach_km, max(memory_ms, 1))
    time_ms = col("time_ms")
    search_cells = grid.reached(unresolved, reach_km, time_ms - memory_ms, time_ms - 1)
    candidates = save(
        prefilter_by_key(grid.home(points.frame), search_cells, grid.keys).drop(
            *grid.keys
        )
    )
    return resolved.union(_search_back(unresolved, candidates, reach_km, memory_ms))


def _search_recent_events(
    points: MaterializedResult, reach_km: float, memory_ms: int
) -> DataFrame:
    """Return events with a ``parent_id`` among recent events, plus unresolved ones (``is_open``).

    Each event is replicated to every cell within ``reach_km`` but searches only its home cell.
    Rows are range-partitioned, so a skewed cell is spread over several tasks.
    """
    grid = Grid(4 * reach_km)
    lookback_rows = RECENT_EVENTS
    with_home_cell = grid.home(points.frame).withColumnRenamed("_cell", "_home")
    replicated = grid.reached(with_home_cell, reach_km).select(
        "_cell", "id", *Sites.KEY, (col("_cell") == col("_home")).alias("is_home")
    )
    num_partitions = max(
        shuffle_width(replicated.sparkSession), points.rows // _EVENTS_PER_PARTITION
    )
    # Map NaN to infinity to match Spark, which orders NaN above all other values.
    mag = nanvl("mag", lit(math.inf))
    sorted_events = (
        replicated.repartitionByRange(num_partitions, "_cell", "time_ms")
        .sortWithinPartitions("_cell", "time_ms", desc("id"))
        .withColumns(
            {**unit_vector(), "mag": mag, "reach_chord2": km_to_squared_chord(reach_km)}
        )
        .drop("latitude", "longitude")
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookback_buffer: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*lookback_buffer, batch])
            yield _scan_back_for_parents(
                rows, len(rows) - len(batch), lookback_rows, memory_ms
            )
            lookback_buffer = [rows.slice(max(len(rows) - lookback_rows, 0))]

    register_pickle_by_value()
    return sorted_events.mapInArrow(
        scan_partition, "id string, parent_id string, is_open boolean"
    )


def _scan_back_for_parents(
    rows: pa.RecordBatch, first: int, lookback_rows: int, memory_ms: int
) -> pa.RecordBatch:
    """Scan backwards for the parent of each row at or after index ``first``.

    Each scan is limited to the row's cell, the ``memory_ms`` window and ``lookback_rows`` rows.
    """
    column_names = ("_cell", "time_ms", "mag", *AXES, "reach_chord2", "is_home")
    cell, time_ms, mag, x, y, z, reach_chord2, is_home = (
        rows[name].to_numpy(zero_copy_only=False) for name in column_names
    )
    parent_idx = np.full(len(rows), -1)
    is_open = is_home & (np.arange(len(rows)) >= first)
    open_idx, offset = np.flatnonzero(is_open), 0
    while len(open_idx := open_idx[open_idx > offset]) and offset < lookback_rows:
        stride = min(max(offset, 4), _MAX_STRIDE, lookback_rows - offset)
        candidates = np.maximum(open_idx[:, None] - offset - 1 - np.arange(stride), 0)
        row, column = np.nonzero(mag[candidates] >= mag[open_idx, None])
        origin = open_idx[row]
        other = candidates[row, column]
        dx = x[origin] - x[other]
        dy = y[origin] - y[other]
        dz = z[origin] - z[other]
        is_near = dx * dx + dy * dy + dz * dz <= reach_chord2[origin]
        origin, other = origin[is_near], other[is_near]
        gap_ms = time_ms[origin] - time_ms[other]
        is_match = (cell[origin] == cell[other]) & (gap_ms > 0) & (gap_ms <= memory_ms)
        np.maximum.at(parent_idx, origin[is_match], other[is_match])

        last_idx = candidates[:, -1]
        has_more = (cell[last_idx] == cell[open_idx]) & (
            time_ms[open_idx] - time_ms[last_idx] <= memory_ms
        )
        is_open[open_idx] = has_more & (parent_idx[open_idx] < 0)
        open_idx = open_idx[is_open[open_idx]]
        offset = offset + stride
    parent_id = rows["id"].take(pa.array(parent_idx, mask=parent_idx < 0))
    results = pa.record_batch(
        {"id": rows["id"], "parent_id": parent_id, "is_open": is_open}
    )
    return results.filter(is_open | (parent_idx >= 0))


def _search_back(
    seeking: DataFrame, points: MaterializedResult, reach_km: float, memory_ms: int
) -> DataFrame:
    """Return the ``id`` and ``parent_id`` of each event in ``seeking`` with a parent in ``points``.

    The full lookback window may contain very many events, so the search moves backwards through
    intervals of increasing length and drops each event once its parent is found. The intervals
    end on time slot boundaries and do not overlap.
    """
    time_ms = col("time_ms")

    def floor_to_slot(width: int) -> Column:
        return time_ms - pmod(time_ms, lit(width))

    cell_km = 4 * reach_km
    widths = _choose_slot_widths(points.frame, cell_km, memory_ms)
    boundaries = [time_ms, *map(floor_to_slot, widths[1:]), time_ms - memory_ms]
    latest = F.min(struct((-col("other.time_ms")).alias("age"), "other.id"))

    results = []
    for width, end_ms, start_ms in zip(widths, boundaries, boundaries[1:]):
        grid = Grid(cell_km, width)
        intervals = seeking.withColumns({"first_ms": start_ms, "last_ms": end_ms - 1})
        search_cells = grid.reached(
            intervals, reach_km, col("first_ms"), col("last_ms")
        )
        parents = save(
            pair_up(search_cells, grid.home(points.frame), grid.keys, points.rows)
            .filter(col("other.time_ms").between(col("first_ms"), col("last_ms")))
            .filter((col("other.mag") >= col("origin.mag")) & within_km(reach_km))
            .groupBy("origin.id")
            .agg(latest["id"].alias("parent_id"))
        ).frame
        results.append(parents)
        seeking = seeking.join(parents, "id", "left_anti")
    return reduce(DataFrame.union, results)


def _choose_slot_widths(points: DataFrame, cell_km: float, memory_ms: int) -> list[int]:
    """Return slot widths as ascending powers of ``GROWTH_FACTOR``.

    They range from a width small enough to avoid dense cells up to the full lookback window.
    """
    widths = [1]
    while widths[0] * GROWTH_FACTOR <= memory_ms:
        widths[0] *= GROWTH_FACTOR
    while widths[0] > 1 and _has_dense_cells(points, Grid(cell_km, widths[0])):
        widths.insert(0, widths[0] // GROWTH_FACTOR)
    return widths


def _has_dense_cells(points: DataFrame, grid: Grid) -> bool:
    cell_size = col("count").cast("double")
    weighted_mean_size = F.sum(cell_size * cell_size) / F.sum(cell_size)
    cell_counts = grid.home(points).groupBy(*grid.keys).count()
    return bool(
        cell_counts.agg(
            (weighted_mean_size > TYPICAL_CROWD) | (F.max(cell_size) > LARGEST_CROWD)
        ).first()[0]
    )
