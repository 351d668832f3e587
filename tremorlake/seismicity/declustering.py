"""Separate mainshocks from their foreshocks and aftershocks (Gardner and Knopoff, 1974).

In descending order of magnitude, an event is a mainshock unless it falls in the window of one
already found. The algorithm is sequential, but windows are local, so it can be partitioned into
space-time tiles. Each tile processes its own events plus a margin and emits the mainshocks that no
outside event could invalidate. Their windows resolve most other events, and the rest carry over to
the next iteration. Every iteration resolves the strongest unresolved event, and the result matches
the sequential algorithm exactly. Early iterations process only the strongest events, whose windows
resolve most of a dense catalog in one scan.

Before tiling, events are reduced to the strongest in each *micro-cell* (``SPECK`` in the
constants), a box much smaller than any window. An event's role never depends on weaker events, so a
dense tile processes only its strongest micro-cells and defers the rest to a later iteration. This
bounds the tile size regardless of catalog density.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    every,
    explode,
    floor,
    get,
    greatest,
    isnull,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from tremorlake.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    km_to_squared_chord,
    squared_length,
)
from tremorlake.functions.times import DAY_MS
from tremorlake.operators.proximity import Grid, locate
from tremorlake.operators.skew import broadcast_if_small, join_skewed, key_bytes
from tremorlake.scratch import MaterializedResult, save
from tremorlake.session import register_pickle_by_value, shuffle_width

MAGNITUDE_RANGE = (3.0, 10.0)

# Side lengths of a micro-cell and a tile, and the width of a tile's margin.
SPECK_KM = 3.0
TILE_KM = 750.0
TILE_MARGIN_KM = 100.0
SPECK_MS = DAY_MS
TILE_MS = 360 * DAY_MS
TILE_MARGIN_MS = 60 * DAY_MS

# Maximum number of micro-cells that a tile processes per iteration.
TILE_SPECKS = 50_000

# Approximate batch size of the first iteration, and its growth factor per iteration.
FIRST_PASS_EVENTS, GROWTH = 20_000, 16

_DIMENSIONS = (*AXES, "time_ms")
_TILE_COLUMNS = [f"tile_{name}" for name in _DIMENSIONS]
_RANK_COLUMNS = ["weakness", "time_ms", "id"]
_GRID = Grid(cell_km=50.0, slot_ms=30 * DAY_MS)
_BYTES_PER_WINDOW = 200


def window_km(mag: Column) -> Column:
    """Return the radius of an event's window in km."""
    return F.pow(10.0, 0.1238 * mag + 0.983)


def window_days(mag: Column) -> Column:
    """Return the number of days that an event's window extends both before and after it."""
    return F.pow(
        10.0, when(mag < 6.5, 0.5409 * mag - 0.547).otherwise(0.032 * mag + 2.7389)
    )


def decluster(events: DataFrame) -> DataFrame:
    """Return each event's ``role`` and the strongest mainshock whose window contains it."""
    points = _with_windows(events)
    mainshock = col("claim")
    delay_ms = (col("time_ms") - mainshock["time_ms"]).alias("delay_ms")
    mainshock_summary = struct(
        *[mainshock[name].alias(name) for name in _RANK_COLUMNS], delay_ms
    )
    matches = _with_covering_mainshock(points, _find_mainshocks(points))
    best_matches = matches.groupBy("id").agg(F.min(mainshock_summary).alias("claim"))
    role = (
        when(col("claim.id") == col("id"), "mainshock")
        .when(col("claim.delay_ms") < 0, "foreshock")
        .otherwise("aftershock")
    )
    return best_matches.select(
        "id", role.alias("role"), col("claim.id").alias("mainshock_id")
    )


def filter_mainshocks(events: DataFrame) -> DataFrame:
    """Return the rows of ``events`` that ``decluster`` classifies as mainshocks."""
    ids = save(
        _find_mainshocks(_with_windows(events)).select("id"), id_bytes=key_bytes("id")
    )
    return events.join(
        broadcast_if_small(ids.frame, ids.metrics["id_bytes"]), "id", "left_semi"
    )


def _with_windows(events: DataFrame) -> MaterializedResult:
    mag = col("mag")
    points = locate(events.where(mag.between(*MAGNITUDE_RANGE))).withColumns(
        {
            "weakness": -mag,
            "reach_km": window_km(mag),
            "reach_chord2": km_to_squared_chord(window_km(mag)),
            "reach_ms": floor(window_days(mag) * DAY_MS),
        }
    )
    return save(points)


def _find_mainshocks(still_open: MaterializedResult) -> DataFrame:
    mainshock_dfs = [still_open.frame.limit(0)]
    batch_size = FIRST_PASS_EVENTS
    while still_open.rows:
        mainshock_dfs.append(
            save(_certain_mainshocks(_select_strongest(still_open, batch_size))).frame
        )
        still_open = save(
            _with_covering_mainshock(still_open, mainshock_dfs[-1])
            .where(isnull("claim"))
            .drop("claim")
        )
        batch_size = min(batch_size * GROWTH, still_open.rows)
    return reduce(DataFrame.unionByName, mainshock_dfs)


def _select_strongest(points: MaterializedResult, count: int) -> DataFrame:
    """Return approximately the top ``count`` points by magnitude, including ties."""
    if count >= points.rows:
        return points.frame
    fraction = count / points.rows
    [threshold] = points.frame.approxQuantile(
        "weakness", [fraction], max(fraction / 10, 1e-4)
    )
    return points.frame.where(col("weakness") <= threshold)


def _with_covering_mainshock(
    points: MaterializedResult, mainshocks: DataFrame
) -> DataFrame:
    """Add ``claim``, the top-ranked mainshock that outranks the point and whose window covers it.

    Mainshocks are at least a window apart, so few of their windows overlap any one grid cell,
    regardless of catalog density. A mainshock matches itself.
    """
    time_ms = col("time_ms")
    reach_ms = col("reach_ms")
    window_cells = _GRID.reached(
        mainshocks, col("reach_km"), time_ms - reach_ms, time_ms + reach_ms
    )
    sorted_windows = sort_array(
        collect_list(struct(*_RANK_COLUMNS, *AXES, "reach_chord2", reach_ms))
    )
    cells = save(
        window_cells.groupBy(*_GRID.keys).agg(sorted_windows.alias("windows")),
        windows=coalesce(F.sum(size("windows")), lit(0)),
    )

    def covers_point(window: Column) -> Column:
        return (
            (F.abs(time_ms - window["time_ms"]) <= window["reach_ms"])
            & (
                squared_length(*[window[n] - col(n) for n in AXES])
                <= window["reach_chord2"]
            )
            & (
                struct(*[window[n].alias(n) for n in _RANK_COLUMNS])
                <= struct(*_RANK_COLUMNS)
            )
        )

    size_hints = {
        "rows": points.rows,
        "other_bytes": cells.metrics["windows"] * _BYTES_PER_WINDOW,
    }
    joined = join_skewed(
        _GRID.home(points.frame), cells.frame, _GRID.keys, "left", **size_hints
    )
    return joined.select(
        *points.frame.columns, get(F.filter("windows", covers_point), 0).alias("claim")
    )


def _box_dimensions(size_km: float, duration_ms: int) -> dict[str, float]:
    """Return a box's side lengths in the units of each dimension."""
    return dict(
        zip(_DIMENSIONS, [size_km / EARTH_RADIUS_KM] * len(AXES) + [duration_ms])
    )


def _summarize_micro_cells(points: DataFrame) -> DataFrame:
    """Return each micro-cell's strongest event, with the extent of the other events and windows.

    Measured from the strongest event, the others lie within ``spread`` (a chord length) and
    ``spread_ms``. Their windows lie within ``shadow`` and ``shadow_ms``, the influence region.
    """
    cell_keys = [
        floor(col(name) / side)
        for name, side in _box_dimensions(SPECK_KM, SPECK_MS).items()
    ]
    other_columns = [name for name in points.columns if name not in _RANK_COLUMNS]
    micro_cells = points.groupBy(*cell_keys).agg(
        F.min(struct(*_RANK_COLUMNS, *other_columns)).alias("leader"),
        F.max("reach_ms").alias("longest_ms"),
        struct(*[F.min(name).alias(name) for name in _DIMENSIONS]).alias("low"),
        struct(*[F.max(name).alias(name) for name in _DIMENSIONS]).alias("high"),
    )
    strongest, low, high = map(col, ("leader", "low", "high"))
    *extents, spread_ms = [
        greatest(strongest[n] - low[n], high[n] - strongest[n]) for n in _DIMENSIONS
    ]
    spread = sqrt(squared_length(*extents))
    # Add an epsilon so that rounding error cannot make an uncertain case appear certain.
    spread = when(spread > 0, spread + 1e-12).otherwise(0.0)
    return micro_cells.select(
        "leader.*",
        spread.alias("spread"),
        spread_ms.alias("spread_ms"),
        (spread + sqrt("leader.reach_chord2") + 1e-12).alias("shadow"),
        (spread_ms + col("longest_ms")).alias("shadow_ms"),
    )


def _certain_mainshocks(still_open: DataFrame) -> DataFrame:
    """Return the unresolved events that can be confirmed as mainshocks within their own tile.

    Each tile receives its own micro-cells, plus replicas (``is_guest``) of those whose influence
    region overlaps the tile or its margin. A replica beyond the margin is flagged ``is_exposed``,
    because it could fall in the window of an event that the tile did not receive.
    """
    tiled = _summarize_micro_cells(still_open)
    is_replica = lit(False)
    is_outside_margin = lit(False)
    margins = _box_dimensions(TILE_MARGIN_KM, TILE_MARGIN_MS)
    for (name, side), tile in zip(
        _box_dimensions(TILE_KM, TILE_MS).items(), _TILE_COLUMNS
    ):
        position = col(name) / side
        margin = margins[name] / side
        halo = margin + col("shadow" if name in AXES else "shadow_ms") / side
        tile_indices = sequence(floor(position - halo), floor(position + halo))
        tiled = tiled.withColumn(tile, explode(tile_indices))
        is_replica |= floor(position) != col(tile)
        is_outside_margin |= ~(position - col(tile)).between(-margin, 1 + margin)
    tiled = tiled.withColumns({"is_guest": is_replica, "is_exposed": is_outside_margin})
    columns = still_open.columns

    def find_tile_mainshocks(tile: pd.DataFrame) -> pd.DataFrame:
        mainshocks = _sweep(tile)
        return mainshocks.loc[~mainshocks["is_guest"], columns]

    register_pickle_by_value()
    repartitioned = tiled.repartition(shuffle_width(tiled.sparkSession), *_TILE_COLUMNS)
    tile_window = Window.partitionBy(*_TILE_COLUMNS)
    rank = row_number().over(tile_window.orderBy(*_RANK_COLUMNS))
    ranked = repartitioned.withColumns(
        {"rank": rank, "only_guests": every("is_guest").over(tile_window)}
    )
    strongest = ranked.where((col("rank") <= TILE_SPECKS) & ~col("only_guests"))
    return strongest.groupBy(*_TILE_COLUMNS).applyInPandas(
        find_tile_mainshocks, still_open.schema
    )


def _sweep(tile: pd.DataFrame) -> pd.DataFrame:
    """Scan a tile's micro-cells in rank order and return those with a confirmed mainshock on top.

    A micro-cell that is outside the margin, or only partly covered by a window, may or may not
    contain a mainshock. This uncertainty propagates to every micro-cell in its influence region.
    """
    # Sort along the longest axis so each influence region's candidates form one short slice.
    axis = AXES[np.argmax(tile[list(AXES)].to_numpy().std(axis=0))]
    tile = tile.sort_values(axis, ignore_index=True)

    def to_arrays(*names: str) -> list[np.ndarray]:
        return [tile[name].to_numpy(copy=True) for name in names]

    axis_coords, x, y, z, time_ms, is_uncertain = to_arrays(
        axis, *_DIMENSIONS, "is_exposed"
    )
    reach_chord2, spread, influence_radius = to_arrays(
        "reach_chord2", "spread", "shadow"
    )
    reach_ms, spread_ms, influence_ms = to_arrays("reach_ms", "spread_ms", "shadow_ms")
    starts, ends = np.searchsorted(
        axis_coords, [axis_coords - influence_radius, axis_coords + influence_radius]
    )

    is_covered, is_mainshock = np.zeros((2, len(tile)), dtype=bool)
    for cell in tile[_RANK_COLUMNS].sort_values(_RANK_COLUMNS).index:
        if is_covered[cell]:
            continue
        delays = np.abs(time_ms[starts[cell] : ends[cell]] - time_ms[cell])
        in_time_range = delays <= influence_ms[cell]
        neighbors = starts[cell] + np.flatnonzero(in_time_range)
        delays = delays[in_time_range]
        dx = x[neighbors] - x[cell]
        dy = y[neighbors] - y[cell]
        dz = z[neighbors] - z[cell]
        chord2 = dx * dx + dy * dy + dz * dz
        if is_uncertain[cell]:
            is_uncertain[neighbors[chord2 <= influence_radius[cell] ** 2]] = True
            continue
        is_mainshock[cell] = True
        is_uncertain[
            neighbors[(chord2 <= reach_chord2[cell]) & (delays <= reach_ms[cell])]
        ] = True
        max_chord2 = chord2 + spread[neighbors] * (
            2 * np.sqrt(chord2) + spread[neighbors]
        )
        is_inside = (max_chord2 <= reach_chord2[cell]) & (
            delays + spread_ms[neighbors] <= reach_ms[cell]
        )
        is_covered[neighbors[is_inside]] = True
    return tile[is_mainshock]
