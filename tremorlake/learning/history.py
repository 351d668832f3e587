"""Aggregate each event's history: the potency of earlier events by distance, delay and class.

An event has one *time point* for its occurrence and one for each delay threshold it crosses. The
catalog is range-partitioned into *time slices* (the ``slab`` column), each with a bounded number of
time points. A single task computes the contributions from within a slice, and a cumulative sum of
per-cell slice totals adds those from all earlier slices. Each event is therefore shuffled as a few
narrow rows, and its wide history vector is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, xxhash64

from tremorlake.operators.proximity import Grid
from tremorlake.scratch import MaterializedResult, save
from tremorlake.session import defaulting, register_pickle_by_value, shuffle_width

# Target number of time points (events and delay crossings) per slice, and of slices per task.
TIME_POINTS_PER_SLICE = 500_000
_SLICES_PER_TASK = 2

# Salt buckets: time points in the same millisecond can be split across this many slices.
_NUM_BUCKETS = 256

_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class HistoryBins:
    """History bins by radius (``reaches_km`` plus a global bin), delay and magnitude class."""

    reaches_km: tuple[float, ...]
    delays_ms: tuple[int, ...]
    classes: int

    @property
    def shape(self) -> tuple[int, int, int]:
        """The number of radius bins, delay bins and magnitude classes."""
        return len(self.reaches_km) + 1, len(self.delays_ms), self.classes

    def unpack(self, history: pa.Array) -> np.ndarray:
        """Decode binary histories into a potency matrix with a row per event and column per bin."""
        num_bins = math.prod(self.shape)
        packed = history.cast(pa.binary(8 * num_bins))
        values = np.frombuffer(
            packed.buffers()[1], np.int64, (packed.offset + len(history)) * num_bins
        )
        return values.reshape(-1, num_bins)[packed.offset :].astype(float)


def aggregate_history(
    bins: HistoryBins, points: MaterializedResult
) -> MaterializedResult:
    """Return each point's ``id``, ``cell`` and packed history (``past``).

    Decode the history with ``HistoryBins.unpack``. Input points must also have ``time_ms``, a
    position, a ``mag_class`` and an integer ``potency``.
    """
    register_pickle_by_value()
    spark = points.frame.sparkSession
    num_slices = math.ceil(
        points.rows * len(_sort_key_offsets(bins)) / TIME_POINTS_PER_SLICE
    )
    num_partitions = max(shuffle_width(spark), num_slices // _SLICES_PER_TASK)
    sliced = _assign_time_slices(bins, points.frame, num_slices)

    def group_by_slice(df: DataFrame) -> GroupedData:
        return df.repartition(num_partitions, "slab").groupBy("slab")

    totals = group_by_slice(sliced.drop("id", "cell", "time_ms")).applyInArrow(
        lambda time_slice: _sum_potency_by_cell(bins, time_slice),
        "slab long, reach long, place long, is_home boolean, gained array<long>",
    )
    prior_totals = _sum_prior_slices(
        bins, totals.repartition(num_partitions, "reach", "place")
    )
    histories = (
        group_by_slice(sliced)
        .cogroup(group_by_slice(prior_totals))
        .applyInArrow(
            lambda time_slice, prior: _compute_slice_history(bins, time_slice, prior),
            "id string, cell long, past binary",
        )
    )
    with defaulting(spark, _COMPRESSION_CONF):
        return save(histories)


def _sort_key_offsets(bins: HistoryBins) -> list[int]:
    """Return the offsets from ``_order`` of each delay crossing, followed by the event's own.

    Within a millisecond, all delay crossings sort before all events.
    """
    return [*[2 * delay * _NUM_BUCKETS for delay in bins.delays_ms], _NUM_BUCKETS]


def _assign_time_slices(
    bins: HistoryBins, points: DataFrame, num_slices: int
) -> DataFrame:
    """Emit each event once per slice (``slab``) that contains any of its time points.

    ``roles`` is a bitmask of the time points that fall in that slice.
    """
    offsets = _sort_key_offsets(bins)
    sort_key = col("time_ms") * (2 * _NUM_BUCKETS) + pmod(
        xxhash64("id"), lit(_NUM_BUCKETS)
    )
    boundaries = np.zeros(0, np.int64)
    if num_slices > 1:
        time_points = points.select(
            explode(array(*[sort_key + n for n in offsets])).alias("at")
        )
        quantiles = [n / num_slices for n in range(1, num_slices)]
        boundaries = np.array(
            time_points.approxQuantile("at", quantiles, 0.1 / num_slices), np.int64
        )

    def assign_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = 1 << np.arange(len(offsets))
        for batch in batches:
            all_slice_ids = np.searchsorted(
                boundaries, batch["_order"].to_numpy()[:, None] + offsets
            )
            for bit, slice_ids in zip(bits, all_slice_ids.T):
                roles = (all_slice_ids == slice_ids[:, None]) @ bits
                columns = {name: batch[name] for name in batch.schema.names[:-1]}
                if bit != bits[-1]:
                    columns |= {
                        n: pa.nulls(len(slice_ids), columns[n].type)
                        for n in ("id", "cell")
                    }
                assigned = pa.record_batch(
                    {**columns, "slab": slice_ids, "roles": roles}
                )
                yield assigned.filter(roles < 2 * bit)

    schema = f"{points.schema.toNullable().toDDL()}, slab long, roles long"
    return points.withColumn("_order", sort_key).mapInArrow(assign_slices, schema)


def _iter_cell_neighbors(
    bins: HistoryBins, time_slice: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each radius, yield the cell containing each row and the (row, cell) pairs in range."""
    position = time_slice["latitude"].to_numpy(), time_slice["longitude"].to_numpy()
    for radius_km in bins.reaches_km:
        grid = Grid(2 * radius_km)
        yield grid.home_cells(*position), *grid.reached_cells(*position, radius_km)
    global_cells = np.zeros(len(time_slice), np.int64)
    yield global_cells, np.arange(len(time_slice)), global_cells


def _sum_potency_by_cell(bins: HistoryBins, time_slice: pa.Table) -> pa.Table:
    """Sum a slice's potency per cell as ``gained``; ``is_home`` flags the cells of its events."""
    _, num_delays, num_classes = bins.shape
    roles, mag_class, potency = (
        time_slice[n].to_numpy() for n in ("roles", "mag_class", "potency")
    )
    tables = []
    for radius_idx, (home_cells, rows, cells) in enumerate(
        _iter_cell_neighbors(bins, time_slice)
    ):
        cell_ids, cell_idx = np.unique(cells, return_inverse=True)
        totals = np.zeros(len(cell_ids) * num_delays * num_classes, np.int64)
        pair_roles = roles[rows]
        for delay_idx in range(num_delays):
            crossings = np.flatnonzero(pair_roles & (1 << delay_idx))
            bin_idx = (
                cell_idx[crossings] * num_delays + delay_idx
            ) * num_classes + mag_class[rows[crossings]]
            np.add.at(totals, bin_idx, potency[rows[crossings]])
        offsets = np.arange(len(cell_ids) + 1) * num_delays * num_classes
        columns = {
            "slab": np.full(len(cell_ids), time_slice["slab"][0].as_py()),
            "reach": np.full(len(cell_ids), radius_idx),
            "place": cell_ids,
            "is_home": np.isin(
                cell_ids, np.unique(home_cells[roles >> num_delays > 0]), True
            ),
            "gained": pa.ListArray.from_arrays(offsets, totals),
        }
        tables.append(pa.table(columns))
    return _rechunk(pa.concat_tables(tables))


def _sum_prior_slices(bins: HistoryBins, totals: DataFrame) -> DataFrame:
    """For each cell with an event in a slice, sum the totals of all prior slices as ``earlier``."""
    cell_window = Window.partitionBy("reach", "place").orderBy("slab")
    running_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bin_totals = [col("gained")[n] for n in range(len(bins.delays_ms) * bins.classes)]
    prior_totals = array(
        *[F.sum(total).over(running_window) - total for total in bin_totals]
    )
    return (
        totals.withColumn("earlier", prior_totals)
        .filter("is_home")
        .drop("is_home", "gained")
    )


def _compute_slice_history(
    bins: HistoryBins, time_slice: pa.Table, prior_totals: pa.Table
) -> pa.Table:
    """Compute the packed history of each event that occurs in the slice."""
    _, num_delays, num_classes = bins.shape
    time_slice, num_rows = time_slice.sort_by("time_ms"), len(time_slice)
    names = ("time_ms", "roles", "mag_class", "potency")
    time_ms, roles, mag_class, potency = (time_slice[name].to_numpy() for name in names)
    # Nearby events have similar histories, so sorting by cell improves compression.
    event_rows = np.flatnonzero(roles >> num_delays)
    event_rows = event_rows[
        np.argsort(time_slice["cell"].take(event_rows).to_numpy(), kind="stable")
    ]
    delay_cutoffs = [
        np.searchsorted(time_ms, time_ms[event_rows] - ms, "right")
        for ms in bins.delays_ms
    ]

    history = np.zeros((len(event_rows), *bins.shape), np.int64)
    for radius_idx, (home_cells, rows, cells) in enumerate(
        _iter_cell_neighbors(bins, time_slice) if len(event_rows) else ()
    ):
        prior = prior_totals.filter(
            pc.equal(prior_totals["reach"], radius_idx)
        ).sort_by("place")
        cell_ids = prior["place"].combine_chunks()
        home_idx = np.searchsorted(cell_ids.to_numpy(), home_cells[event_rows])
        cumulative = (
            pc.list_flatten(prior["earlier"])
            .to_numpy()
            .reshape(-1, num_delays, num_classes)[home_idx]
        )

        cell_idx = (
            pc.index_in(cells, cell_ids).fill_null(-1).to_numpy().astype(np.int64)
        )
        pair_keys = np.sort((cell_idx * num_rows + rows)[cell_idx >= 0])
        rows = pair_keys % num_rows
        pair_roles = roles[rows]
        for delay_idx in range(num_delays):
            crossings = np.flatnonzero(pair_roles & (1 << delay_idx))
            prefix_sums = np.zeros((len(crossings) + 1, num_classes), np.int64)
            prefix_sums[np.arange(len(crossings)) + 1, mag_class[rows[crossings]]] = (
                potency[rows[crossings]]
            )
            np.cumsum(prefix_sums, axis=0, out=prefix_sums)
            bounds = home_idx * num_rows, home_idx * num_rows + delay_cutoffs[delay_idx]
            start, end = np.searchsorted(pair_keys[crossings], bounds)
            cumulative[:, delay_idx] += prefix_sums[end] - prefix_sums[start]
        history[:, radius_idx] = -np.diff(cumulative, axis=1, append=0)

    packed_type = pa.binary(8 * math.prod(bins.shape))
    packed = pa.Array.from_buffers(
        packed_type, len(event_rows), [None, pa.py_buffer(history.ravel())]
    )
    events = time_slice.select(["id", "cell"]).take(event_rows)
    return _rechunk(events.append_column("past", packed.cast(pa.binary())))


def _rechunk(table: pa.Table) -> pa.Table:
    """Split the table into small record batches, since Spark loads a whole batch at once."""
    return pa.Table.from_batches(table.to_batches(max_chunksize=10_000), table.schema)
