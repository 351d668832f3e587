"""Aggregate the smaller events (companions) around each strong event without a full pairwise join.

In a dense sequence, the number of (strong event, companion) pairs is quadratic in the catalog size.
Companions are therefore pre-aggregated into bounding boxes over space, time and magnitude. A box
fully inside a strong event's window contributes its aggregates, and one fully outside is pruned.
A box that crosses the window boundary is split along that dimension and reclassified. Once it is
cheap enough to do so, the remaining boundary boxes are resolved by comparing individual events.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    struct,
    when,
)

from tremorlake.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    km_to_squared_chord,
    squared_length,
)
from tremorlake.operators.proximity import Grid, delay_ms, pair_up, within_km
from tremorlake.operators.skew import prefilter_by_key
from tremorlake.scratch import MaterializedResult, save

# Boxes with at most this many events are never split.
SMALL_BOX = 1024

# Stop splitting once the large boundary boxes need at most this many comparisons per catalog event.
COMPARISONS_PER_EVENT = 64

_BOUNDS = ("time_ms", "mag", *AXES)
_SPLIT_KEY = ("parent", "edge")
_SLOT_MS = 2**28

# A box's log delays are approximated by a Taylor series around the midpoint of its time slot. This
# maximum slot-to-delay ratio and number of terms keep the error below 1e-9 per event.
_MAX_SLOT_SHARE, _TAYLOR_TERMS = 1 / 4, 8


class _SplitDepth(NamedTuple):
    """The number of times a box has been split in each dimension."""

    space: int = 0
    time: int = 0
    mag: int = 0

    def split(self, dimension: str) -> _SplitDepth:
        return self._replace(**{dimension: getattr(self, dimension) + 1})

    @property
    def slot_ms(self) -> float:
        return _SLOT_MS / 8**self.time


@dataclass(frozen=True)
class CompanionSearch:
    """Finds the smaller events within ``reach_km``, strictly before or after each strong event.

    If ``log_scale_ms`` is given, it also sums ln(1 + delay / scale); ``before_ms`` must then be 0.
    """

    strong_from: float
    reach_km: float
    before_ms: int
    after_ms: int
    log_scale_ms: float | None = None

    def parcels(
        self, strong_events: MaterializedResult, events: DataFrame
    ) -> DataFrame:
        """Return partial aggregates that cover each companion exactly once per strong event ``id``.

        Both inputs must come from ``locate``. Each row has ``is_later``, ``events``, ``max_mag``
        and, if ``log_scale_ms`` is set, ``log_delays``.
        """
        grid = Grid(self.reach_km, _SLOT_MS)
        time_ms = col("time_ms")
        time_range = time_ms - self.before_ms, time_ms + self.after_ms
        windows = grid.reached(strong_events.frame, self.reach_km, *time_range)
        indexed_events = grid.home(events)
        root_boxes = self._summarize(
            indexed_events.select("*", *self._placed(_SplitDepth())), *grid.keys
        )
        boxes = save(root_boxes, events=F.sum("events"))
        pairs = pair_up(windows, boxes.frame, grid.keys, boxes.rows)
        return self._refine(pairs, indexed_events, boxes.metrics["events"] or 0)

    def _refine(
        self, pairs: DataFrame, indexed_events: DataFrame, rows: int
    ) -> DataFrame:
        """Convert (strong event, box) pairs to partial aggregates, splitting boxes as needed."""
        is_splittable = isnotnull("edge") & (col("events") > SMALL_BOX)
        finalized_dfs: list[DataFrame] = []
        depths = {_SplitDepth()}
        while True:
            classified = save(
                self._classify(pairs),
                comparisons=F.sum(when(is_splittable, col("events").cast("double"))),
                splits=collect_set(when(is_splittable, struct("box.grain.*", "edge"))),
            )
            if (classified.metrics["comparisons"] or 0) <= COMPARISONS_PER_EVENT * rows:
                break
            finalized_dfs.append(classified.frame.filter(~is_splittable))
            splits = [
                (_SplitDepth(*depth), dimension)
                for *depth, dimension in classified.metrics["splits"]
            ]
            depths |= {depth.split(dimension) for depth, dimension in splits}
            parents = classified.frame.filter(is_splittable).withColumnRenamed(
                "box", "parent"
            )
            child_boxes = self._parts(indexed_events, parents, splits)
            pairs = pair_up(parents, child_boxes.hint("merge"), _SPLIT_KEY)

        leaf_pairs = reduce(DataFrame.union, finalized_dfs, classified.frame)
        boundary_pairs = leaf_pairs.filter(isnotnull("edge"))
        box_events = indexed_events.withColumn(
            "box", explode(array(*map(self._box, sorted(depths))))
        )
        box_events = prefilter_by_key(box_events, boundary_pairs, ["box"])
        event_matches = self._singles(
            pair_up(boundary_pairs, box_events, ["box"], rows * len(depths))
        )
        return (
            leaf_pairs.filter(isnull("edge"))
            .select(*event_matches.columns)
            .union(event_matches)
        )

    def _box(self, depth: _SplitDepth) -> Column:
        """Build the box key. Magnitudes below ``strong_from`` cross no boundary, so share a bin."""
        spatial_scale = (
            4**depth.space * EARTH_RADIUS_KM / self.reach_km if depth.space else 0
        )
        mag_bin = floor((col("mag") - self.strong_from) * 4.0**depth.mag)
        return struct(
            struct(*[lit(n).alias(name) for name, n in depth._asdict().items()]).alias(
                "grain"
            ),
            "_cell",
            floor(col("time_ms") / depth.slot_ms).alias("time"),
            greatest(mag_bin, lit(-1)).alias("mag"),
            *[floor(col(axis) * spatial_scale).alias(axis) for axis in AXES],
        )

    def _placed(self, depth: _SplitDepth) -> list[Column]:
        return [self._box(depth).alias("box"), lit(depth.slot_ms).alias("slot_ms")]

    def _parts(
        self,
        indexed_events: DataFrame,
        parents: DataFrame,
        splits: Iterable[tuple[_SplitDepth, str]],
    ) -> DataFrame:
        """Return the child boxes of each split, keyed by ``parent`` and ``edge``."""
        box_assignments = [
            struct(
                self._box(depth).alias("parent"),
                lit(dimension).alias("edge"),
                *self._placed(depth.split(dimension)),
            )
            for depth, dimension in splits
        ]
        box_events = indexed_events.select("*", inline(array(*box_assignments)))
        return self._summarize(
            prefilter_by_key(box_events, parents, _SPLIT_KEY), *_SPLIT_KEY
        )

    def _summarize(self, box_events: DataFrame, *keys: str) -> DataFrame:
        """Aggregate each box's count, bounds and power sums of offsets from the slot midpoint."""
        aggregates = [count("*").alias("events")]
        for name in _BOUNDS:
            aggregates += [
                F.min(name).alias(f"min_{name}"),
                F.max(name).alias(f"max_{name}"),
            ]
        if self.log_scale_ms:
            offset = (col("time_ms") - col("middle_ms")) / self.log_scale_ms
            power_sums = [F.sum(offset**power) for power in range(1, _TAYLOR_TERMS + 1)]
            aggregates.append(array(*power_sums).alias("powers"))
        with_midpoint = box_events.withColumn(
            "middle_ms", (col("box.time") + 0.5) * col("slot_ms")
        )
        return with_midpoint.groupBy(*keys, "box", "slot_ms", "middle_ms").agg(
            *aggregates
        )

    def _classify(self, pairs: DataFrame) -> DataFrame:
        """Prune boxes outside the window; set ``edge`` to the dimension that crosses it, if any."""
        min_delta, max_delta = (
            {
                name: col(f"other.{bound}_{name}") - col(f"origin.{name}")
                for name in _BOUNDS
            }
            for bound in ("min", "max")
        )
        min_delay = min_delta["time_ms"]
        max_delay = max_delta["time_ms"]
        min_chord2 = squared_length(
            *[greatest(min_delta[axis], -max_delta[axis], lit(0)) for axis in AXES]
        )
        max_chord2 = squared_length(
            *[greatest(-min_delta[axis], max_delta[axis]) for axis in AXES]
        )
        radius_chord2 = km_to_squared_chord(self.reach_km)

        overlaps = (
            (min_delay <= self.after_ms)
            & (max_delay >= -self.before_ms)
            & ((min_delay < 0) | (max_delay > 0))
        )
        is_later = (min_delay > 0) & (max_delay <= self.after_ms)
        in_time_window = is_later | ((min_delay >= -self.before_ms) & (max_delay < 0))
        measures = [is_later.alias("is_later"), "other.events", "other.max_mag"]
        if self.log_scale_ms:
            log_arg = (
                1 + (col("other.middle_ms") - col("origin.time_ms")) / self.log_scale_ms
            )
            in_time_window &= col("other.slot_ms") <= log_arg * (
                self.log_scale_ms * _MAX_SLOT_SHARE
            )
            taylor_sum = col("other.events") * log(log_arg) - sum(
                col("other.powers")[power - 1] / (power * (-log_arg) ** power)
                for power in range(1, _TAYLOR_TERMS + 1)
            )
            measures.append(when(in_time_window, taylor_sum).alias("log_delays"))

        split_dimension = (
            when(max_chord2 > radius_chord2, "space")
            .when(~in_time_window, "time")
            .when(max_delta["mag"] >= 0, "mag")
        )
        return pairs.filter(
            (min_chord2 <= radius_chord2) & overlaps & (min_delta["mag"] < 0)
        ).select(
            *[f"origin.{name}" for name in ("id", *_BOUNDS)],
            "other.box",
            split_dimension.alias("edge"),
            *measures,
        )

    def _singles(self, pairs: DataFrame) -> DataFrame:
        """Filter (strong event, event) pairs to companions, each as a single-event aggregate."""
        measures = [
            (delay_ms() > 0).alias("is_later"),
            lit(1).alias("events"),
            col("other.mag").alias("max_mag"),
        ]
        if self.log_scale_ms:
            measures.append(log1p(delay_ms() / self.log_scale_ms).alias("log_delays"))
        return (
            pairs.filter(
                delay_ms().between(-self.before_ms, self.after_ms) & (delay_ms() != 0)
            )
            .filter((col("other.mag") < col("origin.mag")) & within_km(self.reach_km))
            .select("origin.id", *measures)
        )
