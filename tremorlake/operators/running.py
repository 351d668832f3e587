"""Running aggregates over ordered groups of any size.

A window function sorts each group in one task, which fails when one place or one event holds a
third of a table. Here a hot group is cut into consecutive chunks at sampled points. Every chunk
runs its own window, and then takes in the totals of the chunks before or after it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tremorlake.operators.skew import fair_share, sample_for_group_sizes
from tremorlake.scratch import MaterializedResult, save


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly before, or strictly after, the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    after: bool = False

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        """The aggregate of ``value`` within one window partition."""
        # A frame that grows is evaluated in one pass and a frame that shrinks is not, so looking
        # ahead is done by looking back in reverse order.
        direction = desc if self.after else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


def sum_before(value: Column) -> RunningAggregate:
    """The sum over the earlier rows; 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def sum_after(value: Column) -> RunningAggregate:
    """The sum over the later rows; 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add, after=True)


def max_before(value: Column) -> RunningAggregate:
    """The greatest value of the earlier rows; null if there is none."""
    return RunningAggregate(value, F.max, greatest)


def min_before(value: Column) -> RunningAggregate:
    """The least value of the earlier rows; null if there is none."""
    return RunningAggregate(value, F.min, least)


def min_after(value: Column) -> RunningAggregate:
    """The least value of the later rows; null if there is none."""
    return RunningAggregate(value, F.min, least, after=True)


def with_running_aggregates(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    rows: int,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group of ``keys``, in ascending ``order``.

    ``order`` must tell the rows of a group apart. ``rows`` is the approximate size of ``frame``.
    A large frame is read up to three times, so it should be a scan or a saved result.
    """
    share = fair_share(frame.sparkSession, rows)
    # Within structs nulls are equal, so a null key is cut like any other.
    grouped = frame.withColumn("_group", struct(*keys))
    cuts = _chunk_boundaries(grouped, order, share) if share else None
    if cuts is None or not cuts.rows:
        return frame.withColumns(
            {
                name: running.combine(
                    running.over(running.value, keys, order), lit(None)
                )
                for name, running in columns.items()
            }
        )

    chunk = ["_group", "_chunk"]
    most_cuts = cuts.metrics["longest"]
    totals = (
        _with_chunk(grouped.join(broadcast(cuts.frame), "_group"), order, most_cuts)
        .groupBy(*chunk)
        .agg(
            *[
                running.aggregate(running.value).alias(name)
                for name, running in columns.items()
            ]
        )
    )
    carried = totals.select(
        *chunk,
        *[
            running.over(col(name), ["_group"], ["_chunk"]).alias(f"_carried_{name}")
            for name, running in columns.items()
        ],
    )
    every_row = grouped.join(broadcast(cuts.frame), "_group", "left")
    local = _with_chunk(every_row, order, most_cuts).withColumns(
        {
            name: running.over(running.value, chunk, order)
            for name, running in columns.items()
        }
    )
    return local.join(broadcast(carried), chunk, "left").select(
        *frame.columns,
        *[
            running.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, running in columns.items()
        ],
    )


def _chunk_boundaries(
    frame: DataFrame, order: Sequence[str], share: int
) -> MaterializedResult:
    """For each group above ``share`` rows, the sorted positions at which a new chunk begins.

    There is one cut per share, so ``skew.MAX_PIECES`` bounds the cuts of all groups together.
    """
    positions = frame.select("_group", struct(*order).alias("_position"))
    sample, per_share = sample_for_group_sizes(positions, share)
    place = row_number().over(Window.partitionBy("_group").orderBy("_position"))
    cuts = (
        sample.withColumn("_place", place)
        .filter(col("_place") % per_share == 0)
        .groupBy("_group")
        .agg(sort_array(collect_list("_position")).alias("_cuts"))
    )
    return save(cuts, longest=F.max(size("_cuts")))


def _with_chunk(rows: DataFrame, order: Sequence[str], most_cuts: int) -> DataFrame:
    """Replace ``_cuts`` by ``_chunk``, the number of cuts up to the row, by binary search."""
    rows = rows.withColumns({"_position": struct(*order), "_chunk": lit(0)})
    for bit in reversed(range(most_cuts.bit_length())):
        further = col("_chunk") + 2**bit
        is_passed = get("_cuts", further - 1) <= col("_position")
        rows = rows.withColumn(
            "_chunk", when(is_passed, further).otherwise(col("_chunk"))
        )
    # The optimizer expands a join key into all the steps that made it, which triples it at each
    # step. It does not look behind a generator.
    return rows.drop("_cuts", "_position").withColumn(
        "_chunk", explode(array("_chunk"))
    )
