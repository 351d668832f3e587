"""Mix sources by temperature, with DataFrame operations only.

A source with the share ``p`` of all tokens gets a weight in proportion to ``p ** exponent``. The
exponent 1 keeps the natural mix, and 0 gives all sources the same weight. Each source then fills
its part of the token budget from blocks of its documents, taken in a new random order in every
epoch, so no document is used again before all others of its source have been.
"""

from __future__ import annotations

import logging
import math
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from tremorlake.llm.frames import ROW_BYTES, nest_columns, unnest_columns
from tremorlake.llm.text import null_to_empty, split_words
from tremorlake.operators.running import sum_before, with_running_aggregates
from tremorlake.operators.skew import broadcast_if_small, join_skewed, key_bytes
from tremorlake.scratch import MaterializedResult, save

log = logging.getLogger(__name__)

# One job weighs the sources for every midpoint that so many steps of the bisection could ask for.
_STEPS_PER_JOB = 7
_JOBS = 3
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MixTarget:
    """What a mix should achieve.

    ``entropy`` is that of the source weights, as a share of the entropy of equal weights. No source
    is read more than ``max_epochs`` times, even if the entropy then falls short. The default of
    ``budget_tokens`` is the size of the corpus.
    """

    entropy: float = 0.995
    max_epochs: float = 4.0
    budget_tokens: int | None = None

    def __post_init__(self) -> None:
        if (
            not 0 <= self.entropy <= 1
            or self.max_epochs <= 0
            or (self.budget_tokens or 0) < 0
        ):
            raise ValueError(f"{self} is out of range")


@dataclass(frozen=True)
class Mix:
    """The chosen ``exponent``, the plan per source, and the documents that realise it.

    ``sources`` has ``source``, ``tokens``, ``weight``, ``budget`` and ``epochs``.
    """

    exponent: float
    sources: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    *,
    tokens: Column | None = None,
    block_tokens: int = 2**16,
    seed: int = 0,
) -> Mix:
    """Draw a mix from ``docs``, which has ``doc_id``, ``text`` and ``source``.

    A document comes once per use, with ``epoch`` (from 0), ``n_tokens`` and ``position``; input
    columns of those names are replaced. ``position`` is the share of its source's budget that comes
    before it, so sorting by it interleaves the sources evenly. A source stops before the first
    document that would exceed its budget.

    ``tokens`` is the size of a row, by default its words and one end token. It counts as 1 if null
    or smaller, so null and empty texts are drawn like any other. Rows without a source form one
    source, and a repeated row is one more document. The mix depends on ``seed``, but not on the
    order or partitioning of the rows.
    """
    size = F.size(split_words("text")) + 1 if tokens is None else tokens
    rows = nest_columns(
        docs,
        key=null_to_empty(concat(lit("="), col("source").cast("string"))),
        lot=xxhash64(lit(seed), "doc_id", "text"),
        size=greatest(size.cast("long"), lit(1)),
    )
    sizes = save(rows.drop("row"))
    sources = save(
        sizes.frame.groupBy("key").agg(F.sum("size").alias("tokens")),
        total=coalesce(F.sum("tokens"), lit(0)),
        key_bytes=key_bytes("key"),
    )
    budget = (
        sources.metrics["total"]
        if target.budget_tokens is None
        else target.budget_tokens
    )
    exponent, scale = (
        _bisect_exponent(sources, target, budget) if sources.rows else (1.0, 1.0)
    )
    log.info(
        "mixing %d sources to %d tokens with exponent %.4f",
        sources.rows,
        budget,
        exponent,
    )
    weight = F.pow("tokens", exponent) / scale
    plan = sources.frame.withColumns(
        {"weight": weight, "budget": F.round(weight * budget).cast("long")}
    )

    def in_blocks(frame: DataFrame) -> DataFrame:
        plan_bytes = sources.metrics["key_bytes"] + sources.rows * ROW_BYTES
        planned = join_skewed(
            frame,
            plan,
            ["key"],
            rows=sizes.rows,
            other_bytes=plan_bytes,
            deal_by=["lot"],
        )
        return planned.withColumn(
            "block", pmod("lot", ceil(col("tokens") / block_tokens))
        )

    draws = _sample_blocks(in_blocks(sizes.frame), seed)
    report = plan.select(
        when(col("key") != "", substr("key", lit(2))).alias("source"),
        "tokens",
        "weight",
        "budget",
        (col("budget") / col("tokens")).alias("epochs"),
    )
    return Mix(exponent, report, _select_documents(in_blocks(rows), draws))


def _bisect_exponent(
    sources: MaterializedResult, target: MixTarget, budget: int
) -> tuple[float, float]:
    """The exponent, and the sum of the token counts raised to it.

    Entropy and repetition both fall as the exponent rises. The answer is the least exponent at
    which neither is above its target, or 1 if the natural mix is already diverse enough.
    """
    if budget > target.max_epochs * sources.metrics["total"]:
        raise ValueError(
            f"{target.max_epochs} epochs of the corpus do not fill {budget} tokens"
        )
    power = F.pow("tokens", "exponent")
    scale = F.sum(power)
    entropy = F.log(scale) - F.sum(power * F.log(power)) / scale
    epochs = F.max(power / col("tokens")) * budget / scale
    is_enough = (
        entropy <= target.entropy * math.log(sources.rows) + _ROUNDING_TOLERANCE
    ) & (epochs <= target.max_epochs + _ROUNDING_TOLERANCE)

    low, high, steps = 0.0, 1.0, 2**_STEPS_PER_JOB
    for _ in range(_JOBS):
        trials = (
            sources.frame.withColumn("step", explode(sequence(lit(0), lit(steps))))
            .withColumn("exponent", low + (high - low) * col("step") / steps)
            .groupBy("exponent")
            .agg(scale.alias("scale"), is_enough.alias("is_enough"))
        )
        tried = sorted(trials.collect())
        first = bisect_left(tried, True, hi=steps, key=lambda trial: trial.is_enough)
        if first == 0 or not tried[first].is_enough:
            break
        low = tried[first - 1].exponent
        high = tried[first].exponent
    return tried[first].exponent, tried[first].scale


def _sample_blocks(sizes: DataFrame, seed: int) -> DataFrame:
    """Per block that is used: its ``draws``, each an epoch and the tokens drawn before it."""
    last_epoch = greatest(ceil(col("budget") / col("tokens")) - 1, lit(0))
    visits = save(
        sizes.groupBy("key", "tokens", "budget", "block")
        .agg(F.sum("size").alias("size"))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch.cast("int"))))
        .withColumn("turn", xxhash64(lit(seed), "key", "epoch", "block"))
    )
    ordered = with_running_aggregates(
        visits.frame,
        ["key"],
        ["epoch", "turn", "block"],
        rows=visits.rows,
        drawn=sum_before(col("size")),
    )
    draws = save(
        ordered.filter(col("drawn") < col("budget"))
        .groupBy("key", "block")
        .agg(collect_list(struct("epoch", "drawn")).alias("draws")),
        key_bytes=key_bytes("key"),
    )
    return broadcast_if_small(
        draws.frame, draws.metrics["key_bytes"] + visits.rows * ROW_BYTES
    )


def _select_documents(rows: DataFrame, draws: DataFrame) -> DataFrame:
    """Each document once per draw of its block, as far as the budget reaches."""
    in_block = Window.partitionBy("key", "block").orderBy("lot", "size")
    reach = F.sum("size").over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    uses = rows.join(draws, ["key", "block"]).withColumn("reach", reach)
    end = col("drawn") + col("reach")
    return unnest_columns(
        uses.select("*", inline("draws")).filter(end <= col("budget")),
        epoch=col("epoch"),
        n_tokens=col("size"),
        position=(end - col("size")) / col("budget"),
    )
