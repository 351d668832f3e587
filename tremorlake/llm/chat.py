r"""Format conversations as training windows with a loss mask, using only DataFrame operations.

A turn is written as ``<|role|>\ntext</s>\n``. A conversation that exceeds the token budget is split
into windows of whole turns. Each starts with the system turn and a limited history. The loss mask
covers only the assistant texts that are new in a window, so each is trained on exactly once.

Window boundaries come from prefix sums of token counts, so no step needs a whole conversation.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    left,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tremorlake.llm.text import null_to_empty
from tremorlake.operators.running import min_before, sum_before, with_running_aggregates

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"

# Control tokens of this chat template and of related ones that tokenizers recognize:
# <|  |>  <s>  </s>  <<SYS>>  <</SYS>>  [INST]  [/INST]. Each pattern is (first character, rest).
_CONTROL_TOKEN_PATTERNS = (
    (r"<", r"\||/?s>|/?SYS>>"),
    (r"\|", r">"),
    (r"\[", r"/?INST\]"),
)
_ESCAPE_PATTERN = "|".join(
    rf"{first}(?=\\*+(?:{rest}))" for first, rest in _CONTROL_TOKEN_PATTERNS
)
_UNESCAPE_PATTERN = "|".join(
    rf"(?<={first})\\(?=\\*+(?:{rest}))" for first, rest in _CONTROL_TOKEN_PATTERNS
)


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per four letters of a word, plus one per other non-space character."""
    return regexp_count(text, lit(r"\p{L}{1,4}|\S"))


@dataclass(frozen=True)
class TokenBudget:
    """Token limits for a window and the history within it, and the token counting function."""

    window_tokens: int = 2048
    history_tokens: int = 512
    count: Callable[[Column], Column] = estimate_tokens

    def __post_init__(self) -> None:
        if not 0 <= self.history_tokens < self.window_tokens:
            raise ValueError("the history must be shorter than the window")


def escape(text: Column) -> Column:
    r"""Escape control tokens by inserting a backslash: ``</s>`` becomes ``<\/s>``.

    An already escaped token gets one more backslash. All other text is unchanged.
    """
    return regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return regexp_replace(text, _UNESCAPE_PATTERN, "")


def format_windows(turns: DataFrame, budget: TokenBudget = TokenBudget()) -> DataFrame:
    """Return one row per training window of ``turns``, which has conv_id, turn, role and text.

    A window has ``conv_id``, ``first_turn`` (the number of turns covered by earlier windows),
    ``context_turns`` (the number of leading turns repeated from them), ``text``, ``loss_spans``
    (the 0-based ``start`` and the ``length`` of each target in code points), ``n_tokens`` and
    ``over_budget``. Turns are never truncated, so a window is over budget if the system turn and
    one other turn exceed it. The system turn is a conversation's first turn, if that has the role
    ``system``.

    A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Null turn numbers sort last, ties are broken by role and text, and duplicate rows count as
    separate turns. Other columns are ignored.
    """
    spans = _group_into_spans(_format_and_measure_turns(turns, budget), budget)
    windows = _add_history(spans, budget)

    system = col("system")
    window_turns = col("shown")
    n_system_turns = system.isNotNull().cast("int")
    is_first = col("first_turn") == n_system_turns
    n_tokens = _system_tokens() + _sum_tokens(window_turns)
    char_offset = (
        F.length(null_to_empty(system["piece"])) - get(window_turns, 0)["chars_before"]
    )

    def build_loss_span(turn: Column) -> Column:
        start = char_offset + turn["chars_before"] + turn["header_chars"]
        length = F.length(turn["piece"]) - turn["header_chars"] - len(TURN_END)
        return struct(start.cast("int").alias("start"), length.alias("length"))

    targets = F.filter("turns", lambda turn: turn["is_target"])
    return windows.withColumn("shown", concat("history", "turns")).select(
        "conv_id",
        when(is_first, 0).otherwise(col("first_turn")).alias("first_turn"),
        when(is_first, 0)
        .otherwise(n_system_turns + size("history"))
        .alias("context_turns"),
        concat_ws("", system["piece"], window_turns["piece"]).alias("text"),
        transform(targets, build_loss_span).alias("loss_spans"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.window_tokens).alias("over_budget"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of turns, each with unescaped ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(ROLE_START) + 1)), re.escape(ROLE_END), 2)
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(text, re.escape(TURN_END)), ""), parse_turn)


def conversation_digests(windows: DataFrame) -> DataFrame:
    r"""Compute counts and checksums per ``conv_id`` to reconcile windows with their source.

    ``n_turns`` and ``turns_sha256`` cover each turn once, as ``role\ntext\n``. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask. ``formatted_chars`` is the total
    length of all windows. Partial SHA-256 digests cannot be merged, so unlike formatting, this
    requires each conversation to fit in one row.
    """
    text = col("text")
    new_turns = F.filter(
        parse_turns(text), lambda _, index: index >= col("context_turns")
    )
    lines = transform(
        new_turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    targets = transform(
        "loss_spans",
        lambda span: unescape(substr(text, span["start"] + 1, span["length"])),
    )
    parsed = struct(
        "first_turn", lines.alias("lines"), array_join(targets, "").alias("loss")
    )
    conversations = windows.groupBy("conv_id").agg(
        sort_array(collect_list(parsed)).alias("read"),
        F.sum(F.length(text)).alias("formatted_chars"),
    )
    all_lines = flatten("read.lines")
    loss_text = array_join("read.loss", "")
    return conversations.select(
        "conv_id",
        size(all_lines).cast("long").alias("n_turns"),
        sha2(array_join(all_lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _format_and_measure_turns(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Format each turn as ``piece`` and add its index, running offsets and the ``system`` turn."""
    role = null_to_empty("role")
    text = null_to_empty("text")
    header = concat(lit(ROLE_START), escape(role), lit(ROLE_END))
    # Keep sort keys short: they are sampled and broadcast when a conversation is very long.
    sort_keys = [isnull("turn"), col("turn"), role, left(text, lit(64)), xxhash64(text)]
    formatted_turns = turns.select(
        "conv_id",
        struct(*[key.alias(f"key{i}") for i, key in enumerate(sort_keys)]).alias(
            "order"
        ),
        role.alias("role"),
        F.length(header).alias("header_chars"),
        concat(header, escape(text), lit(TURN_END)).alias("piece"),
    ).withColumn("tokens", greatest(budget.count(col("piece")).cast("long"), lit(1)))

    system_turn = when(col("role") == "system", struct("tokens", "piece"))
    first_turn_candidate = struct("order", system_turn.alias("system"))
    indexed_turns = with_running_aggregates(
        formatted_turns,
        ["conv_id"],
        ["order"],
        rows=turns.count(),
        index=sum_before(lit(1)),
        tokens_before=sum_before(col("tokens")),
        chars_before=sum_before(F.length("piece")),
        opener=min_before(first_turn_candidate),
    )
    return indexed_turns.withColumn(
        "system", coalesce("opener", first_turn_candidate)["system"]
    )


def _group_into_spans(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Group turns into spans, each holding the turns that are new in one window.

    ``capacity`` is the window budget minus the system turn. Window ``k`` covers the tokens from
    ``k * stride`` to ``k * stride + capacity``, and a turn is assigned to the first window that
    contains its end. A turn that starts before that window gets its own span.
    """
    capacity = greatest(budget.window_tokens - _system_tokens(), lit(1))
    overlap = least(lit(budget.history_tokens), floor(capacity / 2))
    stride = capacity - overlap
    start = col("tokens_before") - _system_tokens()
    window_idx = greatest(floor((start + col("tokens") - 1 - overlap) / stride), lit(0))

    # The system turn produces an empty span, so it gets a window even if no turn follows it.
    is_system = isnotnull("system") & (col("index") == 0)
    turn = struct(
        "index",
        "tokens",
        "tokens_before",
        "chars_before",
        "header_chars",
        (col("role") == "assistant").alias("is_target"),
        "piece",
    )
    standalone_key = when(start < window_idx * stride, col("index"))
    return turns.groupBy(
        "conv_id", window_idx.alias("window"), standalone_key.alias("alone")
    ).agg(
        F.min(col("index") + is_system.cast("int")).alias("first_turn"),
        F.max(col("index") + 1).alias("next_turn"),
        F.max(col("tokens_before") + col("tokens")).alias("end"),
        F.first("system").alias("system"),
        sort_array(collect_list(when(~is_system, turn))).alias("turns"),
    )


def _add_history(spans: DataFrame, budget: TokenBudget) -> DataFrame:
    """Add the previous span's trailing turns to each span as history, within the token budget."""

    def filter_turns_from(turns_col: str, min_offset: Column) -> Column:
        return F.filter(turns_col, lambda turn: turn["tokens_before"] >= min_offset)

    def build_segment(first_turn_col: str, is_new: bool, turns: Column) -> Column:
        names = ("first_turn", "is_new", "turns")
        values = (col(first_turn_col), lit(is_new), turns)
        return struct(*[value.alias(name) for name, value in zip(names, values)])

    tail = filter_turns_from("turns", col("end") - budget.history_tokens)
    segments = array(
        build_segment("first_turn", True, col("turns")),
        build_segment("next_turn", False, tail),
    )
    is_new = col("is_new")
    windows = (
        spans.select("conv_id", "system", "end", inline(segments))
        .groupBy("conv_id", "first_turn")
        .agg(
            F.max(is_new).alias("is_new"),
            F.max("end").alias("end"),
            F.first("system").alias("system"),
            flatten(collect_list(when(is_new, col("turns")))).alias("turns"),
            flatten(collect_list(when(~is_new, col("turns")))).alias("history"),
        )
    )
    history_start = col("end") + _system_tokens() - budget.window_tokens
    return windows.filter(is_new).withColumn(
        "history", filter_turns_from("history", history_start)
    )


def _system_tokens() -> Column:
    return coalesce("system.tokens", lit(0))


def _sum_tokens(turns: Column) -> Column:
    return aggregate(turns["tokens"], lit(0).cast("long"), lambda acc, x: acc + x)
