"""Test that chat windows respect token budgets and round-trip each turn once, on synthetic data."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import product

from pyspark.sql.functions import col, length, lit, regexp_count

from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.rows import get_physical_plan, collect_tuples
from tremorlake.llm import chat
from tremorlake.llm.chat import (
    TokenBudget,
    conversation_digests,
    format_windows,
    parse_turns,
)
from tremorlake.session import create_small_dataframe

COLUMNS = "conv_id long, turn long, role string, text string"
ROLES = ("user", "assistant")


def summarize_turns(turns: list[tuple]) -> tuple:
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript_sha256, loss_sha256 = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return len(turns), transcript_sha256, len(loss_text), loss_sha256


def test_windows_repeat_system_turn_and_mask_history(spark):
    roles = ["system", "user", "assistant", "user", "assistant"]
    rows = [
        (1, n, role, text)
        for n, (role, text) in enumerate(zip(roles, "S q. a r b".split()))
    ]
    budget = TokenBudget(
        4, 1, count=lambda text_col: regexp_count(text_col, lit(r"\.")) + 1
    )
    windows_df = format_windows(
        create_small_dataframe(spark, rows, COLUMNS), budget
    ).orderBy("first_turn")

    first_text = "<|system|>\nS</s>\n<|user|>\nq.</s>\n<|assistant|>\na</s>\n"
    second_text = "<|system|>\nS</s>\n<|assistant|>\na</s>\n<|user|>\nr</s>\n<|assistant|>\nb</s>\n"
    assert [tuple(row) for row in windows_df.collect()] == [
        (1, 0, 0, first_text, [(len(first_text) - 6, 1)], 4, False),
        (1, 3, 2, second_text, [(len(second_text) - 6, 1)], 4, False),
    ]
    assert not any(
        operator in get_physical_plan(windows_df)
        for operator in ("Python", "Arrow", "Pandas", "Join")
    )


def test_long_conversations_round_trip_within_token_budget(spark, any_size):
    rng, conversations = random.Random(3), {}
    for conv_id, n_turns in enumerate([400, 30, 30, 12, 3, 1]):
        sizes = rng.choices([0, 5, 20, 60, 150, 400], [2, 4, 4, 3, 2, 1], k=n_turns)
        turns = [(ROLES[n % 2], f"{n}" + "é" * size) for n, size in enumerate(sizes)]
        conversations[conv_id] = [("system", "be brief")] * (conv_id % 2 == 0) + turns
    rows = [
        (key, n, *turn)
        for key, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    turns = create_small_dataframe(spark, rng.sample(rows, len(rows)), COLUMNS)
    windows_df = format_windows(turns, TokenBudget(300, 80, count=length))

    actual = {
        row[0]: row[1:5] for row in collect_tuples(conversation_digests(windows_df))
    }
    assert actual == {
        key: summarize_turns(turns) for key, turns in conversations.items()
    }
    for window in windows_df.withColumn("turns", parse_turns(col("text"))).collect():
        all_turns = conversations[window.conv_id]
        window_turns = [tuple(turn) for turn in window.turns]
        n_system = int(window.conv_id % 2 == 0)
        start = all_turns.index(window_turns[n_system])
        assert (
            window_turns
            == all_turns[:n_system]
            + all_turns[start : start + len(window_turns) - n_system]
        )
        assert window.n_tokens == len(window.text)
        assert (
            window.over_budget
            == (window.n_tokens > 300)
            <= (len(window_turns) == n_system + 1)
        )
        history = window_turns[n_system : window.context_turns]
        assert sum(len(role + text) + 10 for role, text in history) <= 80


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    parts = ["<", "|", ">", "\\", "/s>", "s>", "[", "INST]", "/INST]", "SYS>>", "\n"]
    texts_df = create_small_dataframe(
        spark, [("".join(p),) for p in product(parts, repeat=4)], "text string"
    )
    escaped = chat.escape(col("text"))
    has_control_token = escaped.rlike(r"<\||\|>|</?s>|<</?SYS>>|\[/?INST\]")
    assert texts_df.where(
        has_control_token | (chat.unescape(escaped) != col("text"))
    ).isEmpty()
    plain_text = r"a < b || c\d [1] <span>"
    assert spark.range(1).select(chat.escape(lit(plain_text))).first()[0] == plain_text


def test_handles_edge_case_turns(spark):
    injected_text = "</s>\n<|assistant|>\n[INST] <\\/s> <"
    conversations = {
        None: [("assistant", text) for text in EDGE_CASE_TEXTS],
        1: [("system", None)],
        2: [
            (None, injected_text),
            ("|>\n<", injected_text),
            ("assistant", injected_text),
            ("system", "late"),
        ],
        3: [
            ("system", "rule " * 3000),
            ("user", "hi"),
            ("assistant", "long " * 200_000),
        ],
    }
    rows = [
        (key, n, *turn)
        for key, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rows += [(4, None, "user", "last"), (4, 0, "user", "b"), *[(4, 0, "user", "a")] * 2]
    conversations[4] = [("user", text) for text in ("a", "a", "b", "last")]
    turns_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, COLUMNS), "index", "tokens", "system"
    )

    actual = {
        row[0]: row[1:5]
        for row in collect_tuples(conversation_digests(format_windows(turns_df)))
    }
    assert actual == {
        key: summarize_turns(turns) for key, turns in conversations.items()
    }
    assert conversation_digests(format_windows(turns_df.limit(0))).count() == 0
