"""Tests that skew-resistant operators match their naive equivalents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    every,
    format_string,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tests import naive
from tests.rows import frame, parse_date, get_physical_plan, collect_tuples
from tremorlake.operators import graphs, running, skew
from tremorlake.operators.date_ranges import join_date_ranges
from tremorlake.operators.graphs import connected_components, trace_roots
from tremorlake.operators.skew import join_skewed, prefilter_by_id, salt_hot_keys
from tremorlake.scratch import save


def skewed_rows(count: int) -> list[dict]:
    rng = random.Random(1)
    keys = ["hot"] * 12 + ["warm"] * 4 + [None, *"abcdefg"]
    return [
        {
            "key": rng.choice(keys),
            "turn": position,
            "value": rng.choice([None, *range(-5, 200)]),
        }
        for position in rng.sample(range(count), count)
    ]


def test_running_aggregates_are_independent_of_chunking(spark, any_size):
    rows = skewed_rows(600)
    value_col = col("value")
    result_df = running.with_running_aggregates(
        frame(spark, rows, "key string, turn long, value long"),
        ["key"],
        ["turn"],
        rows=len(rows),
        a=running.sum_before(value_col),
        b=running.sum_after(value_col),
        c=running.max_before(value_col),
        d=running.min_before(value_col),
        e=running.min_after(value_col),
    )

    expected = []
    for row in rows:
        group = [r for r in rows if r["key"] == row["key"] and r["value"] is not None]
        preceding = [r["value"] for r in group if r["turn"] < row["turn"]]
        following = [r["value"] for r in group if r["turn"] > row["turn"]]
        extremes = (
            max(preceding, default=None),
            min(preceding, default=None),
            min(following, default=None),
        )
        expected.append((*row.values(), sum(preceding), sum(following), *extremes))
    assert Counter(collect_tuples(result_df)) == Counter(expected)


@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_window_is_distributed_across_tasks(spark, hot_key):
    row_count = 600_000
    key_col = when(col("id") % 3 > 0, col("id")).otherwise(hot_key)
    skewed_df = spark.range(row_count).withColumn("key", key_col)
    numbered_df = running.with_running_aggregates(
        skewed_df, ["key"], ["id"], rows=row_count, n=running.sum_before(lit(1))
    )
    task_stats_df = (
        numbered_df.withColumn("task", spark_partition_id())
        .filter(col("key").eqNullSafe(hot_key))
        .groupBy("task")
        .agg(F.count("*"), every(col("n") * 3 == col("id")))
    )
    _, sizes, correct_flags = zip(*collect_tuples(task_stats_df))
    assert all(correct_flags) and sum(sizes) == row_count // 3 and len(sizes) > 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, as_if_large, how):
    left_df = frame(spark, skewed_rows(300), "key string, turn long, value long")
    tags = [
        {"key": key, "tag": tag}
        for tag, key in enumerate(["hot", "hot", "a", "z", None])
    ]
    right_df = frame(spark, tags, "key string, tag long")
    joined_df = join_skewed(left_df, right_df, ["key"], how, rows=300)
    assert Counter(collect_tuples(joined_df)) == Counter(
        collect_tuples(left_df.join(right_df, "key", how))
    )


def test_salting_limits_rows_per_join_key(spark):
    left_df = frame(spark, skewed_rows(3000), "key string, turn long, value long")
    left_df = left_df.replace("warm", None)
    salted_df, _, join_keys = salt_hot_keys(
        left_df, left_df.select("key").distinct(), ["key"], share=100
    )
    assert salted_df.groupBy(*join_keys).count().agg(F.max("count")).first()[0] < 200


@pytest.mark.parametrize(
    ("limit", "most"), [(10**6, 1500), (9999, 1700), (2000, 8000), (0, 18000)]
)
def test_prefilter_by_id_keeps_all_matches_as_broadcast_limit_shrinks(
    spark, monkeypatch, limit, most
):
    def make_ids_df(network: str, start: int, end: int):
        return spark.range(start, end).select(
            format_string(f"{network}%07d", "id").alias("id")
        )

    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    table_df = make_ids_df("qa", 0, 9000).union(make_ids_df("qb", 0, 9000))
    batch_df = make_ids_df("qa", 1500, 3000)
    filtered_df = prefilter_by_id(table_df, batch_df, id_bytes=1500 * 73)
    assert filtered_df.count() <= most and batch_df.subtract(filtered_df).isEmpty()


def test_prefilter_by_key_keeps_all_matches(spark):
    table_df = spark.range(100).withColumn("key", struct(col("id") % 10))
    assert (
        skew.prefilter_by_key(table_df, table_df.filter("id < 3"), ["key"]).count()
        == 30
    )


def test_running_aggregates_support_thousands_of_chunks_per_group(spark, monkeypatch):
    monkeypatch.setattr(running, "fair_share", lambda spark, rows: 2)
    input_df = spark.range(20_000).withColumn("key", col("id") >= 5)
    numbered_df = running.with_running_aggregates(
        input_df, ["key"], ["id"], rows=1, n=running.sum_before(lit(1))
    )
    assert numbered_df.filter(col("n") == col("id") - 5).count() == 19_995


def test_date_range_join_avoids_nested_loop(spark, any_size):
    days = [
        parse_date(day)
        for day in ("1969-12-31", "1970-01-01", "04-30", "05-01", "05-31", "06-01")
    ]
    ranges = [("05-01", "05-31"), ("05-31", "05-31"), ("1900-01-01", "1969-12-31")]
    ranges = [(parse_date(start), parse_date(end)) for start, end in ranges]
    joined_df = join_date_ranges(
        frame(spark, [{"day": day} for day in days], "day date"),
        col("day"),
        frame(spark, [{"a": a, "b": b} for a, b in ranges], "a date, b date"),
        "a",
        "b",
    )
    assert sorted(collect_tuples(joined_df)) == [
        (d, a, b) for d in days for a, b in ranges if a <= d <= b
    ]
    assert "NestedLoop" not in get_physical_plan(
        joined_df
    ) and "Cartesian" not in get_physical_plan(joined_df)


def test_connected_components_handles_chains_stars_and_self_loops(spark, any_size):
    rng = random.Random(2)
    chain = [f"c{n}" for n in rng.sample(range(200), 200)]
    edges = [*zip(chain, chain[1:]), *[("hub", f"leaf{n}") for n in range(150)]]
    edges += [(f"r{rng.randrange(120)}", f"r{rng.randrange(120)}") for _ in range(70)]
    edges += [("alone", "alone"), ("", "\U0001f30b"), ("～", "\U0001f600"), *edges[:20]]
    rows = [{"a": a, "b": b} for a, b in edges]
    result_df = connected_components(frame(spark, rows, "a string, b string"))

    expected = [
        (node, min(component), len(component))
        for node, component in naive.components(edges).items()
    ]
    expected = [row for row in expected if row[2] > 1]
    assert sorted(collect_tuples(result_df)) == sorted(expected)


def test_trace_roots_handles_long_chains_and_high_fan_out(spark, any_size):
    edges = [{"child": f"n{n + 1}", "parent": f"n{n}"} for n in range(70)]
    edges += [{"child": f"leaf{n}", "parent": "n2"} for n in range(40)]
    result_df = trace_roots(save(frame(spark, edges, "child string, parent string")))

    expected = [(f"n{n}", "n0", n) for n in range(1, 71)]
    expected += [(f"leaf{n}", "n0", 3) for n in range(40)]
    assert sorted(collect_tuples(result_df)) == sorted(expected)


def test_graph_operators_handle_empty_input(spark):
    empty_df = frame(spark, [], "a string, b string")
    assert (
        connected_components(empty_df).count()
        == trace_roots(save(empty_df)).count()
        == 0
    )


def test_trace_roots_does_not_materialize_leaves_every_iteration(
    spark, as_if_large, monkeypatch
):
    saved_results = []

    def save_spy(df, **metrics):
        saved_results.append(save(df, **metrics))
        return saved_results[-1]

    monkeypatch.setattr(graphs, "save", save_spy)
    edges_df = spark.range(1, 1017).withColumn("parent", least(col("id") - 1, lit(16)))
    assert sorted(collect_tuples(trace_roots(save(edges_df)))) == [
        (n, 0, min(n, 17)) for n in range(1, 1017)
    ]
    assert sum(saved.rows for saved in saved_results) < 1500
