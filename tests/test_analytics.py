"""Tests for aggregations on edge-case data and for the error bounds of approximate queries."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from tests import naive
from tests.compare import assert_matches_sql, dataset_folder, run_duckdb
from tests.rows import (
    collect_by_id,
    event,
    frame,
    get_physical_plan,
    collect_dicts,
    collect_tuples,
)
from tremorlake.analytics import expected_sql, queries
from tremorlake.analytics.maps import estimate_kernel_density
from tremorlake.analytics.sampling import sample_for_review
from tremorlake.analytics.sketches import DEPTH_QUANTILES, find_frequent_places
from tremorlake.audits import expected_sql as audits_sql
from tremorlake.audits import queries as audits
from tremorlake.sources import dataset


@pytest.fixture(scope="module")
def folder() -> str:
    return dataset_folder("sf0.01")


@pytest.fixture(scope="module")
def awkward_folder(spark, tmp_path_factory) -> str:
    """Write a catalog with skewed places, tied timestamps, exact one-day gaps and signed zeros."""
    places = ["Hot, Spot", "Hot, Spot", "", None, "\U0001f30b"]
    depths = [None, 0.0, -0.0, *np.linspace(-2, 30, 38).tolist()]
    rows = [
        {**row, "place": places[n % len(places)], "depth_km": depths[n % len(depths)]}
        for n, row in enumerate(naive.random_catalog(seed=21))
    ]
    times = ["05-01", "05-02", "05-02", "05-03 00:00:00.001"]
    rows += [
        event(f"d{n}", time, mag=[None, 3.0][n % 2]) for n, time in enumerate(times)
    ]
    path = tmp_path_factory.mktemp("awkward")
    frame(spark, rows).write.parquet(f"{path}/raw_events.parquet")
    return str(path)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.place_event_timeline, expected_sql.PLACE_TIMELINE),
        (queries.grid_activity_map, expected_sql.ACTIVITY_MAP),
        (queries.strongest_events_by_region, expected_sql.STRONGEST_BY_REGION),
        (audits.raw_column_profile, audits_sql.COLUMN_PROFILES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_matches_sql_with_skewed_keys_and_ties(
    spark, awkward_folder, as_if_large, query, statement
):
    assert_matches_sql(query(spark, awkward_folder), statement, awkward_folder)


def test_model_scan_uses_column_pruning_and_predicate_pushdown(spark, folder):
    plan = get_physical_plan(queries.daily_weighted_depth(spark, folder))
    assert "ReadSchema: struct<event_time:timestamp,mag:double,depth_km:double>" in plan
    assert "GreaterThanOrEqual(event_time" in plan and "Python" not in plan


@pytest.mark.parametrize(
    "query", [queries.strongest_events_by_region, queries.stratified_review_sample]
)
def test_rank_limits_apply_before_shuffle(spark, folder, query):
    lines = get_physical_plan(query(spark, folder)).splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in lines
    )


def test_density_is_within_five_percent(spark, folder):
    exact = run_duckdb(expected_sql.EXACT_DENSITY, folder).to_pylist()
    expected = {tuple(row.values())[:3]: row["density"] for row in exact}
    actual = {
        row[:3]: row[3]
        for row in collect_tuples(queries.smoothed_density_map(spark, folder))
    }
    assert actual == pytest.approx(expected, rel=0.05)


def test_density_is_accurate_at_poles_and_in_large_cluster_tail(spark):
    rows = naive.random_catalog(seed=22)
    rows += [
        event(f"c{n}", latitude=10 + n % 100 / 1000, longitude=50.05)
        for n in range(60_000)
    ]
    rows += [
        event(f"t{n}", latitude=10.05 + n / 10, longitude=50.05) for n in range(5, 14)
    ]
    events = naive.Catalog(rows)
    for cell_lat, cell_lon, _, density in collect_tuples(
        estimate_kernel_density(frame(spark, rows))
    ):
        distances_km = events.km_to((cell_lat + 0.5) / 10, (cell_lon + 0.5) / 10)
        assert density == pytest.approx(
            np.exp(-(distances_km**2) / 800).sum(), rel=0.05
        )


def test_distinct_estimates_are_within_five_percent(spark):
    folder = dataset_folder("sf0.1")
    exact = run_duckdb(expected_sql.EXACT_DISTINCT_EVENTS, folder).to_pylist()
    expected = {tuple(row.values())[:3]: row["approx_events"] for row in exact}
    actual = {
        row[:3]: row[3]
        for row in collect_tuples(queries.approx_distinct_events(spark, folder))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_quantiles_are_observed_depths_within_one_percent_rank_error(spark):
    folder = dataset_folder("sf0.1")
    exact = run_duckdb(expected_sql.SORTED_DEPTHS, folder).to_pylist()
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_depth_quantiles(spark, folder))
    }
    assert len(actual) == len(exact)
    for month, bucket, depths in (row.values() for row in exact):
        count, *estimates = actual[month, bucket]
        assert count == len(depths) and estimates == sorted(estimates)
        for quantile, estimate in zip(DEPTH_QUANTILES.values(), estimates):
            lower_rank = bisect_left(depths, estimate)
            upper_rank = bisect_right(depths, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.01) * count + 1
                and upper_rank >= (quantile - 0.01) * count - 1
            )


def test_frequent_places_threshold_is_inclusive(spark):
    def make_place(n: int) -> str:
        return (
            "" if n % 200 == 0 else "almost" if n % 200 == 1 and n > 1 else f"rare {n}"
        )

    rows = [event(str(n), place=make_place(n)) for n in range(10_000)] + [
        event("x", place=None)
    ]
    assert collect_tuples(find_frequent_places(frame(spark, rows).repartition(7))) == [
        ("", 50, 10_000)
    ]


def test_sample_covers_all_strata_and_is_representative(spark, folder):
    events_df = dataset.raw_events(spark, folder)
    population = collect_by_id(events_df.filter("lower(status) = 'automatic'"))
    sample = collect_dicts(queries.stratified_review_sample(spark, folder))

    sample_counts = Counter(
        (row["network"], row["mag_bucket"], row["stratum_size"]) for row in sample
    )
    assert all(count == min(size, 50) for (_, _, size), count in sample_counts.items())
    assert sum(size for _, _, size in sample_counts) == len(population)

    times = sorted(row["event_time"] for row in population.values())
    for decile in range(1, 10):
        cutoff = times[len(times) * decile // 10]
        weighted_count = sum(
            row["weight"]
            for row in sample
            if population[row["id"]]["event_time"] < cutoff
        )
        assert weighted_count / len(times) == pytest.approx(decile / 10, abs=0.1)

    sampled_ids = {row["id"] for row in sample}
    assert (
        collect_by_id(sample_for_review(events_df.repartition(5, "place"))).keys()
        == sampled_ids
    )
    assert collect_by_id(sample_for_review(events_df, seed=7)).keys() != sampled_ids
