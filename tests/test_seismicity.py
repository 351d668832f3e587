"""Tests comparing seismicity analyses with brute-force implementations on edge-case catalogs."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from tests import naive
from tests.compare import dataset_folder
from tests.rows import utc_timestamp, event, frame, collect_dicts, collect_tuples
from tremorlake.analytics.daily_model import build_model
from tremorlake.seismicity import chains, clusters, declustering, queries
from tremorlake.seismicity.aftershocks import count_companions, fit_decay
from tremorlake.seismicity.chains import trace_triggers
from tremorlake.seismicity.clusters import find_clusters
from tremorlake.seismicity.declustering import decluster
from tremorlake.session import defaulting
from tremorlake.sources import dataset

CATALOG = naive.random_catalog(seed=11)
DEGREES_PER_KM = 1 / 111.195


def collect_by_key(df) -> dict:
    rows = collect_tuples(df)
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}


def assert_same_fits(actual: dict, expected: dict) -> None:
    assert actual.keys() == expected.keys() and expected
    for key, fit in expected.items():
        assert actual[key] == pytest.approx(fit, rel=2e-4)


def test_clusters_match_brute_force(spark, any_size):
    expected = naive.dbscan(CATALOG)
    assert {role for role, _ in expected.values()} == {"core", "border", "noise"}
    assert (
        collect_by_key(find_clusters(frame(spark, CATALOG).filter("mag >= 3")))
        == expected
    )


def test_dense_clusters_merge_only_when_event_pair_is_within_radius(spark, any_size):
    rows = []
    for site, gap_km in enumerate([9.99, 10.01]):
        for side, (center_km, edge_km) in enumerate([(-0.3, 0.0), (10.4, gap_km)]):
            for n in range(9):
                latitude = (edge_km if n == 4 else center_km) * DEGREES_PER_KM + 10.02
                coordinates = {"latitude": latitude, "longitude": 20.0 * site}
                rows.append(event(f"s{site}{side}{n}", f"05-14 12:0{n}", **coordinates))
    actual = collect_by_key(find_clusters(frame(spark, rows)))
    assert actual == naive.dbscan(rows)
    assert {cluster for _, cluster in actual.values()} == {"s000", "s100", "s110"}


def test_skewed_box_expansion_is_spread_across_partitions(spark, as_if_large):
    events = spark.range(3000).withColumn("parent", greatest(col("id") - 999, lit(0)))
    box_pairs = frame(
        spark, [{"origin_box": 1, "other_box": 0}], "origin_box long, other_box long"
    )
    with defaulting(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        pairs = clusters._expand_box_pairs(box_pairs, events)
        sizes = [
            size
            for _, size in collect_tuples(pairs.groupBy(spark_partition_id()).count())
        ]
    assert sum(sizes) == 1000 and max(sizes) < 500


def test_declustering_matches_sequential_algorithm(spark, any_size):
    assert collect_by_key(decluster(frame(spark, CATALOG))) == naive.declustered(
        CATALOG
    )


def test_declustering_resolves_chain_across_tiles(spark):
    rows = [
        event(
            f"e{n:03}",
            mag=3.5 - n / 1000,
            latitude=0.5,
            longitude=n * 20 * DEGREES_PER_KM,
        )
        for n in range(200)
    ]
    actual = collect_by_key(decluster(frame(spark, rows)))
    assert actual == naive.declustered(rows)
    assert [actual[row["id"]][0] for row in rows] == ["mainshock", "aftershock"] * 100


def test_trigger_chains_match_brute_force(spark, any_size):
    edge_cases = [
        event("w1", "03-10"),
        event("w2", "03-10 06:00"),
        event("w3", "03-10 12:00:00.001"),
    ]
    actual = collect_by_key(
        trace_triggers(frame(spark, CATALOG + edge_cases).filter("mag >= 3"))
    )
    assert actual == naive.build_trigger_chains(CATALOG + edge_cases)
    assert (actual["w2"][0], actual["w3"][0]) == ("w1", None)


def test_companion_counts_match_brute_force(spark, any_size):
    rows = CATALOG + [
        event("lonely", mag=6.0, latitude=-50.0),
        *[event(f"copy{n}", "05-14 00:30", mag=6.1) for n in range(20)],
        *[event(f"rival{n}", "05-15", mag=6 + n / 20) for n in range(12)],
        event("week", "05-21", mag=5.9),
        event("over", "05-21 00:00:00.001", mag=5.95),
    ]
    events = naive.Catalog(rows, min_mag=-np.inf)
    expected = {}
    for i in np.flatnonzero(events.mag >= 6):
        delay_ms = events.ms - events.ms[i]
        is_companion = (events.km_from(i) <= 50) & (abs(delay_ms) <= 7 * naive.DAY_MS)
        is_companion &= events.mag < events.mag[i]
        aftershock_mags = events.mag[is_companion & (delay_ms > 0)]
        stats = (
            (is_companion & (delay_ms < 0)).sum(),
            len(aftershock_mags),
            max(aftershock_mags, default=None),
        )
        expected[events.ids[i]] = (events.mag[i], *stats)
    assert expected["lonely"] == (6.0, 0, 0, None)
    assert collect_by_key(count_companions(frame(spark, rows))) == expected


def test_decay_fit_matches_brute_force_and_respects_bounds(spark, any_size):
    rows = list(CATALOG)
    for name, latitude, start in [
        ("sudden", 10.0, "05-01 00:00:01"),
        ("rising", 20.0, "05-07"),
    ]:
        rows.append(event(name, "05-01", mag=7.0, latitude=latitude))
        times = [utc_timestamp(start) + timedelta(seconds=n) for n in range(20)]
        rows += [
            event(f"{name}{n}", time, latitude=latitude) for n, time in enumerate(times)
        ]
    actual = collect_by_key(fit_decay(frame(spark, rows)))
    assert_same_fits(actual, naive.fit_aftershock_decay(rows))
    assert (actual["rising"][1], actual["sudden"][1]) == pytest.approx(
        (0.2, 3.0), abs=1e-12
    )


def test_decay_fit_is_independent_of_box_granularity(spark, request):
    coarse_fits = collect_by_key(fit_decay(frame(spark, CATALOG)))
    request.getfixturevalue("as_if_large")
    fine_fits = collect_by_key(fit_decay(frame(spark, CATALOG)))
    assert fine_fits == {
        key: pytest.approx(fit, rel=1e-9) for key, fit in coarse_fits.items()
    }


@pytest.mark.parametrize(
    "job",
    [find_clusters, decluster, trace_triggers, count_companions, fit_decay],
)
def test_catalog_without_usable_events_returns_no_rows(spark, job):
    assert job(frame(spark, [event("a", latitude=None)])).count() == 0


def test_queries_without_reference_sql_match_brute_force_on_dataset(spark):
    folder = dataset_folder("sf0.01")
    rows = collect_dicts(dataset.raw_events(spark, folder))
    assert collect_by_key(queries.space_time_clusters(spark, folder)) == naive.dbscan(
        rows
    )
    roles = naive.declustered(rows)
    assert collect_by_key(queries.window_declustering(spark, folder)) == roles
    mainshocks = frame(
        spark, [row for row in rows if "mainshock" in roles.get(row["id"], ())]
    )
    model = queries.declustered_daily_model(spark, folder)
    assert sorted(collect_tuples(model)) == sorted(
        collect_tuples(build_model(mainshocks))
    )
    assert_same_fits(
        collect_by_key(queries.aftershock_decay_fit(spark, folder)),
        naive.fit_aftershock_decay(rows),
    )


def test_oversized_tile_is_processed_in_multiple_passes(spark, monkeypatch):
    original_sweep = declustering._sweep

    def bounded_sweep(tile):
        if len(tile) > 20:
            raise MemoryError(f"a tile has {len(tile)} specks")
        return original_sweep(tile)

    monkeypatch.setattr(declustering, "TILE_SPECKS", 20)
    monkeypatch.setattr(declustering, "_sweep", bounded_sweep)
    grid_events = [
        event(f"far{n}", latitude=20 + n // 7 / 6, longitude=n % 7 / 4)
        for n in range(70)
    ]
    assert collect_by_key(
        decluster(frame(spark, CATALOG + grid_events))
    ) == naive.declustered(CATALOG + grid_events)


@pytest.mark.parametrize("recent, most_joined", [(6, len(CATALOG)), (4096, 0)])
def test_only_events_without_recent_parent_are_joined(
    spark, monkeypatch, recent, most_joined
):
    original_search_back = chains._search_back
    join_counts = []

    def search_back_spy(unmatched_events, *args):
        join_counts.append(unmatched_events.filter("id != 'first'").count())
        return original_search_back(unmatched_events, *args)

    monkeypatch.setattr(chains, "RECENT_EVENTS", recent)
    monkeypatch.setattr(chains, "shuffle_width", lambda spark: 1)
    monkeypatch.setattr(chains, "_search_back", search_back_spy)
    rows = [*CATALOG, event("first", "1950-01-01", latitude=-90.0)]
    with defaulting(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        actual = collect_by_key(trace_triggers(frame(spark, rows).filter("mag >= 3")))
    assert actual == naive.build_trigger_chains(rows)
    assert sum(join_counts) <= most_joined and any(join_counts) == bool(most_joined)


def test_events_in_windows_of_strongest_events_are_pruned_before_tiling(
    spark, monkeypatch, any_size
):
    original_certain_mainshocks = declustering._certain_mainshocks
    tiled_counts = []

    def certain_mainshocks_spy(unresolved_events):
        tiled_counts.append(unresolved_events.count())
        return original_certain_mainshocks(unresolved_events)

    monkeypatch.setattr(declustering, "FIRST_PASS_EVENTS", 5)
    monkeypatch.setattr(declustering, "_certain_mainshocks", certain_mainshocks_spy)
    rows = [event(f"e{n}", mag=3 + n / 100, latitude=36 + n / 1000) for n in range(300)]
    rows += [event("shock", mag=6.5), event("elsewhere", latitude=0.0)]
    # "later" has a lower magnitude than "shock" but a longer time window, which contains "shock".
    rows.append(event("later", utc_timestamp("05-14") + timedelta(days=900), mag=6.49))
    mainshocks = declustering.filter_mainshocks(frame(spark, rows))
    assert collect_by_key(mainshocks).keys() == {"shock", "elsewhere", "later"}
    assert sum(tiled_counts) < 10
