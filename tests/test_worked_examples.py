"""Edge-case tests for reports, with hand-calculated expected values."""

from __future__ import annotations

import math

import pytest

from tests.rows import (
    page_body,
    collect_by_id,
    event,
    frame,
    parse_date,
    page,
    collect_tuples,
)
from tremorlake.analytics.daily_model import build_model, calendar_trend
from tremorlake.analytics.maps import detect_rate_anomalies
from tremorlake.analytics.summaries import bucket_shares_by_scope, summarize_months
from tremorlake.plans.daily import backfill_intervals
from tremorlake.schema import RUN_REQUEST, SAVED_PAGE
from tremorlake.seismicity.magnitudes import fit_magnitude_frequency


def test_completeness_magnitude_uses_lower_bin_on_tie(spark):
    mags = [1.0, 2.0, 2.0, 2.5, 2.5, 3.0, -9.99, None]
    rows = [event(f"e{n}", mag=mag, longitude=-119.5) for n, mag in enumerate(mags)]
    rows += [
        event("blast", mag=2.5, type="quarry blast"),
        event("lonely", latitude=0.0),
    ]
    b_value = pytest.approx(10 * math.log10(math.e) / ((0 + 0 + 5 + 5 + 10) / 5 + 0.5))
    actual = fit_magnitude_frequency(frame(spark, rows), min_complete_events=5)
    assert collect_tuples(actual) == [(36, -120, 6, 2.0, 5, b_value)]


def test_rate_anomaly_is_detected_at_exactly_four_times_loaded_day_baseline(spark):
    def make_events(day: str, count: int, latitude: float | None) -> list[dict]:
        return [
            event(f"{day}/{latitude}/{n}", day, latitude=latitude) for n in range(count)
        ]

    rows = make_events("04-30", 50, 10.0) + make_events("05-07", 1, None)
    for latitude, count in ((10.0, 8), (20.0, 7)):
        rows += make_events("05-01", 14, latitude) + make_events(
            "05-29", count, latitude
        )
    for day in range(2, 7):
        rows += make_events(f"05-0{day}", 1, 30.0)
    assert collect_tuples(detect_rate_anomalies(frame(spark, rows))) == [
        (10, -120, parse_date("05-29"), 8, 7, 14)
    ]


def test_calendar_trend_includes_lookback_period_and_empty_days(spark):
    days = ["04-30", "05-01", "05-07", "05-08", "05-14", "05-14", "05-16"]
    model = build_model(
        frame(spark, [event(f"e{n}", day) for n, day in enumerate(days)])
    )
    trend = sorted(
        collect_tuples(calendar_trend(model, parse_date("05-14"), parse_date("05-15")))
    )
    assert len(trend) == 6 and [row for row in trend if any(row[2:])] == [
        (parse_date("05-14"), "<3.5", 2, 3, 3 - 2),
        (parse_date("05-15"), "<3.5", 0, 2, 2 - 2),
    ]


def test_subtotals_count_distinct_days_and_average_non_null_depths(spark):
    rows = [
        event("a", "05-31 23:59:59.999", depth_km=1.0),
        event("b", "05-31", mag=None, depth_km=2.0, type=None),
        event("c", "06-01", mag=4.5, depth_km=None),
    ]
    actual = {
        row[:4]: row[4:] for row in collect_tuples(summarize_months(frame(spark, rows)))
    }
    assert len(actual) == 1 + 2 + 3 + 3
    assert actual[0, "all", "all", "all"] == (3, 2, 4.5, 1.5)
    assert actual[1, "2018-05", "all", "all"] == (2, 1, 3.0, 1.5)
    assert actual[3, "2018-05", "unknown", "unknown"] == (1, 1, None, 2.0)
    assert actual[3, "2018-06", "earthquake", ">=4.5"] == (1, 1, 4.5, None)


def test_bucket_shares_count_overlapping_scopes_and_skip_invalid_scopes(spark):
    rows = [event("a"), event("b"), event("c", "05-31", mag=4.5)]
    requests = [
        {"run_id": 1},
        {"run_id": 2, "min_magnitude": 4.5},
        {"run_id": 3, "page_limit": 0},
    ]
    actual = bucket_shares_by_scope(
        frame(spark, rows), frame(spark, requests, RUN_REQUEST)
    )
    assert sorted(collect_tuples(actual)) == [
        (1, "<3.5", 2, 1, 66.7),
        (1, ">=4.5", 1, 1, 33.3),
        (2, ">=4.5", 1, 1, 100.0),
    ]


def test_backfill_loads_two_dates_per_interval_and_skips_gaps(spark, warehouse):
    body = page_body(*[event(f"day{day}", f"05-0{day}") for day in range(1, 8)])
    pages = frame(spark, [page(1, body)], SAVED_PAGE)
    assert backfill_intervals(pages, warehouse.root, ["2018-05-05", "2018-05-02"]) == 4
    assert collect_by_id(warehouse.raw.read()).keys() == {
        "day2",
        "day3",
        "day5",
        "day6",
    }
    assert sorted(row[0].day for row in collect_tuples(warehouse.model.read())) == [
        2,
        3,
        5,
        6,
    ]
