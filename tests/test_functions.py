"""Edge case tests for scope validation and column functions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.rows import utc_timestamp, event, frame, parse_date, collect_tuples
from tremorlake.errors import InvalidScopeError
from tremorlake.functions.measures import mag_bucket, round_measure, rounded_ratio
from tremorlake.functions.times import utc_date, utc_hour, utc_month
from tremorlake.operators.filters import in_scope
from tremorlake.schema import RUN_REQUEST
from tremorlake.scope import Scope, resolve_requests

INVALID_REQUESTS = [
    {"start_date": "2018-5-1"},
    {"start_date": "20180501"},
    {"start_date": "2018-02-30"},
    {"start_date": "2018-05-01\n"},
    {"start_date": "0000-01-01"},
    {"start_date": "2018-06-01"},
    {"end_date": ""},
    {"min_latitude": 43.0},
    {"min_longitude": 176.0, "max_longitude": -176.0},
    {"page_limit": 0},
    {"page_limit": 20001},
]


def evaluate(spark, column_fn, data_type: str, values: list) -> list:
    input_df = frame(
        spark, [{"value": value} for value in values], f"value {data_type}"
    )
    return [row[0] for row in collect_tuples(input_df.select(column_fn(col("value"))))]


@pytest.mark.parametrize("request_values", INVALID_REQUESTS)
def test_invalid_scope_raises(request_values):
    with pytest.raises(InvalidScopeError):
        Scope(**request_values)


def test_scope_converts_aware_datetime_to_utc_date():
    local_time = datetime(2018, 5, 1, 20, tzinfo=timezone(timedelta(hours=-7)))
    assert Scope(start_date=local_time).start_date == parse_date("05-02")


def test_resolve_requests_matches_scope_validation(spark):
    valid = [{}, {"start_date": "2018-05-31", "page_limit": 1}, {"min_latitude": 42.0}]
    rows = [
        {"run_id": n, **values} for n, values in enumerate(valid + INVALID_REQUESTS)
    ]
    resolved_df = resolve_requests(frame(spark, rows, RUN_REQUEST)).filter("is_valid")
    assert [row[0] for row in collect_tuples(resolved_df)] == [0, 1, 2]
    assert collect_tuples(resolved_df)[0][1:] == (*vars(Scope()).values(), False, True)


def test_in_scope_includes_bounds_and_excludes_nulls(spark):
    included_rows = [
        event("first", "05-01", latitude=32.0, longitude=-125.0),
        event("last", "05-31 23:59:59.999", latitude=42.0, longitude=-114.0),
    ]
    excluded_rows = [
        event("early", "04-30 23:59:59.999"),
        event("late", "06-01"),
        event("weak", mag=2.99),
        event("unsized", mag=None),
        event("unplaced", latitude=None),
    ]
    filtered_df = frame(spark, included_rows + excluded_rows).filter(in_scope(Scope()))
    assert collect_tuples(filtered_df.select("id")) == [("first",), ("last",)]


def test_mag_bucket_boundaries(spark):
    actual = evaluate(spark, mag_bucket, "double", [-9.99, 3.49, 3.5, 4.45, 4.5, None])
    assert actual == ["<3.5", "<3.5", "3.5-4.4", "3.5-4.4", ">=4.5", None]


def test_time_truncation_uses_utc_and_floors_pre_epoch_timestamps(spark):
    timestamps = [utc_timestamp("1969-12-31 23:59:59.999"), utc_timestamp("06-01")]
    assert evaluate(spark, utc_date, "timestamp", timestamps) == [
        parse_date("1969-12-31"),
        parse_date("06-01"),
    ]
    assert evaluate(spark, utc_month, "timestamp", timestamps) == [
        parse_date("1969-12-01"),
        parse_date("06-01"),
    ]
    assert evaluate(spark, utc_hour, "timestamp", timestamps) == [
        utc_timestamp("1969-12-31 23:00"),
        utc_timestamp("06-01"),
    ]


def test_round_measure_rounds_half_away_from_zero_despite_float_error(spark):
    values = [0.125, -0.125, 1.005, 10.124999999999998, 10.1249, None]
    actual = evaluate(spark, lambda value: round_measure(value, 2), "double", values)
    assert actual == [0.13, -0.13, 1.01, 10.13, 10.12, None]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(1, 10**15)), max_size=40
    )
)
def test_rounded_ratio_matches_decimal_rounding(spark, pairs):
    pairs = [(1, 8), (-1, 8), (201, 200), *pairs]
    input_df = frame(spark, [{"a": a, "b": b} for a, b in pairs], "a long, b long")
    expected = [
        (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in pairs
    ]
    actual = collect_tuples(input_df.select(rounded_ratio(col("a"), col("b"), 2)))
    assert actual == [(float(value),) for value in expected]
