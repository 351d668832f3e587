"""Tests for revision audits on a skewed delivery log where one id has a third of the rows."""

from __future__ import annotations

import random

import pytest

from tests import naive
from tests.compare import assert_matches_sql
from tests.rows import event, frame, parse_date, collect_tuples
from tremorlake.audits import expected_sql, queries
from tremorlake.audits.layers import find_gaps
from tremorlake.schema import DELIVERY


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("dataset")
    deliveries = naive.random_deliveries(300)
    catalog = {
        row["id"]: row for row in naive.random_versions(random.Random(13), 80, ids=80)
    }
    frame(spark, deliveries * 2, DELIVERY).write.parquet(
        f"{path}/feed_features.parquet"
    )
    frame(spark, catalog.values()).write.parquet(f"{path}/raw_events.parquet")
    return str(path)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.event_version_history, expected_sql.VERSION_HISTORY),
        (queries.model_as_of, expected_sql.MODELS_AS_OF),
        (queries.bucket_migration, expected_sql.BUCKET_TRANSITIONS),
        (queries.late_revision_lookback, expected_sql.PUBLICATION_LAGS),
        (queries.feed_raw_reconciliation, expected_sql.RECONCILIATION),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_matches_sql_with_hot_key_and_tied_versions(
    spark, folder, as_if_large, query, statement
):
    assert_matches_sql(query(spark, folder), statement, folder)


def test_counts_distinct_ids_per_gap_regardless_of_length(spark):
    raw_rows = [
        event("a", "1969-12-31 23:00"),
        event("b", "05-01"),
        event("c", "05-03"),
    ]
    feed_rows = [event("x", "1970-01-01"), event("x", "04-30"), event("y", "05-03")]
    assert sorted(
        collect_tuples(find_gaps(frame(spark, raw_rows), frame(spark, feed_rows)))
    ) == [
        (parse_date("1970-01-01"), parse_date("04-30"), 17652, 1),
        (parse_date("05-02"), parse_date("05-02"), 1, 0),
    ]
