"""Tests for parsing, validation, quarantine and export of GeoJSON pages."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import col, lit

from tests import naive
from tests.rows import (
    page_body,
    collect_by_id,
    event,
    feature,
    frame,
    page,
    get_physical_plan,
    collect_dicts,
    collect_tuples,
)
from tremorlake.audits.feed import audit_paging, profile_properties
from tremorlake.errors import MalformedResponseError, InvalidScopeError
from tremorlake.plans.quarantine import stage_with_quarantine
from tremorlake.schema import EVENT, SAVED_PAGE
from tremorlake.sources.export import get_page, read_pages, write_pages
from tremorlake.sources.page_files import read_page_files
from tremorlake.sources.pages import (
    read_events,
    read_page_table,
    require_valid_fetches,
    scan_features,
    validate_fetches,
)

VALID_BODY = page_body(event("a"))

# Synthetic examples of corrupted responses.
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "<html>503</html>",
    "{}",
    '{"features": null}',
    '{"features": {}}',
    "{'features': []}",
    f"[{VALID_BODY}]",
    VALID_BODY[:-1],
    VALID_BODY[:60],
    VALID_BODY + "}",
    VALID_BODY + " timeout",
    VALID_BODY + VALID_BODY,
    VALID_BODY + ',"retry":1',
    VALID_BODY + ',"retry":null',
    VALID_BODY + ',"page":' + VALID_BODY,
    VALID_BODY + ',"complete":true} 503 junk',
    VALID_BODY + "}} 503 junk",
]
INVALID_FEATURES = [
    ({}, "missing_id"),
    ({**feature(event("t")), "properties": None}, "missing_time"),
    ({**feature(event("g")), "geometry": None}, "bad_coordinates"),
    ({**feature(event("c")), "geometry": {"coordinates": [1.0]}}, "bad_coordinates"),
]
SPARSE_FEATURE = {
    "id": "",
    "properties": {"time": -1, "mag": 3},
    "geometry": {"coordinates": [None, 36]},
}


def make_pages_df(spark, *bodies, **overrides):
    return frame(
        spark, [page(n, body, **overrides) for n, body in enumerate(bodies)], SAVED_PAGE
    )


def test_validate_fetches_reports_status_per_fetch(spark):
    indented_body = json.dumps(json.loads(VALID_BODY), indent=2) + "\n"
    bodies = [
        indented_body,
        page_body(SPARSE_FEATURE),
        page_body(),
        page_body(event("a"), {}),
        *MALFORMED_BODIES,
    ]
    assert sorted(collect_tuples(validate_fetches(make_pages_df(spark, *bodies)))) == [
        (0, 1, 0, 1, 0, "ok"),
        (1, 1, 0, 1, 0, "ok"),
        (2, 1, 0, 0, 0, "empty"),
        (3, 1, 0, 2, 1, "failed"),
        *[(n, 1, 1, 0, 0, "failed") for n in range(4, len(bodies))],
    ]


def test_require_valid_fetches_raises_with_failed_fetch_id(spark):
    require_valid_fetches(make_pages_df(spark, VALID_BODY, page_body()))
    with pytest.raises(MalformedResponseError, match=r"\[1\]"):
        require_valid_fetches(make_pages_df(spark, VALID_BODY, None))


def test_missing_values_are_null_and_integers_are_cast_to_double(spark):
    actual = collect_tuples(
        scan_features(
            make_pages_df(spark, page_body(SPARSE_FEATURE), None, page_body())
        )
    )
    assert actual == [(0, 1, "", -1, None, 3.0, None, None, None, None, 36.0, None)]


def test_scan_features_parses_each_body_once(spark, tmp_path):
    make_pages_df(spark, VALID_BODY).write.parquet(str(tmp_path / "pages"))
    scan_df = scan_features(spark.read.parquet(str(tmp_path / "pages"))).filter(
        "mag > 1"
    )
    assert get_physical_plan(scan_df).count("from_json") == 1


def test_read_page_table_uses_small_batches_without_changing_session_config(
    spark, tmp_path
):
    make_pages_df(spark, *[VALID_BODY] * 100).coalesce(1).write.parquet(
        str(tmp_path / "pages")
    )
    pages_df = read_page_table(spark, str(tmp_path / "pages"))
    assert pages_df.sparkSession is spark and len(pages_df.collect()) == 100
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "4096"
    plan_node = pages_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "ColumnarToRow":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("numInputBatches").value() == 25


def test_invalid_feature_fails_entire_fetch_even_when_out_of_scope(spark, any_size):
    rows = [
        page(1, page_body(*[event(f"lost{n}") for n in range(12)]), fetch_id=1),
        page(2, page_body({}), fetch_id=1),
        page(
            3,
            page_body(event("kept"), event("kept"), event("weak", mag=1.0)),
            fetch_id=2,
        ),
    ]
    result = read_events(frame(spark, rows, SAVED_PAGE), col("mag") >= 3)
    assert (result.count, result.failed_count) == (2, 1)
    assert collect_tuples(result.failed) == [(1, "missing_id")]
    assert collect_dicts(result.events.select(*EVENT.names)) == [event("kept")] * 2


def test_read_page_files_treats_each_directory_as_a_fetch(spark, tmp_path):
    bodies_by_path = {
        "monday/1.json": json.dumps(json.loads(VALID_BODY), indent=2),
        "monday/2.json": page_body(event("b")),
        "tuesday/1.json": page_body(event("c")),
        "tuesday/2.json": VALID_BODY[:50],
        "wednes day/1.json": page_body(event("d")),
        "wednes day/2.json": "",
    }
    for path, body in bodies_by_path.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(body)
    pages_df = read_page_files(spark, str(tmp_path))
    assert collect_by_id(scan_features(pages_df)).keys() == {"a", "b", "c", "d"}
    assert collect_by_id(read_events(pages_df, lit(True)).events).keys() == {"a", "b"}


def test_every_feature_is_either_staged_or_quarantined(spark, warehouse):
    mixed_body = page_body(
        event("a"), *[entry for entry, _ in INVALID_FEATURES], SPARSE_FEATURE
    )
    rejected_df = stage_with_quarantine(
        warehouse,
        make_pages_df(spark, mixed_body, VALID_BODY[:-1], page_body(), fetch_id=7),
    )
    assert sorted(collect_tuples(rejected_df)) == [
        *[
            (0, n + 2, 7, entry.get("id"), reason)
            for n, (entry, reason) in enumerate(INVALID_FEATURES)
        ],
        (1, 0, 7, None, "bad_page"),
    ]
    assert collect_by_id(warehouse.read_stage()).keys() == {"a", ""}


def test_paging_audit(spark):
    a, b, c = map(event, "abc")
    responses = [
        (1, 1, page_body(a, a)),
        (1, 3, page_body(a)),
        (1, 3, page_body(b)),
        (1, 3, None),
        (2, 1, page_body(a, b)),
        (2, 5, page_body(b, c)),
        (3, 1, None),
    ]
    rows = [
        page(n, body, fetch_id, page_offset=offset, page_limit=2)
        for n, (fetch_id, offset, body) in enumerate(responses)
    ]
    actual = sorted(collect_tuples(audit_paging(frame(spark, rows, SAVED_PAGE))))
    assert actual == [
        (1, 2, 3, 0, 0, True),
        (2, 2, 4, 1, 2, False),
        (3, 0, 0, 0, 1, False),
    ]


def test_profile_properties_infers_value_types(spark):
    literals_by_kind = {
        "null": ["null"],
        "boolean": ["true", "false"],
        "string": ['"3"', '""', '"null"'],
        "array": ["[]", '[{"deep": 1}]'],
        "object": ['{"deep": 1}'],
        "integer": ["3", "-3.00", "1e2", "1.5e30", "100.0", "9" * 45],
        "fraction": ["0.5", "-1e-9", "2.5e0", "3.0000000000000000001"],
    }
    cases = [
        (kind, literal)
        for kind, literals in literals_by_kind.items()
        for literal in literals
    ]
    properties = ", ".join(
        f'"k.{n}": {literal}' for n, (_, literal) in enumerate(cases)
    )
    body = (
        '{"features": [{"properties": {' + properties + '}}, {"properties": null}, {}]}'
    )
    profile_df = profile_properties(make_pages_df(spark, body)).select(
        "property", "kind"
    )
    assert dict(collect_tuples(profile_df)) == {
        f"k.{n}": kind for n, (kind, _) in enumerate(cases)
    }


@pytest.fixture
def catalog() -> list[dict]:
    versions = naive.random_versions(random.Random(3), 60, ids=2)
    rows = [{**row, "id": f"{row['place']}{n}"} for n, row in enumerate(versions)]
    rows.append(event("odd", place='line\nbreak "%s" \\', latitude=None, mag=0.1 + 0.2))
    return sorted(rows, key=lambda row: (row["event_time"], row["id"]))


def test_export_round_trip_is_lossless(spark, tmp_path, catalog, any_size):
    write_pages(frame(spark, reversed(catalog)), str(tmp_path / "out"), page_limit=25)
    actual = collect_dicts(
        read_pages(spark, str(tmp_path / "out")).orderBy("page_offset", "position")
    )
    positions = [
        {"page_offset": n - n % 25 + 1, "position": n % 25 + 1}
        for n in range(len(catalog))
    ]
    assert actual == [{**position, **row} for position, row in zip(positions, catalog)]

    [last_page] = (tmp_path / "out" / "page_offset=51").glob("part-*")
    assert json.loads(last_page.read_text())["features"] == list(
        map(feature, catalog[50:])
    )


def test_get_page_paginates_and_validates_limit(spark, catalog):
    events_df = frame(spark, reversed(catalog))
    assert collect_dicts(get_page(events_df, 1, 7)) == catalog[:7]
    assert collect_dicts(get_page(events_df, 57, 7)) == catalog[56:]
    with pytest.raises(InvalidScopeError):
        get_page(events_df, 1, 20001)
