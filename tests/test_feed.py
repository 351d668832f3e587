"""Tests for feed pagination. No test opens a network connection."""

from __future__ import annotations

import io
from urllib.parse import parse_qsl, urlsplit

import pytest

from tests.rows import utc_timestamp, page_body, collect_by_id, epoch_ms, event, frame
from tremorlake.audits.feed import audit_paging
from tremorlake.errors import MalformedResponseError
from tremorlake.scope import Scope
from tremorlake.sources import feed as paging
from tremorlake.sources.feed import HttpFeed, Slice, paginate, read_feed, split_slice
from tremorlake.sources.mirror import open_feed, write_mirror

IN_SCOPE_EVENTS = [
    event("first", "05-01"),
    event("before midnight", "05-01 23:59:59.999", depth_km=None),
    *[event(f"midnight{n}", "05-02", place="é\n") for n in range(5)],
    *[event(f"burst{n}", f"05-14 05:{n:02}") for n in range(20)],
    event("last", "05-31 23:59:59.999", updated=None),
]
OUT_OF_SCOPE_EVENTS = [
    event("late", "06-01"),
    event("weak", mag=2.9),
    event("nowhere", latitude=None),
]
BUSY_DAY = Slice(
    Scope(), epoch_ms(utc_timestamp("05-14")), epoch_ms(utc_timestamp("05-15")) - 1
)


@pytest.fixture(scope="module")
def mirror(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feeds") / "a mirror")
    write_mirror(frame(spark, IN_SCOPE_EVENTS + OUT_OF_SCOPE_EVENTS), folder)
    return open_feed(spark, folder)


@pytest.fixture
def service(monkeypatch):
    """Mock the HTTP service to serve a list of events and record request parameters."""

    class FakeService:
        events: list[dict] = []
        requests: list[dict] = []

    def fake_urlopen(url, timeout):
        params = dict(parse_qsl(urlsplit(url).query))
        FakeService.requests.append(params)
        entries = FakeService.events[int(params["offset"]) - 1 :][
            : int(params["limit"])
        ]
        response = io.BytesIO(page_body(*entries).encode() if entries else b"")
        response.status = 200 if entries else 204
        return response

    monkeypatch.setattr(paging, "urlopen", fake_urlopen)
    return FakeService


@pytest.mark.parametrize(
    ("page_limit", "events_per_slice"), [(20000, 1000), (1, 1000), (2, 3)]
)
def test_reads_each_event_once_for_any_page_size(
    spark, mirror, page_limit, events_per_slice
):
    scope = Scope(page_limit=page_limit)
    events_df = read_feed(spark, mirror, scope, events_per_slice=events_per_slice)
    assert collect_by_id(events_df) == {row["id"]: row for row in IN_SCOPE_EVENTS}


def test_splits_high_volume_day_into_small_contiguous_slices(mirror):
    slices = list(split_slice(mirror, BUSY_DAY, 4))
    assert not any(mirror.holds_more_than(time_slice, 4) for time_slice in slices)
    starts = [BUSY_DAY.first_ms, *[time_slice.last_ms + 1 for time_slice in slices]]
    assert starts == [
        *[time_slice.first_ms for time_slice in slices],
        BUSY_DAY.last_ms + 1,
    ]


@pytest.mark.parametrize(
    ("events", "offsets"), [(5, [1, 3, 5]), (4, [1, 3, 5]), (0, [1])]
)
def test_pagination_stops_at_partial_or_empty_page(service, events, offsets):
    service.events = IN_SCOPE_EVENTS[:events]
    time_slice = Slice(Scope(page_limit=2), 0, 1)
    assert [
        offset for offset, _ in paginate(HttpFeed("https://feed.invalid"), time_slice)
    ] == offsets


def test_request_includes_slice_and_scope_parameters(spark, service):
    open_feed(spark, "https://feed.invalid/query?catalog=x").page(BUSY_DAY, 21, 20)
    [params] = service.requests
    assert (params["starttime"], params["endtime"]) == (
        "2018-05-14T00:00:00.000",
        "2018-05-14T23:59:59.999",
    )
    assert (params["catalog"], params["offset"], params["limit"]) == ("x", "21", "20")
    assert (params["minmagnitude"], params["maxlongitude"]) == ("3.0", "-114.0")


# Synthetic malformed responses.
@pytest.mark.parametrize("response", ["Error 500", page_body(event("a"), {"id": "b"})])
def test_read_raises_on_malformed_response(spark, response):
    class FaultyFeed:
        def page(self, time_slice, offset, limit):
            return response

        def holds_more_than(self, time_slice, max_events):
            return False

    with pytest.raises(MalformedResponseError):
        read_feed(spark, FaultyFeed(), Scope("2018-05-14", "2018-05-14"))


def test_missing_mirror_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_feed(spark, str(tmp_path / "missing"))


def test_fetched_pages_pass_pagination_audit(spark, mirror):
    audit = audit_paging(
        paging.fetch_pages(spark, mirror, Scope(page_limit=2))
    ).toPandas()
    assert (
        audit.complete.all()
        and audit.features.sum() == len(IN_SCOPE_EVENTS)
        and len(audit) == 31
    )
