"""The scope of a run: which dates, magnitudes and area it covers."""

from __future__ import annotations

import math
import re
from dataclasses import asdict, dataclass, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tremorlake.errors import InvalidScopeError
from tremorlake.functions.times import ISO_DATE, parse_iso_date

# The maximum page size supported by the feed.
MAX_PAGE_LIMIT = 20_000


def as_date(value: date | str) -> date:
    """Convert a date, a strict ``YYYY-MM-DD`` string or a datetime (taken in UTC) to a date."""
    if isinstance(value, datetime):
        return (value.astimezone(UTC) if value.tzinfo else value).date()
    if isinstance(value, date):
        return value
    if not isinstance(value, str) or not re.fullmatch(ISO_DATE, value):
        raise InvalidScopeError(f"{value!r} is not written as YYYY-MM-DD")
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise InvalidScopeError(f"{value!r} is not a real date") from error


def parse_date_window(start: date | str, end: date | str) -> tuple[date, date]:
    """Parse the bounds of an inclusive date range, raising if ``start`` is after ``end``."""
    start_date = as_date(start)
    end_date = as_date(end)
    if start_date > end_date:
        raise InvalidScopeError(
            f"the start date {start_date} lies after the end date {end_date}"
        )
    return start_date, end_date


def validate_page_limit(page_limit: int) -> None:
    """Raise ``InvalidScopeError`` if the feed does not support this page size."""
    if not isinstance(page_limit, int) or not 1 <= page_limit <= MAX_PAGE_LIMIT:
        raise InvalidScopeError(
            f"the page size must be in 1..{MAX_PAGE_LIMIT}, not {page_limit!r}"
        )


@dataclass(frozen=True)
class Scope:
    """A UTC date range, minimum magnitude and bounding box, all inclusive.

    The bounding box cannot cross the antimeridian. Defaults to California in May 2018, magnitude
    3.0 and above. Dates may be passed as strings.
    """

    start_date: date = date(2018, 5, 1)
    end_date: date = date(2018, 5, 31)
    min_magnitude: float = 3.0
    min_latitude: float = 32.0
    max_latitude: float = 42.0
    min_longitude: float = -125.0
    max_longitude: float = -114.0
    page_limit: int = MAX_PAGE_LIMIT

    def __post_init__(self) -> None:
        start, end = parse_date_window(self.start_date, self.end_date)
        object.__setattr__(self, "start_date", start)
        object.__setattr__(self, "end_date", end)
        if math.isnan(self.min_magnitude):
            raise InvalidScopeError("the magnitude floor is not a number")
        if not self.min_latitude <= self.max_latitude:
            raise InvalidScopeError(
                f"inverted latitudes {self.min_latitude}..{self.max_latitude}"
            )
        if not self.min_longitude <= self.max_longitude:
            raise InvalidScopeError(
                f"inverted longitudes {self.min_longitude}..{self.max_longitude}"
            )
        validate_page_limit(self.page_limit)

    @property
    def window(self) -> tuple[date, date]:
        """The inclusive start and end dates."""
        return self.start_date, self.end_date

    @property
    def box(self) -> tuple[float, float, float, float]:
        """The bounding box as (south, north, west, east)."""
        return (
            self.min_latitude,
            self.max_latitude,
            self.min_longitude,
            self.max_longitude,
        )

    def during(self, start: date | str, end: date | str) -> Scope:
        """Return a copy of this scope with a different date range."""
        return replace(self, start_date=start, end_date=end)


DEFAULT_SCOPE = Scope()


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Apply ``Scope`` defaults to a DataFrame of run requests, parse dates and validate each row.

    Invalid requests do not raise; they are returned with ``is_valid`` set to false.
    """
    defaults = {
        name: value.isoformat() if isinstance(value, date) else value
        for name, value in {**asdict(DEFAULT_SCOPE), "reset_flag": False}.items()
    }
    is_valid = (
        (col("start_date") <= col("end_date"))
        & (col("min_latitude") <= col("max_latitude"))
        & (col("min_longitude") <= col("max_longitude"))
        & col("page_limit").between(1, MAX_PAGE_LIMIT)
    )
    return (
        requests.withColumns(
            {name: coalesce(name, lit(v)) for name, v in defaults.items()}
        )
        .withColumns(
            {name: parse_iso_date(col(name)) for name in ("start_date", "end_date")}
        )
        .withColumn("is_valid", coalesce(is_valid, lit(False)))
    )
