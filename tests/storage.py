"""Helpers for inspecting table files and injecting failures into jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from tremorlake.tables.dated import DatePartitionedTable


def files_by_date(table: DatePartitionedTable) -> dict[str, list[Path]]:
    """List the data files in each partition. Spark generates new file names on every write."""
    return {
        partition_dir.name.removeprefix("event_date="): sorted(
            partition_dir.glob("*.parquet")
        )
        for partition_dir in Path(table.path).glob("event_date=*")
    }


def rewritten_dates(
    table: DatePartitionedTable, files_before: dict[str, list[Path]]
) -> set[str]:
    """Return the partition dates whose files differ from an earlier ``files_by_date`` snapshot."""
    return {
        day
        for day, files in files_by_date(table).items()
        if files != files_before.get(day)
    }


@contextmanager
def stopping_at(owner: object, name: str) -> Iterator[None]:
    """Patch a function to raise an error, and assert that the block fails with that error."""

    def inject_failure(*args, **kwargs):
        raise OSError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(owner, name, inject_failure)
        yield
