"""Compare Spark results with DuckDB query results over the same Parquet files."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def dataset_folder(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_duckdb(query: str, dataset_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a dataset directory."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(dataset_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    if not ordered:
        floats_last = sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        sort_keys = [(field.name, "ascending") for field in floats_last]
        actual = actual.sort_by(sort_keys)
        expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        for row_index, (actual_value, expected_value) in enumerate(pairs):
            assert _values_match(actual_value, expected_value), (
                actual.take([row_index]).to_pylist(),
                name,
                expected_value,
            )


def assert_matches_sql(
    actual_df: DataFrame, query: str, dataset_dir: str, ordered: bool = False
) -> None:
    """Assert that a Spark DataFrame matches the result of a DuckDB query."""
    assert_same_table(actual_df.toArrow(), run_duckdb(query, dataset_dir), ordered)


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
