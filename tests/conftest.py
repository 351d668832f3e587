"""Shared pytest fixtures."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tremorlake.operators import skew
from tremorlake.seismicity import chains, clusters, companions, declustering
from tremorlake.session import build_session, defaulting
from tremorlake.streaming import sinks
from tremorlake.tables import dated
from tremorlake.tables.warehouse import Warehouse

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local SparkSession with a large UTC offset to catch time zone dependencies."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "6g",
        # Test tasks are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create an empty warehouse in a temporary directory."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Lower all size thresholds so that small inputs exercise the large-table code paths."""
    monkeypatch.setattr(skew, "MIN_TASK_ROWS", 4)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(dated, "SMALL_WRITE_ROWS", 0)
    monkeypatch.setattr(declustering, "SPECK_KM", 12.0)
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 1)
    monkeypatch.setattr(clusters, "COMPARISONS_PER_PAIR", 4)
    monkeypatch.setattr(chains, "TYPICAL_CROWD", 3)
    monkeypatch.setattr(companions, "SMALL_BOX", 2)
    monkeypatch.setattr(companions, "COMPARISONS_PER_EVENT", 0)
    with defaulting(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request) -> None:
    """Run a test with both the default and the lowered size thresholds."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
