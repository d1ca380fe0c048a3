"""Shared Spark session and input table fixtures for the job tests."""

import os
from pathlib import Path

import pytest

from tests import made_up
from tests.support import Tables, thorough_case
from verdigrid.session import build_session

# Thresholds low enough for a few rows to exercise the code paths for skewed keys and data too large to broadcast.
SMALL_LIMITS = {
    "verdigrid.tiles.STACK_CELLS": 512,
    "verdigrid.storage.scratch.BROADCAST_BYTES": 0,
    "verdigrid.operators.skew.JOIN_ROWS": 3,
    "verdigrid.sources.polygons.STRETCH_BITS": 3,
    "verdigrid.operators.skew.LANE_ROWS": 3,
    "verdigrid.operators.cover.LONG_OUTLINE": 4,
    "verdigrid.operators.zonal.DIRECT_CELLS": 0,
    "verdigrid.operators.components.TASK_EDGES": 12,
    "verdigrid.operators.regions.BLOCK_CELLS": 16,
    "verdigrid.operators.wavefront.BLOCK_CELLS": 16,
    "verdigrid.operators.focal.BLOCK_CELLS": 24,
    "verdigrid.operators.fields.FIELDS_PER_LANE": 2,
}


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder of sample tables under TEST_DATA_DIR",
    )
    parser.addoption(
        "--thorough", action="store_true", help="run every job on every kind of input"
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough", False):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("thorough")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("thorough")]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "verdigrid tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "2",
            "spark.driver.memory": "3g",
            # Tests run many short queries, so fast JIT compilation matters more than peak throughput.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
            " -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=VFORK",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def spread(spark):
    """Force multi-partition shuffles; AQE would otherwise coalesce small inputs into a single partition."""
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample(pytestconfig) -> Tables:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name a folder of sample tables")
    return Tables(
        Path(os.environ["TEST_DATA_DIR"]) / pytestconfig.getoption("--scale", "sf0.01")
    )


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Tables:
    return Tables.write(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture
def cramped(odd, spread, monkeypatch) -> Tables:
    for name, limit in SMALL_LIMITS.items():
        monkeypatch.setattr(name, limit)
    return odd


@pytest.fixture(params=["odd", thorough_case("sample"), thorough_case("cramped")])
def tables(request) -> Tables:
    """Parametrize over the edge-case tables, the sample tables, and the edge-case tables with ``SMALL_LIMITS``."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["odd", thorough_case("sample")])
def plain_tables(request) -> Tables:
    """Like ``tables``, but without the ``SMALL_LIMITS`` case, for jobs that those thresholds don't affect."""
    return request.getfixturevalue(request.param)
