import os
import uuid
from pathlib import Path

import pytest

from starloom.operators.sizing import MAX_GROUP_ROWS_KEY
from starloom.plans.snapshot import Snapshot
from starloom.session import build_session
from starloom.sources import extracts
from starloom.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import settings, write_snapshot

# Tests run thousands of short jobs, which finish faster with only the JVM's C1 JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn768m"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        os.cpu_count(),
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            # A time zone with DST exposes any step that treats naive timestamps as instants.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def awkward(spark, awkward_dir) -> Snapshot:
    return Snapshot(spark, awkward_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "ware house"), f"test_{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Force large-data code paths on small inputs by disabling broadcasts and splitting groups."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        MAX_GROUP_ROWS_KEY: "4",
    }
    monkeypatch.setattr(extracts, "MAX_SHUFFLED_BYTES", 0)
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(params=["small", "at_scale"])
def either_path(request):
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")
