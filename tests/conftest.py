"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from limnoqc.operators.skew import HOT_GROUP_ROWS_CONF
from limnoqc.session import build_session
from tests.building import generate_edge_case_tables, save_tables
from tests.comparing import get_physical_plan

# On tiny tables the optimising JIT compiler costs more time than it saves.
_SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC to expose time zone dependencies."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _SHORT_JOB_JVM_OPTIONS,
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("limnoqc-tests", "local[*]", spark_conf)


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """Simulate large, skewed data with a low hot-key threshold and no automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set(HOT_GROUP_ROWS_CONF, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "crowded_spark"])
def either_spark(request):
    """Run a test against both the default and the skew-handling query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame that a test checkpoints or writes."""
    frame_class, plans = type(spark.range(0)), []
    checkpoint = frame_class.checkpoint
    write = frame_class.write.fget

    def record_plan(frame):
        plans.append(get_physical_plan(frame))
        return frame

    monkeypatch.setattr(
        frame_class, "checkpoint", lambda frame: checkpoint(record_plan(frame))
    )
    monkeypatch.setattr(
        frame_class, "write", property(lambda frame: write(record_plan(frame)))
    )
    return plans


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return save_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return save_tables(tmp_path_factory.mktemp("empty"), {})
