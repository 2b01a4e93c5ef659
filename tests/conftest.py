from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from digzone.session import build_session
from tests.support.tables import write_tables
from tests.support.untidy import generate_dirty_tables
from tests.support.worked_example import TABLES

# Jobs on tiny tables finish too quickly to benefit from the optimising JIT compiler.
QUICK_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{QUICK_JIT_OPTIONS} -Dderby.system.home={temp_dir}",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with daylight saving exposes arithmetic not done in local wall-clock time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(temp_dir),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def village() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def town() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def untidy(tmp_path_factory) -> str:
    """Write a small district dataset with every data quality issue that the schemas allow."""
    return write_tables(
        tmp_path_factory.mktemp("untidy"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def districts(untidy, village, town) -> dict[str, str]:
    return {"untidy": untidy, "village": village, "town": town}


@pytest.fixture
def example(tmp_path) -> str:
    return write_tables(tmp_path / "example", **TABLES)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def executed(capsys):
    """Provide a function that executes a DataFrame and returns its final query plan as text."""

    def explain(df, mode: str = "simple") -> str:
        df.toArrow()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def jobs_run(spark):
    """Provide a function that counts the Spark jobs the test has started so far."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    sc.setLocalProperty("spark.jobGroup.id", None)
