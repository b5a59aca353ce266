"""Shared fixtures. TEST_DATA_DIR points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql import DataFrame, SparkSession

from gridlake.runtime import tasks
from gridlake.runtime.session import build_session
from gridlake.sources.lakehouse import Lakehouse
from gridlake.sources.landing import LandingFolder
from tests import awkward_tables
from tests.support import get_plan_text


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so use one with DST that is far from market time.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark: SparkSession) -> Lakehouse:
    """Return a temporary lakehouse, partitioned by day to expose jobs that read too few partitions."""
    return Lakehouse.temporary(spark, "day")


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> LandingFolder:
    """Return a landing folder backed by `tmp_path`."""
    return LandingFolder(spark, tmp_path)


@pytest.fixture
def written_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the query plan of every DataFrame written during the test."""
    dataframe_cls = type(spark.range(0))
    plans = []
    original_write = dataframe_cls.write.fget
    lock = Lock()

    def recording_write(df):
        with lock:
            plans.append(get_plan_text(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(recording_write))
    return plans


@pytest.fixture
def rows_per_scan(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[Callable[[DataFrame], float]]:
    """Yield a function that returns a scan's mean rows per task. Scans target 100 rows and may split tiny files."""
    settings = {
        tasks.MIN_SCAN_PARTITIONS_CONF: "1",
        "spark.sql.files.openCostInBytes": "1",
    }
    monkeypatch.setattr(tasks, "ROWS_PER_SCAN", 100)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield lambda df: df.count() / df.rdd.getNumPartitions()
    for name in settings:
        spark.conf.unset(name)
