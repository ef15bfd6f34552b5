import os
import sys
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from patronage.session import get_session
from patronage.sources.shop import Shop, Warehouse
from tests.event_log import UNLOGGED_EVENTS, EventLog
from tests.shops import generate_edge_case_tables, write_shop
from tests.support import CLUSTER_LIKE_SETTINGS, settings

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    (scratch_dir / "events").mkdir()
    # Use a JVM time zone with daylight saving to expose unintended timestamp conversions.
    java_options = f"-Duser.timezone=Europe/Berlin -Dderby.system.home={scratch_dir}"
    java_options += " -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
    # Without its native library, Hadoop spawns a process for every local file that it creates.
    java_options += " -Djdk.lang.Process.launchMechanism=VFORK" * (
        sys.platform == "linux"
    )
    session = get_session(
        "tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(scratch_dir / "events"),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="module", autouse=True)
def scalable_plans(spark: SparkSession) -> Iterator[None]:
    """Fail if any plan uses a Cartesian product, nested loop join or row-at-a-time Python UDF."""
    event_log = EventLog(spark)
    yield
    operators = event_log.plan_steps()
    assert not {
        name: operators[name] for name in FORBIDDEN_OPERATORS if name in operators
    }


@pytest.fixture
def cluster_like(spark: SparkSession) -> Iterator[SparkSession]:
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield spark


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample shop dataset with about 1,600 accounts."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_shop(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture
def awkward(spark: SparkSession, awkward_dir: str) -> Shop:
    return Shop(spark, awkward_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
