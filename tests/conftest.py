import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lanetrust.session import build_session
from lanetrust.sources.warehouse import Warehouse
from tests.support.hostile import write_adversarial_dataset
from tests.support.site import PipelineHarness


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -Xmn768m -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # As on a cluster, tasks cannot import the library from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            # Far from both UTC and Berlin, to expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("hostile")
    write_adversarial_dataset(folder)
    return str(folder)


@pytest.fixture(scope="module", params=["hostile", "sample"])
def any_dataset(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def site(spark: SparkSession, tmp_path: Path) -> PipelineHarness:
    return PipelineHarness(spark, tmp_path)


@pytest.fixture
def stopped_at() -> Callable[[str], AbstractContextManager]:
    """Provide a context manager that simulates a job kill when the target function is called."""

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    @contextmanager
    def interrupt_at(target: str) -> Iterator[None]:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(target, raise_interrupt)
            yield

    return interrupt_at
