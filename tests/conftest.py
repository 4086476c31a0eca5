import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from graphdocs.session import get_session
from tests.odd_dataset import EdgeCaseDataset
from tests.support import NO_CODEGEN_CONF, CLUSTER_LIKE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **NO_CODEGEN_CONF,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "1m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # The tests run many short queries, which are faster with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Results must not depend on the time zone, so test in one with DST and a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return get_session("graphdocs tests", "local[*]", settings)


@pytest.fixture(scope="session")
def datasets() -> Path:
    """Return the folder containing the company dataset at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(datasets) -> str:
    return str(datasets / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(datasets) -> str:
    return str(datasets / "sf0.01")


@pytest.fixture(scope="session")
def large_data(datasets) -> str:
    return str(datasets / "sf0.1")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    return EdgeCaseDataset(7).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(odd_data, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for path in Path(odd_data).iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), folder / path.name)
    return str(folder)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    configure(CLUSTER_LIKE_CONF)
