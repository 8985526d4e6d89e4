import os
from pathlib import Path

import pytest

from firmlake.operators.ranking import HOT_GROUP_CONFIG_KEY
from firmlake.session import build_session
from firmlake.sources.lake import Lake
from tests.support import configured

# The tests run thousands of tiny tasks, whose runtime is dominated by page allocation and class loading.
LOW_OVERHEAD_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        **LOW_OVERHEAD_SETTINGS,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a folder of realistic input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def small_hot_groups(spark):
    """Treat any group of more than five rows as skewed, and split it across several partitions."""
    with configured(
        spark,
        {
            HOT_GROUP_CONFIG_KEY: "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield
