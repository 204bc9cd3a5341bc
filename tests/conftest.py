import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from curbline.session import build_session
from tests import awkward
from tests.support import write_dataset

# Sized to hold the generated code for all queries in a single JVM.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m -XX:MetaspaceSize=512m"

# Each example runs a Spark job, so use a few examples with many rows each and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a DST time zone to expose any reliance on the session time zone."""
    session = build_session(
        "curbline-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Return the path to a dataset of 30,000 generated trips with their feed and raw files."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def any_data(request):
    return request.getfixturevalue(request.param)
