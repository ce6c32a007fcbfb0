import os

import pytest

from seektrail.session import build_session
from tests import builders


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Halves the number of files that a stateful micro-batch creates.
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    # Retry failed tasks, as on a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def messy_records() -> list[dict]:
    return builders.generate_messy_records(seed=1)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory, messy_records) -> str:
    """Generate all input tables, with many ties, nulls, duplicates and skewed clocks."""
    data_dir = tmp_path_factory.mktemp("messy")
    builders.write_archive(data_dir, messy_records)
    builders.write_log(
        data_dir, builders.as_messages(builders.generate_messy_records(seed=2))
    )
    builders.write_log(
        data_dir, builders.generate_messy_metric_messages(seed=3), "metric_messages"
    )
    builders.write_requests(
        data_dir, builders.generate_messy_requests(seed=4, records=messy_records)
    )
    return str(data_dir)
