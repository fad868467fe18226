from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from reelwright.session import build_session
from tests.dirty_tables import dirty_tables
from tests.support import LARGE_DATA_SETTINGS, sample_dir, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("dirty"), **dirty_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "dirty", "empty"])
def any_dir(request) -> str:
    """Parametrize over the sample, dirty and empty datasets. The dirty one runs with large-data settings."""
    if request.param == "sample":
        return sample_dir("sf0.01")
    if request.param == "dirty":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
