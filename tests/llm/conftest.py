from collections.abc import Iterator

import pytest

from reelwright.llm.staging import BROADCAST_BYTES_SETTING
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Simulate large inputs by using multiple shuffle partitions and disabling broadcasts."""
    with settings(
        spark,
        {
            **LARGE_DATA_SETTINGS,
            "spark.sql.shuffle.partitions": "3",
            BROADCAST_BYTES_SETTING: "1",
        },
    ):
        yield
