"""Helpers for staging intermediate results, which can be as large as the corpus, and for size-aware broadcast joins."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.session import preferred_settings
from reelwright.workspace import Staged

BROADCAST_BYTES_SETTING = "spark.reelwright.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: the JVM and Python hold several copies of each batch of texts or packed blocks.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def low_footprint_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are cleaned up right after each write and Arrow batches are small."""
    return preferred_settings(spark, _LOW_FOOTPRINT_SETTINGS)


def stage(rows: DataFrame, **metrics: Column) -> Staged:
    """Materialize ``rows`` to a scratch table, dropping its lineage and shuffle files."""
    with low_footprint_settings(rows.sparkSession):
        return Staged(rows, **metrics)


def discard(*tables: Staged) -> None:
    for table in tables:
        table.discard()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the threshold. Otherwise Spark shuffles and handles skew."""
    return (
        F.broadcast(rows)
        if size_bytes <= get_broadcast_threshold(rows.sparkSession)
        else rows
    )
