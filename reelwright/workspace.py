"""Intermediate tables in the cluster's shared checkpoint directory.

A result that is read more than once, or that feeds the next iteration, is materialized there as
Parquet. This truncates its lineage, survives executor loss, and gives the optimizer accurate size statistics.
"""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.columns import alias_columns
from reelwright.session import is_local


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not checkpoint_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can read and write."
            )
        sc.setCheckpointDir(checkpoint_dir or _temporary_folder(spark))
    return checkpoint_dir or sc.getCheckpointDir()


def _temporary_folder(spark: SparkSession) -> str:
    """Create a local temporary directory that is deleted when the application exits."""
    temp_dir = tempfile.mkdtemp(prefix="reelwright-")
    fs, path = file_system(spark, temp_dir)
    fs.deleteOnExit(path)
    return temp_dir


def file_system(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class ScratchFolder:
    """A uniquely named directory under the shared checkpoint directory, deleted when the application exits."""

    def __init__(self, spark: SparkSession):
        self.location = (
            f"{shared_folder(spark).rstrip('/')}/reelwright-{uuid.uuid4().hex}"
        )
        self._files, self._path = file_system(spark, self.location)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, or else a scratch directory that is deleted when the application exits."""
    return output.rstrip("/") if output else ScratchFolder(spark).location


class Staged:
    """A scratch table holding ``rows``, with their ``count`` and any other ``metrics`` observed during the write."""

    def __init__(self, rows: DataFrame, **metrics: Column):
        self._folder = ScratchFolder(rows.sparkSession)
        self._location = f"{self._folder.location}/rows"
        observation = Observation()
        rows.observe(
            observation, F.count("*").alias("_rows"), *alias_columns(metrics)
        ).write.parquet(self._location)
        self.metrics: dict[str, Any] = dict(observation.get)
        self.count: int = self.metrics.pop("_rows")
        self.rows: DataFrame = rows.sparkSession.read.schema(rows.schema).parquet(
            self._location
        )

    def rows_in(self, spark: SparkSession) -> DataFrame:
        """Read the table in another session, for plans that need that session's configuration."""
        return spark.read.schema(self.rows.schema).parquet(self._location)

    def discard(self) -> None:
        """Delete the table early to free storage. ``rows`` can't be read afterwards."""
        self._folder.remove()

    def replacing(self, *superseded: "Staged | None") -> "Staged":
        """Discard the intermediate tables that were only needed to build this one, and return ``self``."""
        for table in filter(None, superseded):
            table.discard()
        return self


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to a scratch table, and return a DataFrame that reads it."""
    return Staged(rows).rows


def checkpoint_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a small DataFrame, preserving its order, and return it with its row count."""
    shared_folder(rows.sparkSession)
    observation = Observation()
    checkpointed = rows.observe(observation, F.count("*").alias("rows")).checkpoint()
    return checkpointed, observation.get["rows"]
