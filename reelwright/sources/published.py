"""Versioned outputs that are replaced atomically.

An output is a directory of numbered versions. Each write creates a new version, which is published by Spark's
``_SUCCESS`` marker. Readers use the latest published version, so an interrupted write leaves the previous one
active. Publishing never deletes data: cleanup of old versions is left to the storage retention policy.
Concurrent writers are not supported.
"""

import re
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.functions.columns import alias_columns
from reelwright.workspace import file_system

FULL = "full"

_VERSION_NAME = re.compile(
    r"v(?P<number>\d+)-(?P<kind>[a-z]+)(-batch(?P<batch>\d+))?(-since(?P<since>\d+))?"
)


@dataclass(frozen=True)
class Version:
    """An output version. It supersedes earlier versions from ``since`` onward; a full version supersedes them all."""

    number: int
    kind: str
    batch_id: int | None
    since: int
    location: str


@dataclass(frozen=True)
class Published:
    """A newly published version, with the row ``count`` and ``metrics`` observed during the write."""

    spark: SparkSession
    location: str
    file_format: str
    schema: StructType
    count: int
    metrics: dict[str, Any]

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .format(self.file_format)
            .load(self.location)
        )


def _list_all_versions(spark: SparkSession, output: str) -> list[Version]:
    """List all versions, including incomplete writes, newest first."""
    fs, path = file_system(spark, output)
    names = (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )
    versions = []
    for match in filter(None, map(_VERSION_NAME.fullmatch, names)):
        number = int(match["number"])
        batch_id = match["batch"] and int(match["batch"])
        since = 0 if match["kind"] == FULL else int(match["since"] or number)
        versions.append(
            Version(number, match["kind"], batch_id, since, f"{output}/{match[0]}")
        )
    return sorted(versions, key=lambda version: version.number, reverse=True)


def list_active_versions(spark: SparkSession, output: str) -> list[Version]:
    """List the published versions that have not been superseded, newest first."""
    active_versions = []
    for version in _list_all_versions(spark, output):
        if not active_versions or version.number < active_versions[-1].since:
            fs, success_marker = file_system(spark, f"{version.location}/_SUCCESS")
            if fs.exists(success_marker):
                active_versions.append(version)
    return active_versions


def current_location(spark: SparkSession, output: str) -> str:
    """Return the directory of the latest published version."""
    versions = list_active_versions(spark, output)
    if not versions:
        raise FileNotFoundError(f"Nothing has been published in {output}")
    if versions[0].kind != FULL:
        raise ValueError(
            f"The newest version of {output} holds only changes. Read it as an UpsertTable."
        )
    return versions[0].location


def read_published(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest published version of a Parquet output."""
    return spark.read.parquet(current_location(spark, output))


def read_stored(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest published version at ``location``, falling back to a plain Parquet file or directory."""
    return (
        read_published(spark, location)
        if list_active_versions(spark, location)
        else spark.read.parquet(location)
    )


def publish(
    rows: DataFrame,
    output: str,
    *,
    file_format: str = "parquet",
    partition_by: str | None = None,
    options: dict[str, str] | None = None,
    metrics: dict[str, Column] | None = None,
    kind: str = FULL,
    batch_id: int | None = None,
    since: int | None = None,
) -> Published:
    """Write ``rows`` as the next version of ``output``, counting them during the write to avoid a second pass."""
    spark = rows.sparkSession
    next_number = 1 + max(
        (version.number for version in _list_all_versions(spark, output)), default=0
    )
    suffix = "".join(
        f"-{key}{value}"
        for key, value in (("batch", batch_id), ("since", since))
        if value is not None
    )
    location = f"{output}/v{next_number:08d}-{kind}{suffix}"
    observation = Observation()
    writer = rows.observe(
        observation, F.count("*").alias("_rows"), *alias_columns(metrics or {})
    ).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.save(
        location, format=file_format, partitionBy=partition_by, **(options or {})
    )
    observed_metrics = dict(observation.get)
    return Published(
        spark,
        location,
        file_format,
        rows.schema,
        observed_metrics.pop("_rows"),
        observed_metrics,
    )
