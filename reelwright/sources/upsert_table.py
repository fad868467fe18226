"""A merge-on-read Parquet table that supports upserts without a full rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelwright.operators.latest import latest_per_key
from reelwright.sources.published import FULL, Version, publish, list_active_versions
from reelwright.sources.tables import empty_table
from reelwright.workspace import file_system

_CHANGES = "changes"
# The key and ordering columns are recorded in the first column's metadata, so the files are self-describing.
_LAYOUT_KEY = "reelwright.upsert"
# A version is compacted only once the combined size of newer versions reaches this fraction of its size.
_COMPACTION_RATIO = 0.5


@dataclass(frozen=True)
class UpsertTable:
    """A table that holds the latest merged row per key, defined as the greatest by ``order``.

    A merge writes only the incoming rows, and reads deduplicate across versions. The result doesn't depend on
    how rows are batched, and merges are idempotent, so retries are safe.

    Once there are ``max_versions`` active versions, the newest are compacted into one. An older, larger version is
    included only when they reach half its size, so each row is rewritten a logarithmic number of times. With
    ``sorted_by``, files are sorted by that column, so filters on it can skip most files. Cleanup only deletes
    superseded versions written by this instance. It retains the latest ``keep_replaced`` of them for in-flight
    readers, or all of them if that is None.

    Rows derived from the table itself must not be written twice. Pass the stream's ``batch_id`` with them:
    replaying the last batch then skips the write and returns the rows written originally.
    """

    spark: SparkSession
    location: str
    schema: StructType
    keys: Sequence[str]
    order: Sequence[str] = ()
    max_versions: int = 32
    sorted_by: str | None = None
    keep_replaced: int | None = 64
    _own_versions: list[str] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "UpsertTable | None":
        """Open the upsert table at ``location``, or return None if there isn't one."""
        versions = list_active_versions(spark, location)
        schema = versions and spark.read.parquet(versions[0].location).schema
        layout = schema and schema[0].metadata.get(_LAYOUT_KEY)
        return cls(spark, location, schema, **layout) if layout else None

    def merge(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert ``rows``, which may contain duplicate keys, and return the deduplicated rows as written."""
        return self._write(self._winners(rows), _CHANGES, batch_id)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows``, which must have unique keys, and return them as written."""
        return self._write(rows, FULL, batch_id)

    def read(self, *columns: str) -> DataFrame:
        """Read the latest row per key. The result is empty before the first write.

        If ``columns`` are given, read only those plus the key and ordering columns.
        """
        versions = list_active_versions(self.spark, self.location)
        rows = self._read(versions)
        if columns:
            rows = rows.select(*dict.fromkeys([*self.keys, *self.order, *columns]))
        return rows if len(versions) <= 1 else self._winners(rows)

    def candidates(self) -> DataFrame:
        """Read the stored rows, including superseded ones. To query a small subset, filter before deduplicating."""
        return self._read(list_active_versions(self.spark, self.location))

    def _read(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(version.location for version in versions)
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, self.order)

    def _write(self, rows: DataFrame, kind: str, batch_id: int | None) -> DataFrame:
        versions = list_active_versions(self.spark, self.location)
        if batch_id is not None and versions and versions[0].batch_id == batch_id:
            return self._read(versions[:1])
        if kind != FULL and len(versions) >= max(self.max_versions, 2):
            self._fold(versions)
        written_rows = self._publish(rows, kind=kind, batch_id=batch_id)
        if (
            self.keep_replaced is not None
            and len(self._own_versions) > self.keep_replaced
        ):
            self._remove_replaced()
        return written_rows

    def _fold(self, versions: Sequence[Version]) -> None:
        sizes = [self._size(version) for version in versions]
        count = next(
            (
                n
                for n in range(2, len(sizes))
                if sum(sizes[:n]) < _COMPACTION_RATIO * sizes[n]
            ),
            len(sizes),
        )
        rows = self._winners(self._read(versions[:count]))
        # Repartition into evenly sized files, so compacting many small versions yields a small version.
        rows = (
            rows.repartitionByRange(self.sorted_by, *self.keys)
            if self.sorted_by
            else rows.hint("rebalance")
        )
        self._publish(rows, kind=_CHANGES, since=versions[count - 1].since)

    def _size(self, version: Version) -> int:
        fs, path = file_system(self.spark, version.location)
        return fs.getContentSummary(path).getLength()

    def _publish(
        self, rows: DataFrame, **version_kwargs: str | int | None
    ) -> DataFrame:
        metadata = {_LAYOUT_KEY: {"keys": list(self.keys), "order": list(self.order)}}
        rows = rows.to(self.schema.toNullable()).withMetadata(
            self.schema[0].name, metadata
        )
        output_rows = (
            rows.sortWithinPartitions(self.sorted_by) if self.sorted_by else rows
        )
        published = publish(output_rows, self.location, **version_kwargs)
        self._own_versions.append(published.location)
        return self.spark.read.schema(self.schema).parquet(published.location)

    def _remove_replaced(self) -> None:
        active_locations = {
            version.location
            for version in list_active_versions(self.spark, self.location)
        }
        superseded = [
            location
            for location in reversed(self._own_versions)
            if location not in active_locations
        ]
        for location in superseded[self.keep_replaced :]:
            fs, path = file_system(self.spark, location)
            fs.delete(path, True)
            self._own_versions.remove(location)
