"""Group and join billions of small integer records through Spark's shuffle by packing many records into each row.

Stored as its own Spark row, an n-gram takes several times the space of its source text. Instead, each task packs all
its records for a shard into one compressed blob (a cell), and Spark shuffles the cells. Records are the columns of an
int64 matrix whose leading rows are the key fields. Each task emits a key only once, and records are hash-partitioned
on the full key, so frequent keys don't cause skew.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from reelwright.llm.batches import hash_rows
from reelwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

CELL_SCHEMA = "shard long, records binary"

_LOOKUP_SCHEMA = f"{CELL_SCHEMA}, table long, source long"


@dataclass(frozen=True)
class ShardedTable:
    """A key-value table with one ``CELL_SCHEMA`` row per shard, for up to ``shards`` shards.

    Each record consists of its key fields followed by ``values`` value fields.
    """

    rows: DataFrame
    shards: int
    values: int


def pack(records: Sequence[np.ndarray]) -> bytes:
    """Compress a record matrix. Fields narrower than 8 bytes are split into separately entropy-coded byte planes."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    widths = [
        (int(field.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
        for field in records
    ]
    chunks = [
        compressor.compress(
            np.array([len(records), len(records[0]), *widths], "<i8").tobytes()
        )
    ]
    for field, width in zip(records, widths):
        field_bytes = np.ascontiguousarray(field, "<i8").view(np.uint8).reshape(-1, 8)
        for plane in [field_bytes] if width == 8 else field_bytes.T[:width]:
            chunks += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    num_fields, num_records = np.frombuffer(data, "<i8", 2).tolist()
    matrix_bytes = np.zeros((num_fields, num_records, 8), np.uint8)
    offset = 8 * (2 + num_fields)
    for field_bytes, width in zip(
        matrix_bytes, np.frombuffer(data, "<i8", num_fields, 16).tolist()
    ):
        planes = np.frombuffer(data, np.uint8, width * num_records, offset)
        if width == 8:
            field_bytes[:] = planes.reshape(num_records, 8)
        else:
            for byte_index, plane in enumerate(planes.reshape(width, num_records)):
                field_bytes[:, byte_index] = plane
        offset += width * num_records
    return matrix_bytes.view("<i8").reshape(num_fields, num_records)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one record per distinct key, in key order, and the inverse indices.

    The inverse indices map each record to its distinct key. Composite keys must not contain negative values.
    """
    encoded_keys = keys[0]
    for field in keys[1:]:
        bit_width = int(field.max(initial=0)).bit_length()
        if int(encoded_keys.max(initial=0)).bit_length() + bit_width > 63:
            encoded_keys = np.unique(encoded_keys, return_inverse=True)[1]
        encoded_keys = encoded_keys << bit_width | field
    unique_keys, inverse = np.unique(encoded_keys, return_inverse=True)
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return unique_indices, inverse


def sum_by_key(
    records: np.ndarray, num_key_fields: int, carried_fields: int = 0
) -> np.ndarray:
    """Aggregate to one record per key.

    The first ``carried_fields`` fields after the key must depend only on the key and are passed through unchanged.
    The remaining fields are summed.
    """
    unique_indices, inverse = distinct(records[:num_key_fields])
    totals = records.take(unique_indices, axis=1)
    for total, field in list(zip(totals, records))[num_key_fields + carried_fields :]:
        total[:] = 0
        np.add.at(total, inverse, field)
    return totals


def to_cells(records: np.ndarray, num_key_fields: int, shards: int) -> pa.Table:
    """Hash-partition records by key and pack them into one ``CELL_SCHEMA`` row per non-empty shard."""
    indices_by_shard = _partition_keys_by_shard(records[:num_key_fields], shards)
    return cell_table(
        indices_by_shard,
        (pack(records.take(indices, axis=1)) for indices in indices_by_shard.values()),
    )


def cell_table(shards: Iterable[int], cells: Iterable[bytes]) -> pa.Table:
    return pa.table(
        {
            "shard": pa.array(list(shards), pa.int64()),
            "records": pa.array(list(cells), pa.binary()),
        }
    )


def from_cells(cells: pa.Table) -> np.ndarray:
    """Unpack one or more cells into a single record matrix."""
    return np.concatenate([unpack(cell.as_py()) for cell in cells["records"]], axis=1)


def map_rows(
    df: DataFrame, convert: Callable[[dict], pa.Table], schema: str
) -> DataFrame:
    """Apply ``convert`` to one row at a time. Intended for rows that hold megabytes of data."""

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from convert(*batch.slice(row_index, 1).to_pylist()).to_batches()

    return df.mapInArrow(convert_batches, schema)


def look_up(
    sources: DataFrame,
    extract_keys: Callable[[dict], list[np.ndarray]],
    tables: Sequence[ShardedTable],
) -> DataFrame:
    """Look up each source row's keys in ``tables`` and return the packed responses.

    Rows of ``sources`` are identified by the ``source`` column. ``extract_keys`` returns one key matrix per table.
    """
    table_shapes = [(table.shards, table.values) for table in tables]

    def build_requests(row: dict) -> pa.Table:
        requests = []
        for table_index, (keys, (shards, _)) in enumerate(
            zip(extract_keys(row), table_shapes)
        ):
            cells = to_cells(keys.take(distinct(keys)[0], axis=1), len(keys), shards)
            tagged_cells = cells.append_column(
                "table", [np.full(len(cells), table_index)]
            )
            requests.append(
                tagged_cells.append_column(
                    "source", [np.full(len(cells), row["source"])]
                )
            )
        return pa.concat_tables(requests)

    def resolve_requests(requests: pa.Table, shard_cells: pa.Table) -> pa.Table:
        if not len(requests):
            return requests
        request_keys = [unpack(cell.as_py()) for cell in requests["records"]]
        num_key_fields, (_, num_value_fields) = (
            len(request_keys[0]),
            table_shapes[requests["table"][0].as_py()],
        )
        shard_records = (
            from_cells(shard_cells)
            if len(shard_cells)
            else np.zeros((num_key_fields + num_value_fields, 0), np.int64)
        )
        unique_indices, inverse = distinct(
            np.concatenate([shard_records[:num_key_fields], *request_keys], axis=1)
        )
        shard_key_ids, *request_key_ids = np.split(
            inverse,
            np.cumsum(
                [matrix.shape[1] for matrix in [shard_records, *request_keys[:-1]]]
            ),
        )
        values_by_key = np.zeros((num_value_fields, len(unique_indices)), np.int64)
        values_by_key[:, shard_key_ids] = shard_records[num_key_fields:]
        return requests.set_column(
            1,
            "records",
            [
                [
                    pack(values_by_key.take(key_ids, axis=1))
                    for key_ids in request_key_ids
                ]
            ],
        )

    requests_by_shard = map_rows(sources, build_requests, _LOOKUP_SCHEMA).groupBy(
        "table", "shard"
    )
    return requests_by_shard.cogroup(
        union_tagged_tables(tables).groupBy("table", "shard")
    ).applyInArrow(resolve_requests, _LOOKUP_SCHEMA)


def union_tagged_tables(tables: Sequence[ShardedTable]) -> DataFrame:
    """Union all ``tables``, tagging each row with its table's index in the ``table`` column."""
    tagged_dfs = (
        table.rows.selectExpr("shard", "records", f"{table_index}L as table")
        for table_index, table in enumerate(tables)
    )
    return reduce(DataFrame.union, tagged_dfs)


def get_lookup_values(
    keys: np.ndarray, responses: pa.Table, table_index: int, shards: int
) -> np.ndarray:
    """Return the values for one source's ``keys`` from its lookup responses. Keys missing from the table get 0."""
    unique_indices, inverse = distinct(keys)
    values = from_cells(
        responses.filter(responses["table"].to_numpy() == table_index).sort_by("shard")
    )
    value_indices = np.empty(len(unique_indices), np.int64)
    value_indices[
        np.concatenate(
            list(
                _partition_keys_by_shard(
                    keys.take(unique_indices, axis=1), shards
                ).values()
            )
        )
    ] = np.arange(len(unique_indices))
    return values.take(value_indices[inverse], axis=1)


def _partition_keys_by_shard(keys: np.ndarray, shards: int) -> dict[int, np.ndarray]:
    """Map each non-empty shard's ID to the indices of its keys, in ascending shard order."""
    shard_ids = (hash_rows(keys) % np.uint64(shards)).astype(np.min_scalar_type(shards))
    sorted_indices = np.argsort(shard_ids, kind="stable")
    shard_sizes = np.bincount(shard_ids)
    nonempty_shards = np.flatnonzero(shard_sizes)
    return dict(
        zip(
            nonempty_shards.tolist(),
            np.split(sorted_indices, np.cumsum(shard_sizes[nonempty_shards])[:-1]),
        )
    )
