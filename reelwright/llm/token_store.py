"""On-disk storage for a tokenized corpus, with random access to individual tokens.

The token stream is split at document boundaries into segments of directly addressable codes. Each segment is one
row of an uncompressed Parquet table, so Spark handles the file commit on any storage and despite task failures.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwright.functions.columns import ColumnOrName
from reelwright.llm.addressable_codes import (
    CHUNK_WIDTHS,
    LEVEL_TYPE,
    Level,
    decode_at,
    decode,
    encode,
)
from reelwright.llm.batches import (
    lengths_to_offsets,
    split_bytes,
    select_id_and_text,
    cache_per_worker,
    rebatch_by_text_size,
)
from reelwright.llm.staging import low_footprint_settings, broadcast_if_small, stage
from reelwright.llm.token_ids import TextEncoder
from reelwright.session import register_pickle_by_value
from reelwright.sources.published import publish, read_published

register_pickle_by_value(__name__)

# ``part`` is the partition id of the writing task, and ``offset`` is the segment's token offset in that partition.
_SEGMENT_SCHEMA = f"part int, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, levels array<{LEVEL_TYPE}>"
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}
# Bin size, in tokens, for the range join between positions and segments.
_TOKENS_PER_CHUNK = 2**18


def write_tokens(
    docs: DataFrame,
    output: str,
    tokenizer_file: str,
    end_id: int,
    order: Sequence[ColumnOrName] = ("doc_id",),
    widths: Sequence[int] = (8, 4),
    segment_bytes: int = 2 * 2**20,
) -> "TokenStore":
    """Tokenize each text in full, append ``end_id``, and publish the token ids sorted ascending by ``order``.

    ``widths`` sets the bits per level. Each segment holds about ``segment_bytes`` of text, or one longer text.
    A null or empty text produces only the end id. Nulls sort first, ties are broken by id and then text, and
    duplicate rows are preserved. Empty input produces an empty store. Extra columns not in ``order`` are ignored.
    """
    if not widths or not set(widths) <= set(CHUNK_WIDTHS):
        raise ValueError(f"Each width must be one of {CHUNK_WIDTHS}")
    get_encoder = cache_per_worker(
        docs.sparkSession, TextEncoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in rebatch_by_text_size(batches, segment_bytes):
            ids, doc_offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, doc_offsets[1:], end_id)
            segment = (
                partition_id,
                offset,
                len(ids),
                batch["doc_id"].to_pylist(),
                np.diff(doc_offsets) + 1,
                encode(ids, widths),
            )
            yield pa.record_batch([[value] for value in segment], schema=schema)
            offset += len(ids)

    keyed_docs = docs.select(F.struct(*order).alias("place"), "doc_id", "text")
    sorted_docs = keyed_docs.repartitionByRange("place", "doc_id").sortWithinPartitions(
        "place", "doc_id", "text"
    )
    segments = select_id_and_text(sorted_docs).mapInArrow(
        encode_segments, _SEGMENT_SCHEMA
    )
    with low_footprint_settings(docs.sparkSession):
        return TokenStore(publish(segments, output, options=_FILE_OPTIONS).read())


@dataclass(frozen=True)
class TokenStore:
    """Reader for the output of ``write_tokens``. Positions are zero-based token offsets across the whole store."""

    segments: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        return cls(read_published(spark, path))

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""
        return self._placed().mapInArrow(
            _decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position``. Null and out-of-range positions are dropped."""
        segments = self._placed()
        bins = F.expr(
            f"sequence(start div {_TOKENS_PER_CHUNK}, (start + n_tokens - 1) div {_TOKENS_PER_CHUNK})"
        )
        ranges = segments.select("start", "n_tokens", F.explode(bins).alias("stretch"))
        requested = positions.select(F.col("position").cast("long")).distinct()
        joined = requested.withColumn(
            "stretch", F.expr(f"position div {_TOKENS_PER_CHUNK}")
        ).join(ranges, "stretch")
        in_range = joined.where("position >= start and position < start + n_tokens")
        by_segment = in_range.groupBy("start").agg(
            F.collect_list("position").alias("positions")
        )
        lookups = stage(by_segment, bytes=F.sum(32 + 8 * F.size("positions")))
        matched = segments.select("start", "levels").join(
            broadcast_if_small(lookups.rows, lookups.metrics["bytes"] or 0), "start"
        )
        return matched.mapInArrow(_access_tokens, "position long, token_id long")

    def _placed(self) -> DataFrame:
        """Return the segments with ``start``, the global position of each segment's first token."""
        sizes = self.segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        # The unpartitioned window processes only one row per write task, regardless of corpus size.
        starts = sizes.select(
            "part",
            (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("start"),
        )
        return self.segments.join(F.broadcast(starts), "part").withColumn(
            "start", F.col("start") + F.col("offset")
        )


def _iter_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, list[Level]]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (segment,) = batch.slice(row_index, 1).to_pylist()
            yield segment, [Level(**level) for level in segment["levels"]]


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment, levels in _iter_segments(batches):
        ids = decode(levels, segment["n_tokens"])
        doc_offsets = lengths_to_offsets(segment["doc_lengths"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": segment["start"] + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": split_bytes(ids.astype("<u4", copy=False), 4 * doc_offsets).cast(
                    pa.binary()
                ),
            }
        )


def _access_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment, levels in _iter_segments(batches):
        positions = np.array(segment["positions"])
        ids = decode_at(levels, positions - segment["start"])
        yield pa.record_batch({"position": positions, "token_id": ids.astype(np.int64)})
