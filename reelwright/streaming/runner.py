"""Shared streaming helpers: sinks, checkpointing and map-side deduplication of hot keys."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reelwright.session import is_local, preferred_settings

# The streams have no watermarks, so state grows with the number of distinct keys. RocksDB keeps it off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def deduplicate_locally(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate each Arrow batch on ``keys``, keeping the greatest row by ``order_by``, or the first if omitted.

    Spark shuffles every row of a stream to its state partition, so deduplicating first keeps a hot key from
    skewing one partition. Without hot keys, it isn't worth the Python serialization overhead.
    """
    keys, sort_keys = list(keys), [(name, "descending") for name in order_by]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranked = batch.sort_by(sort_keys) if sort_keys else batch
            indexed = pa.table(ranked.select(keys)).append_column(
                "row", pa.array(range(len(batch)), pa.int64())
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield ranked.take(first_indices["row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def append_to_table(
    stream: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Append each row of ``stream`` exactly once to the Parquet table ``<output>/rows``, and return that table."""
    spark = stream.sparkSession
    location = f"{output}/rows"
    _run_streaming_query(
        spark,
        stream.writeStream.format("parquet").option("path", location),
        output,
        every,
    )
    return spark.read.schema(stream.schema).parquet(location)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output: str,
    every: str | None = None,
    mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its id. The last batch may be replayed after a restart."""
    _run_streaming_query(
        stream.sparkSession,
        stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        output,
        every,
    )


def _run_streaming_query(
    spark: SparkSession, writer: DataStreamWriter, output: str, every: str | None
) -> None:
    """Resume from the checkpoint under ``output`` and run until all available input is processed.

    If ``every`` is set, such as ``"1 minute"``, run indefinitely with that trigger interval instead.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # Each shuffle partition has its own state store, and Spark's default of 200 is far too many for one machine.
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with preferred_settings(
        spark, STATE_SETTINGS | (local_settings if is_local(spark) else {})
    ):
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{output}/checkpoint")
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
