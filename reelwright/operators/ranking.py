"""Top-N selection, full rankings and deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwright.functions.columns import ColumnOrName
from reelwright.operators.running import SortedSlices, row_position
from reelwright.operators.skew import shuffle_partitions, task_rows
from reelwright.workspace import Staged

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, with their ``position``. Each task keeps only its local top N."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )


def rank_all(
    df: DataFrame, order_by: Sequence[ColumnOrName], keys: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Return all rows with their ``position`` by ``order_by`` within each ``keys`` group, and the total row count."""
    if keys:
        ranked = SortedSlices.of(df, order_by, keys).with_running(
            position=row_position()
        )
        return ranked.rows, ranked.row_count
    # Each task numbers its sorted range partition as it writes, starting from its partition id times 2**33.
    sorted_df = df.orderBy(*order_by).withColumn(
        "_number", F.monotonically_increasing_id()
    )
    numbered = Staged(sorted_df, last=F.max("_number"))
    partitioned = numbered.rows.withColumn("_range", F.shiftright("_number", 33))
    position = F.col("_number") % 2**33 + 1
    if (numbered.metrics["last"] or 0) >= numbered.count > 0:
        preceding_count = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
        # Safe to broadcast: there is one row per partition, regardless of data size.
        offsets = F.broadcast(
            partitioned.groupBy("_range")
            .count()
            .select("_range", preceding_count.alias("_earlier"))
        )
        partitioned = partitioned.join(offsets, "_range")
        position = position + F.col("_earlier")
    return partitioned.select(*df.columns, position.alias("position")), numbered.count


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their ``position``.

    For small limits, Spark's window group limit keeps only each task's top rows before the shuffle. Larger
    limits filter a full distributed ranking, so no task has to sort an entire group.
    """
    if limit < int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn("position", position).filter(F.col("position") <= limit)
    ranked, _ = rank_all(df, order_by, keys)
    return ranked.filter(F.col("position") <= limit).withColumn(
        "position", F.col("position").cast("int")
    )


def stable_sample(df: DataFrame, key: str, size: int, seed: int = 42) -> DataFrame:
    """Uniformly sample ``size`` rows, or all rows if there are fewer. The same keys and seed give the same sample."""
    spark = df.sparkSession
    key_hash = F.xxhash64(F.lit(seed), key)
    if shuffle_partitions(spark) * size > task_rows(spark):
        # Prefilter so tasks don't each send a full sample to the final task. Higher hashes are almost never selected.
        fraction = F.try_divide(F.lit(2 * size + 100), df.agg(F.count("*")).scalar())
        df = df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
    return df.orderBy(key_hash, key).limit(size)
