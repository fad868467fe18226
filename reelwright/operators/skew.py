"""Join strategies for skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.workspace import Staged

# Maximum number of rows for one key, or one graph, to process in a single task.
TASK_ROWS_SETTING = "spark.reelwright.taskRows"
DEFAULT_TASK_ROWS = 250_000


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def splittable_join(
    df: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``keys`` so that adaptive query execution (AQE) can split a hot key.

    Spark splits a skewed join only when both sides come straight from a shuffle, and an aggregate on the
    join key skips that shuffle. Adding a hash of the keys to the join forces a shuffle on each side.
    """
    left, right = (
        side.withColumn("_hash", F.xxhash64(*keys)) for side in (df, aggregated_df)
    )
    return left.join(right, ["_hash", *keys], how).drop("_hash")


@dataclass(frozen=True)
class Blocks:
    """Salts skewed values of ``key`` by splitting their rows into blocks. A no-op when no value is skewed."""

    key: str
    crowded: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, key: str, block_rows: int) -> "Blocks":
        """Compute how many blocks each key needs to limit a block to roughly ``block_rows`` rows."""
        block_counts_df = df.groupBy(key).agg(
            F.ceil(F.count("*") / block_rows).alias("_blocks")
        )
        skewed_keys = Staged(block_counts_df.filter(F.col("_blocks") > 1))
        return cls(key, skewed_keys.rows if skewed_keys.count else None)

    @property
    def keys(self) -> list[str]:
        """The columns that identify a block: the key, plus the salt if any value is skewed."""
        return [self.key] if self.crowded is None else [self.key, "_block"]

    def deal(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Assign each row to one of its key's blocks by hashing the ``salt_by`` column."""
        return self._assign(
            df, F.pmod(F.xxhash64(salt_by), F.coalesce("_blocks", F.lit(1)))
        )

    def visit(self, df: DataFrame) -> DataFrame:
        """Replicate each row across all blocks of its key."""
        return self._assign(
            df, F.explode(F.sequence(F.lit(0), F.coalesce("_blocks", F.lit(1)) - 1))
        )

    def _assign(self, df: DataFrame, salt: Column) -> DataFrame:
        if self.crowded is None:
            return df
        return (
            df.join(self.crowded, self.key, "left")
            .withColumn("_block", salt)
            .drop("_blocks")
        )


def block_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str, block_rows: int = 200
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys to distribute their matches across tasks.

    Left rows are salted by ``spread_by`` and right rows are replicated for each salt value. ``left`` is read twice.
    """
    blocks = Blocks.of(left, key, block_rows)
    if blocks.crowded is None:
        return left.join(right, key)
    # An explicit partition count stops AQE from coalescing small partitions that fan out in the join.
    num_partitions = shuffle_partitions(left.sparkSession)
    salted_df = blocks.deal(left, spread_by).repartition(num_partitions, *blocks.keys)
    replicated_df = blocks.visit(right).repartition(num_partitions, *blocks.keys)
    return salted_df.join(replicated_df.hint("merge"), blocks.keys).drop("_block")
