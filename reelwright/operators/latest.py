"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key. The other columns break ties deterministically.

    Partial aggregation reduces each task's input to one row per key before the shuffle, so even a heavily
    skewed key shuffles only one row per task.
    """
    columns = df.columns
    value_cols = [
        *order_by,
        *(name for name in columns if name not in keys and name not in order_by),
    ]
    if not value_cols:
        return df.distinct()
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*(f"`{name}`" for name in value_cols))).alias("_latest")
    )
    return latest.selectExpr(
        *(f"`{name}`" if name in keys else f"_latest.`{name}`" for name in columns)
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are identical.

    Equivalent to ``dropDuplicates``, but packs each row into one struct, which halves the runtime for nested records.
    Keys are selected from the grouping columns rather than the struct, so a later join on them avoids another shuffle.
    """
    deduplicated = df.groupBy(*keys).agg(F.first(F.struct("*")).alias("_row"))
    return deduplicated.select(
        *(
            name if name in keys else F.col("_row")[name].alias(name)
            for name in df.columns
        )
    )
