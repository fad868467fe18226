"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.columns import alias_columns
from reelwright.operators.running import group_sum, cumulative_sum, with_running


def cumulative_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's distinct non-null values with their ``frequency``, ``at_or_below`` and ``group_size``.

    Spark's built-in exact percentile collects all of a group's values in one task; this distributes them across tasks.
    """
    counts = (
        df.filter(F.isnotnull(column))
        .groupBy(*keys, column)
        .agg(F.count("*").alias("frequency"))
    )
    return with_running(
        counts,
        [column],
        keys,
        at_or_below=cumulative_sum("frequency"),
        group_size=group_sum("frequency"),
    )


def value_at_percent(column: str, percent: int) -> Column:
    """Aggregate ``cumulative_counts`` to the nearest-rank percentile: rank ceil(n * percent / 100) in a group of n."""
    return F.min(
        F.when(
            F.col("at_or_below") * 100 >= F.col("group_size") * percent, F.col(column)
        )
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per group that has non-null values, with one column per percentile. Nothing is interpolated."""
    quantile_exprs = {
        name: value_at_percent(column, percent) for name, percent in percentiles.items()
    }
    return (
        cumulative_counts(df, keys, column)
        .groupBy(*keys)
        .agg(*alias_columns(quantile_exprs))
    )
