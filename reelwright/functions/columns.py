"""Helpers for building and combining column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return F.named_struct(
        *(arg for name, value in fields.items() for arg in (F.lit(name), value))
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND. Returns true if there are no conditions."""
    return reduce(and_, conditions, F.lit(True))


def count_non_null(columns: Iterable[ColumnOrName]) -> Column:
    """Count the non-null ``columns`` in each row. NaN and empty strings count as non-null."""
    return reduce(
        add, (F.isnotnull(column).cast("int") for column in columns), F.lit(0)
    )


def with_stored(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator so that predicate pushdown doesn't evaluate it again."""
    return rows.withColumn(name, F.explode(F.array(value)))
