"""Data profiling: row previews, schema descriptions, value counts and per-column statistics."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StructField, StructType

from reelwright.catalog.flatten import flatten_records
from reelwright.operators.ranking import top_per_group
from reelwright.sources.published import read_stored
from reelwright.sources.schema import RECORD_SCHEMA, leaf_paths
from reelwright.sources.tables import read_table

log = logging.getLogger(__name__)

# Flattened categorical columns included in value counts by default.
CATEGORY_COLUMNS = (
    "belongs_to_collection",
    "genres",
    "production_countries",
    "production_companies",
    "spoken_languages",
    "origin_country",
    "cast",
    "cast_size",
    "director",
    "crew_size",
)


def preview(df: DataFrame, columns: Sequence[str] = (), limit: int = 10) -> DataFrame:
    """Return up to ``limit`` rows to show or collect, optionally selecting only ``columns``."""
    return (df.select(*columns) if columns else df).limit(limit)


def describe_schema(df: DataFrame) -> str:
    """Return the column names, followed by the nested schema as a tree."""
    return (
        f"{len(df.columns)} columns: {', '.join(df.columns)}\n{df.schema.treeString()}"
    )


def value_counts(df: DataFrame, columns: Sequence[str], limit: int = 20) -> DataFrame:
    """Return the most frequent values in each of ``columns`` as strings, computed in a single pass.

    Null counts as a value. Missing columns are skipped with a warning.
    """
    present = [name for name in dict.fromkeys(columns) if name in df.columns]
    for name in sorted(set(columns) - set(present)):
        log.warning("Can't count the values of %s: there is no such column", name)
    name_value_pairs = F.array(
        *(F.struct(F.lit(name), F.col(name).cast("string")) for name in present)
    )
    counts = (
        df.select(
            F.inline(
                name_value_pairs.cast("array<struct<column_name:string,value:string>>")
            )
        )
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )
    ranked = top_per_group(
        counts, ["column_name"], [F.desc("row_count"), "value"], limit
    )
    return ranked.select("column_name", "position", "value", "row_count")


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType | StructType)


def _to_comparable_string(field: StructField) -> Column:
    """Convert a column to strings for equality comparison. Nulls stay null; zeros and empty values become ``""``.

    Array and struct contents aren't compared, so all non-empty ones map to the same placeholder.
    """
    value = F.col(field.name)
    if isinstance(field.dataType, NumericType):
        return F.when(value == 0, "").otherwise(value.cast("string"))
    if isinstance(field.dataType, ArrayType):
        return F.when(F.size(value) == 0, "").when(value.isNotNull(), "full")
    if isinstance(field.dataType, StructType):
        return F.when(value.isNotNull(), "full")
    return value.cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and empty counts for each column, plus exact distinct counts for scalar columns."""
    fields = df.schema.fields
    unpivoted = df.select(
        F.posexplode(F.array(*map(_to_comparable_string, fields))).alias(
            "place", "cell"
        )
    )
    frequencies = unpivoted.groupBy("place", "cell").count()
    # Add a zero-count row per column so that every column appears even when the input is empty.
    zero_counts = df.sparkSession.range(0, len(fields), 1, 1).select(
        F.col("id").cast("int"), F.lit(None), F.lit(0)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    profile = (
        frequencies.union(zero_counts)
        .groupBy("place")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(F.isnull("cell")).alias("null_count"),
            count_rows_where(F.col("cell") == "").alias("empty_count"),
            F.count("cell").alias("distinct_count"),
        )
    )
    column_name = F.get(F.lit(df.columns), "place")
    is_scalar = ~column_name.isin([field.name for field in fields if _is_nested(field)])
    distinct_count = F.when(is_scalar, F.col("distinct_count")).alias("distinct_count")
    return profile.select(
        column_name.alias("column_name"),
        "row_count",
        "null_count",
        "empty_count",
        distinct_count,
    )


def category_value_counts(
    spark: SparkSession,
    data_dir: str,
    counted: Sequence[str] = CATEGORY_COLUMNS,
    limit: int = 20,
    catalog: str | None = None,
) -> DataFrame:
    """Return the most frequent values in the ``counted`` columns of the flattened archive or a stored catalogue."""
    df = (
        read_stored(spark, catalog)
        if catalog
        else flatten_records(read_table(spark, data_dir, "movies"))
    )
    return value_counts(df, counted, limit)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, empty and distinct values in each raw record column of the archive."""
    # Reading one leaf field of an array or struct is enough to tell whether it is null or empty.
    fields = [leaf_paths(column.dataType, column.name)[0] for column in RECORD_SCHEMA]
    return profile_columns(read_table(spark, data_dir, "movies", fields))
