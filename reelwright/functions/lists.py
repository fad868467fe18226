"""Helpers for arrays of names and ids, and their delimited string form.

Pass a field of an array of structs by its path, as in ``"genres.name"``. This enables nested column pruning
in Parquet, which Spark can't apply when a lambda selects the field.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.columns import ColumnOrName, as_column, alias_columns

SEPARATOR = "|"
DIRECTOR_JOB = "Director"


def when_non_empty(array_col: ColumnOrName, value: ColumnOrName) -> Column:
    """Return ``value``, or null if the array is null or empty."""
    return F.when(F.size(array_col) > 0, as_column(value))


def join_names(
    names: ColumnOrName, separator: str = SEPARATOR, skip_nulls: bool = False
) -> Column:
    """Join names in order, or return null for a null or empty array. Null names become empty strings unless skipped."""
    return when_non_empty(
        names, F.array_join(names, separator, None if skip_nulls else "")
    )


def split_names(names: ColumnOrName, separator: str = SEPARATOR) -> Column:
    """Split a delimited string, or an array of them, into trimmed, non-blank names.

    Duplicates are kept. Null input returns an empty array.
    """
    text = F.trim(F.concat_ws(separator, names))
    return F.array_remove(F.split(text, f" *{re.escape(separator)} *"), "")


def distinct_names(names: ColumnOrName) -> Column:
    """Split names with ``split_names`` and deduplicate them."""
    return F.array_distinct(split_names(names))


def distinct_ids(*id_lists: ColumnOrName) -> Column:
    """Return the distinct non-null ids from one or more arrays. Null arrays are treated as empty."""
    ids = F.concat(*(F.coalesce(id_list, F.array()) for id_list in id_lists))
    return F.array_except(ids, F.array(F.lit(None)))


def entry_count(array_col: ColumnOrName) -> Column:
    """Return the array length, including null elements, or 0 for a null array."""
    return F.coalesce(F.array_size(array_col), F.lit(0))


def select_struct_fields(array_path: str, *fields: str) -> Column:
    """Select ``fields`` from the array of structs at ``array_path``. Null elements become structs of nulls."""
    return F.arrays_zip(
        *alias_columns({field: f"{array_path}.{field}" for field in fields})
    )


def _mask_non_directors(crew: str, field: str, unknown: str | None = None) -> Column:
    """Return ``field`` for each director, defaulting to ``unknown``, and null for all other crew members."""

    def get_director_value(job: Column, value: Column) -> Column:
        return F.when(job == DIRECTOR_JOB, F.coalesce(value, F.lit(unknown)))

    return F.zip_with(f"{crew}.job", f"{crew}.{field}", get_director_value)


def director_ids(crew: str = "credits.crew") -> Column:
    """Return the distinct non-null ids of crew members whose job is exactly ``Director``."""
    return distinct_ids(_mask_non_directors(crew, "id"))


def director_names(
    crew: str = "credits.crew", separator: str | None = SEPARATOR
) -> Column:
    """Return director names in array order, joined unless ``separator`` is None.

    The result is null if the crew is null or empty, and empty if the crew has no director.
    """
    if separator is None:
        names = F.filter(
            select_struct_fields(crew, "job", "name"),
            lambda member: member["job"] == DIRECTOR_JOB,
        )["name"]
    else:
        names = F.concat_ws(separator, _mask_non_directors(crew, "name", unknown=""))
    return when_non_empty(f"{crew}.job", names)


def explode_people(df: DataFrame, array_col: ColumnOrName) -> DataFrame:
    """Explode an array of structs into one row per ``entry`` with a non-null id. The first field must be ``id``.

    ``counts`` is true only for each person's greatest entry in an array. Counting only those rows
    counts each film once per person and avoids a shuffle to deduplicate the pairs.
    """
    sorted_df = df.withColumn("_entries", F.sort_array(array_col, asc=False))
    exploded = sorted_df.select(
        "*", F.posexplode("_entries").alias("_place", "entry")
    ).filter(F.isnotnull("entry.id"))
    is_duplicate = F.get("_entries", F.col("_place") - 1)["id"].eqNullSafe(
        F.col("entry.id")
    )
    return exploded.withColumn("counts", ~is_duplicate).drop("_entries", "_place")
