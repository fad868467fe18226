"""Flatten nested columns and cast strings to numbers and dates.

Every step skips missing columns, so the same steps work on full records, partial records
and flat spreadsheets. They all support streaming DataFrames too.
"""

import logging
from collections.abc import Callable, Iterable, Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from reelwright.functions.dates import strict_date
from reelwright.functions.lists import (
    SEPARATOR,
    director_names,
    entry_count,
    join_names,
    when_non_empty,
)
from reelwright.functions.numbers import parse_number
from reelwright.sources.schema import ERROR_FIELDS

log = logging.getLogger(__name__)

# Record columns that no analysis uses.
UNUSED_COLUMNS = (
    "adult",
    "imdb_id",
    "original_title",
    "video",
    "homepage",
    *ERROR_FIELDS,
)
# The name field to extract from each nested column.
NAME_FIELDS = {
    "belongs_to_collection": "name",
    "genres": "name",
    "production_companies": "name",
    "spoken_languages": "english_name",
}
COUNTRY_FIELDS = {"origin_country": "name", "production_countries": "name"}
# Measures to cast to double. The id stays an integer, because a double can't represent every 64-bit value.
NUMBER_COLUMNS = (
    "budget",
    "revenue",
    "runtime",
    "vote_count",
    "vote_average",
    "popularity",
)
DATE_COLUMNS = ("release_date",)


def drop_unused_columns(
    records: DataFrame, columns: Iterable[str] = UNUSED_COLUMNS
) -> DataFrame:
    return records.drop(*columns)


def extract_names(
    records: DataFrame,
    fields: Mapping[str, str] = NAME_FIELDS,
    *,
    separator: str | None = SEPARATOR,
    skip_nulls: bool = False,
    on_unsupported: Literal["raise", "null"] = "raise",
) -> DataFrame:
    """Replace each nested column in ``fields`` with the given field of its struct or array elements.

    Arrays are joined with ``separator``, or kept as arrays if it is None; empty arrays become null.
    String columns pass through unchanged, so the operation is idempotent.
    """

    def flatten(name: str, data_type: DataType) -> Column:
        is_array = isinstance(data_type, ArrayType)
        element_type = data_type.elementType if is_array else data_type
        if not isinstance(element_type, StructType | StringType):
            if on_unsupported == "raise":
                raise TypeError(
                    f"Column {name} of type {data_type.simpleString()} holds no names"
                )
            log.warning(
                "Column %s of type %s holds no names and becomes null",
                name,
                data_type.simpleString(),
            )
            return F.lit(None).cast("string")
        names = F.col(
            f"{name}.{fields[name]}" if isinstance(element_type, StructType) else name
        )
        return _format_name_list(names, separator, skip_nulls) if is_array else names

    return records.withColumns(
        {
            c.name: flatten(c.name, c.dataType)
            for c in records.schema
            if c.name in fields
        }
    )


def _format_name_list(
    names: Column, separator: str | None, skip_nulls: bool = False
) -> Column:
    if separator is None:
        return when_non_empty(names, F.array_compact(names) if skip_nulls else names)
    return join_names(names, separator, skip_nulls)


def join_countries(records: DataFrame, separator: str | None = SEPARATOR) -> DataFrame:
    """Flatten the two country arrays. Unlike in other name columns, null elements are skipped."""
    return extract_names(records, COUNTRY_FIELDS, separator=separator, skip_nulls=True)


def flatten_credits(
    records: DataFrame, column: str = "credits", separator: str | None = SEPARATOR
) -> DataFrame:
    """Replace the credits struct with ``cast``, ``cast_size``, ``director`` and ``crew_size``."""
    if column not in records.columns:
        return records
    cast_names = F.col(f"{column}.cast.name")
    crew_path = f"{column}.crew"
    credit_columns = {
        "cast": _format_name_list(cast_names, separator),
        "cast_size": entry_count(cast_names),
        "director": director_names(crew_path, separator),
        "crew_size": entry_count(f"{crew_path}.job"),
    }
    return records.withColumns(credit_columns).drop(column)


def cast_numeric_columns(
    records: DataFrame, columns: Iterable[str] = NUMBER_COLUMNS
) -> DataFrame:
    """Cast ``columns`` to double. Strings that aren't plain decimal numbers become null."""
    return _cast_columns(records, columns, parse_number, "double")


def cast_date_columns(
    records: DataFrame, columns: Iterable[str] = DATE_COLUMNS
) -> DataFrame:
    """Cast ``columns`` to date. Strings that aren't valid yyyy-MM-dd dates become null."""
    return _cast_columns(records, columns, strict_date, "date")


def _cast_columns(
    records: DataFrame,
    columns: Iterable[str],
    parse: Callable[[str], Column],
    dtype: str,
) -> DataFrame:
    source_types = dict(records.dtypes)
    present = [name for name in columns if name in source_types]
    return records.withColumns(
        {
            name: (
                parse(name)
                if source_types[name] == "string"
                else F.col(name).try_cast(dtype)
            )
            for name in present
        }
    )


def flatten_records(records: DataFrame, separator: str | None = SEPARATOR) -> DataFrame:
    """Flatten and cast every row. With ``separator=None``, multi-valued name columns remain arrays."""
    with_names = extract_names(drop_unused_columns(records), separator=separator)
    flattened = flatten_credits(
        join_countries(with_names, separator), separator=separator
    )
    return cast_date_columns(cast_numeric_columns(flattened))
