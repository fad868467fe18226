"""Replace sentinel values with null and convert monetary amounts to millions. Missing columns are skipped."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame

from reelwright.functions.numbers import rating, to_millions, zero_to_null
from reelwright.functions.text import real_text

MONEY_COLUMNS = ("budget", "revenue")
ZERO_AS_NULL_COLUMNS = (*MONEY_COLUMNS, "runtime")
FREE_TEXT_COLUMNS = ("tagline", "overview")


def _apply_to_columns(
    records: DataFrame, transform: Callable[[str], Column], columns: Iterable[str]
) -> DataFrame:
    present = records.columns
    return records.withColumns(
        {name: transform(name) for name in columns if name in present}
    )


def nullify_zeros(
    records: DataFrame, columns: Iterable[str] = ZERO_AS_NULL_COLUMNS
) -> DataFrame:
    return _apply_to_columns(records, zero_to_null, columns)


def convert_money_to_millions(
    records: DataFrame, columns: Iterable[str] = MONEY_COLUMNS
) -> DataFrame:
    """Convert each USD column to millions and rename it to ``<name>_musd``."""
    new_names = {name: f"{name}_musd" for name in columns}
    return _apply_to_columns(records, to_millions, new_names).withColumnsRenamed(
        new_names
    )


def nullify_placeholders(
    records: DataFrame, columns: Iterable[str] = FREE_TEXT_COLUMNS
) -> DataFrame:
    return _apply_to_columns(records, real_text, columns)


def nullify_unvoted_ratings(records: DataFrame) -> DataFrame:
    if not {"vote_average", "vote_count"} <= set(records.columns):
        return records
    return records.withColumn("vote_average", rating())


def repair_values(records: DataFrame) -> DataFrame:
    """Apply all repairs. Zeros are nullified first, so tiny known amounts become 0.0 and unknown ones become null."""
    return nullify_unvoted_ratings(
        nullify_placeholders(convert_money_to_millions(nullify_zeros(records)))
    )
