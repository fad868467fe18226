"""Row-quality rules: deduplicate by id, then check required columns, completeness and release status.

A rule is skipped if its column is missing.
"""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.columns import all_of, count_non_null
from reelwright.operators.latest import latest_per_key

log = logging.getLogger(__name__)

RELEASED = "Released"
REQUIRED_COLUMNS = ("id", "title")
MIN_VALUES = 10
# Sort columns used to select the latest archive row per id.
ARCHIVE_ORDER = ("fetched_at", "record_id")


def is_released() -> Column:
    return F.col("status").eqNullSafe(RELEASED)


def is_listed() -> Column:
    """Return whether a record counts as a film: it has a title and is released. The result is never null."""
    return F.isnotnull("title") & is_released()


def deduplicate(
    records: DataFrame, order_by: Sequence[str] = (), count_as: str | None = None
) -> DataFrame:
    """Keep the latest row per id according to ``order_by``.

    Without an id column, drop exact duplicates and, if ``count_as`` is given, store the occurrence count there.
    """
    if "id" in records.columns:
        return latest_per_key(records, ["id"], order_by)
    log.info("No id column: merging rows that are equal throughout")
    return (
        records.groupBy(*records.columns).agg(F.count("*").alias(count_as))
        if count_as
        else records.distinct()
    )


def drop_missing_required(
    records: DataFrame, columns: Iterable[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    present = records.columns
    return records.filter(
        all_of(F.isnotnull(name) for name in columns if name in present)
    )


def drop_sparse_rows(
    records: DataFrame, min_values: int = MIN_VALUES, ignore: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with fewer than ``min_values`` non-null columns, not counting those in ``ignore``."""
    return records.filter(
        count_non_null(name for name in records.columns if name not in ignore)
        >= min_values
    )


def filter_released(records: DataFrame) -> DataFrame:
    """Keep only released films and drop the status column."""
    if "status" not in records.columns:
        log.info("No status column: every row counts as released")
        return records
    return records.filter(is_released()).drop("status")


def select_films(
    records: DataFrame, order_by: Sequence[str] = (), min_values: int = MIN_VALUES
) -> DataFrame:
    """Apply all row-quality rules to cleaned records and drop the ``order_by`` columns.

    Deduplication runs first, so there is no fallback to an older record when the latest one is rejected.
    """
    latest = deduplicate(drop_missing_required(records, ["id"]), order_by).drop(
        *order_by
    )
    return filter_released(drop_sparse_rows(drop_missing_required(latest), min_values))
