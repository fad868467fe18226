"""Build the catalogue: one flat, cleaned row per released film."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwright.catalog.flatten import NAME_FIELDS, UNUSED_COLUMNS, flatten_records
from reelwright.catalog.quality import ARCHIVE_ORDER, select_films
from reelwright.catalog.repair import repair_values
from reelwright.functions.lists import SEPARATOR
from reelwright.sources.json_lines import parse_records
from reelwright.sources.published import Published, publish
from reelwright.sources.schema import RECORD_COLUMNS, RECORD_SCHEMA, prune_schema
from reelwright.sources.tables import read_table
from reelwright.workspace import output_folder

log = logging.getLogger(__name__)

# The catalogue's columns, in order.
CATALOG_COLUMNS = (
    "id",
    "title",
    "tagline",
    "release_date",
    "genres",
    "belongs_to_collection",
    "original_language",
    "budget_musd",
    "revenue_musd",
    "production_companies",
    "production_countries",
    "vote_count",
    "vote_average",
    "popularity",
    "runtime",
    "overview",
    "spoken_languages",
    "poster_path",
    "cast",
    "cast_size",
    "director",
    "crew_size",
    "backdrop_path",
    "origin_country",
)
# Sort columns used to select the latest ingested line per id.
LINE_ORDER = ("fetched_at", "line_id")

_NESTED_FIELDS = {
    **{column: [field] for column, field in NAME_FIELDS.items()},
    "production_countries": ["name"],
    "credits": ["cast.name", "crew.name", "crew.job"],
}
# The record schema pruned to the fields the catalogue needs, so parsing skips most credit fields.
CATALOG_INPUT_SCHEMA = prune_schema(
    RECORD_SCHEMA,
    [
        name
        for name in RECORD_COLUMNS
        if name not in UNUSED_COLUMNS and name not in _NESTED_FIELDS
    ]
    + [
        f"{name}.{field}" for name, fields in _NESTED_FIELDS.items() for field in fields
    ],
)


def clean_records(records: DataFrame, separator: str | None = SEPARATOR) -> DataFrame:
    """Flatten, cast and repair every row. No rows are dropped, so this also works on streaming DataFrames."""
    return repair_values(flatten_records(records, separator))


def order_columns(
    df: DataFrame, leading_columns: Sequence[str] = CATALOG_COLUMNS
) -> DataFrame:
    """Move ``leading_columns`` to the front in the given order, preserving the order of the remaining columns."""
    positions = {name: position for position, name in enumerate(leading_columns)}
    return df.select(
        *sorted(df.columns, key=lambda name: positions.get(name, len(positions)))
    )


def build_catalog(
    records: DataFrame, order_by: Sequence[str] = (), separator: str | None = SEPARATOR
) -> DataFrame:
    """Build the catalogue from raw ``records``, using the latest record per id according to ``order_by``.

    Rows are flattened before the only shuffle, so that names are shuffled instead of full credit structs.
    """
    return order_columns(select_films(clean_records(records, separator), order_by))


def build_catalog_from_lines(
    lines: DataFrame, order_by: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """Build the catalogue from the JSON strings in the ``line`` column. Malformed lines are skipped."""
    return build_catalog(
        parse_records(lines.select(*order_by, "line"), CATALOG_INPUT_SCHEMA).drop(
            "parsed"
        ),
        order_by,
    )


def write_catalog(catalog: DataFrame, output: str) -> Published:
    """Publish the catalogue, replacing the previous version, and log its size."""
    result = publish(catalog, output)
    log.info(
        "Catalogue of %d rows and %d columns written to %s",
        result.count,
        len(catalog.columns),
        result.location,
    )
    return result


def catalog_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the catalogue from the archive of raw records."""
    catalog = build_catalog(read_table(spark, data_dir, "movies"), ARCHIVE_ORDER)
    return write_catalog(catalog, output_folder(spark, output)).read()


def catalog_from_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the catalogue directly from the ingested JSON lines."""
    catalog = build_catalog_from_lines(read_table(spark, data_dir, "movie_lines"))
    return write_catalog(catalog, output_folder(spark, output)).read()


def catalog_with_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue with arrays instead of delimited strings, so names containing ``|`` stay intact."""
    return build_catalog(
        read_table(spark, data_dir, "movies"), ARCHIVE_ORDER, separator=None
    )


def flattened_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and cast every archive row, without repairing values or dropping rows."""
    return flatten_records(read_table(spark, data_dir, "movies"))


def repaired_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten, cast and repair every archive row, without dropping rows."""
    return order_columns(
        clean_records(read_table(spark, data_dir, "movies")),
        (*ARCHIVE_ORDER, *CATALOG_COLUMNS),
    )
