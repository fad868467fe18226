"""Convert between JSON lines and typed, nested records."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.profile import describe_schema
from reelwright.functions.columns import alias_columns
from reelwright.functions.json_text import is_white_space
from reelwright.operators.latest import deduplicate_by_key
from reelwright.sources.json_lines import parse_records, read_lines, write_records
from reelwright.sources.published import Published, publish
from reelwright.sources.schema import RECORD_COLUMNS
from reelwright.sources.tables import read_table
from reelwright.workspace import output_folder

log = logging.getLogger(__name__)


def _nested_summary() -> list[Column]:
    """Return columns for the collection name and the genre, cast and crew counts. A null array has a null count."""
    return alias_columns(
        {
            "collection_name": "belongs_to_collection.name",
            "genre_count": F.array_size("genres.name"),
            "cast_count": F.array_size("credits.cast.name"),
            "crew_count": F.array_size("credits.crew.name"),
        }
    )


def stage_lines(lines: DataFrame, output: str) -> Published:
    """Parse the non-blank ``lines`` and publish them as Parquet, so downstream jobs can use column pruning."""
    records = parse_records(lines.filter(~is_white_space("line")))
    published = publish(records, output)
    log.info(
        "%d records written to %s with %s",
        published.count,
        published.location,
        describe_schema(records),
    )
    return published


def read_landed_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lines_folder: str | None = None,
) -> DataFrame:
    """Write the landed lines as a table of typed records, and return the main fields of each.

    The lines come from the ``movie_lines`` table, or from the JSON-lines files in ``lines_folder``.
    """
    lines = (
        read_lines(spark, lines_folder)
        if lines_folder
        else read_table(spark, data_dir, "movie_lines")
    )
    records = stage_lines(lines, output_folder(spark, output)).read()
    return records.select(
        *("line_id", "parsed", "id", "title", "release_date", "status"),
        *("budget", "revenue", "runtime", "vote_count", "vote_average", "popularity"),
        *_nested_summary(),
        F.get("credits.cast.name", 0).alias("first_cast_name"),
    )


def export_records(movies: DataFrame, output: str) -> Published:
    """Publish each distinct archive record as one JSON line, with its ``record_id``."""
    published = write_records(
        deduplicate_by_key(movies.select("record_id", *RECORD_COLUMNS), ["record_id"]),
        output,
    )
    log.info("%d records exported to %s", published.count, published.location)
    return published


def records_export_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the archive as JSON lines, and return the main fields of each record as read back from the files."""
    exported = export_records(
        read_table(spark, data_dir, "movies"), output_folder(spark, output)
    ).read()
    text_cols = ("title", "original_title", "tagline", "overview")
    return exported.select(
        "record_id", "id", *text_cols, "budget", "popularity", *_nested_summary()
    )
