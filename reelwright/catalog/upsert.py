"""A persisted film table that supports out-of-order upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.build import CATALOG_COLUMNS, CATALOG_INPUT_SCHEMA
from reelwright.catalog.films import film_columns
from reelwright.catalog.quality import is_listed
from reelwright.functions.columns import alias_columns
from reelwright.sources.json_lines import parse_records
from reelwright.sources.tables import TABLE_SCHEMAS, empty_table, read_table
from reelwright.sources.upsert_table import UpsertTable
from reelwright.workspace import output_folder

# The latest fetch takes precedence. Ties prefer landed lines over archive rows, then the higher loader-assigned id.
ENTRY_ORDER = ("fetched_at", "from_line", "serial")


def _entries(records: DataFrame, serial_col: str, from_line: bool) -> DataFrame:
    metadata_cols = alias_columns(
        {"from_line": F.lit(from_line), "serial": serial_col, "listed": is_listed()}
    )
    return records.filter(F.isnotnull("id")).select(
        *film_columns(*CATALOG_COLUMNS), "fetched_at", *metadata_cols
    )


def archive_to_entries(movies: DataFrame) -> DataFrame:
    """Convert archive rows to ``FilmTable`` entries."""
    return _entries(movies, "record_id", from_line=False)


def lines_to_entries(lines: DataFrame) -> DataFrame:
    """Parse landed lines into ``FilmTable`` entries, dropping lines without a film id."""
    return _entries(
        parse_records(lines, CATALOG_INPUT_SCHEMA), "line_id", from_line=True
    )


class FilmTable:
    """Stores the latest entry per id, with the catalogue columns. Active films have ``listed`` set to true.

    A record that withdraws a film removes it from ``films`` but is retained as a tombstone, so a
    late-arriving older record can't reinsert the film.
    """

    def __init__(self, spark: SparkSession, location: str):
        schema = archive_to_entries(empty_table(spark, TABLE_SCHEMAS["movies"])).schema
        self.entries = UpsertTable(spark, location, schema, ["id"], ENTRY_ORDER)

    def merge(self, entries: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Apply inserts, updates and deletes. The merge is atomic and idempotent.

        Returns the latest row per id in ``entries``, whether or not it was applied.
        """
        return self.entries.merge(entries, batch_id)

    def films(self, *columns: str) -> DataFrame:
        """Return the listed films. If ``columns`` are given, read only those plus the id and ordering columns."""
        entries = (
            self.entries.read(*columns, "listed") if columns else self.entries.read()
        )
        return entries.filter("listed").drop("listed")


def merge_lines(
    table: FilmTable, lines: DataFrame, baseline: DataFrame | None = None
) -> DataFrame:
    """Merge landed ``lines`` into ``table`` and return the ``action`` for each previously or currently listed id.

    Actions compare the merged table with ``baseline``, which defaults to the films listed before the merge.
    """
    report_cols = ("title", "fetched_at", "vote_count", "revenue_musd")
    old_films = table.films("id") if baseline is None else baseline
    before = old_films.select("id", F.struct(*ENTRY_ORDER).alias("old_entry"))
    table.merge(lines_to_entries(lines))
    after = table.entries.read("listed", *report_cols)
    action = (
        F.when(F.isnull("old_entry"), "insert")
        .when(~F.col("listed"), "delete")
        .when(F.col("old_entry") != F.struct(*ENTRY_ORDER), "update")
        .otherwise("keep")
    )
    comparison = after.join(before, "id", "left").filter(
        F.col("listed") | F.isnotnull("old_entry")
    )
    return comparison.select("id", action.alias("action"), *report_cols)


def catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the archive and then the landed lines into a film table, and report the action for each film.

    If ``output`` already contains a table, its previously merged data is preserved.
    """
    table = FilmTable(spark, output_folder(spark, output))
    archive_entries = table.merge(
        archive_to_entries(read_table(spark, data_dir, "movies"))
    )
    return merge_lines(
        table,
        read_table(spark, data_dir, "movie_lines"),
        baseline=archive_entries.filter("listed"),
    )
