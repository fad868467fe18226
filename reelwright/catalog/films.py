"""Load the current films directly from the archive, selecting only the columns that a job needs.

A film is the latest record for an id, provided it has a title and is released. Columns shared with the catalogue
have the same semantics, so reports can run on either. Unlike in the catalogue, sparse records are kept.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.quality import ARCHIVE_ORDER, is_listed
from reelwright.functions.columns import ColumnOrName, alias_columns
from reelwright.functions.dates import decade, strict_date
from reelwright.functions.lists import (
    director_ids,
    director_names,
    distinct_ids,
    entry_count,
    join_names,
)
from reelwright.functions.numbers import known_millions, rating, zero_to_null
from reelwright.functions.text import real_text
from reelwright.operators.latest import latest_per_key
from reelwright.sources.published import read_stored
from reelwright.sources.tables import read_table

_DERIVED_COLUMNS: dict[str, Callable[[], Column]] = {
    "budget_musd": lambda: known_millions("budget"),
    "revenue_musd": lambda: known_millions("revenue"),
    "runtime": lambda: zero_to_null("runtime"),
    "vote_average": rating,
    "release_date": lambda: strict_date("release_date"),
    "release_year": lambda: F.year(strict_date("release_date")),
    "decade": lambda: decade(strict_date("release_date")),
    "overview": lambda: real_text("overview"),
    "tagline": lambda: real_text("tagline"),
    "belongs_to_collection": lambda: F.col("belongs_to_collection.name"),
    "collection_id": lambda: F.col("belongs_to_collection.id"),
    "genres": lambda: join_names("genres.name"),
    "production_companies": lambda: join_names("production_companies.name"),
    "production_countries": lambda: join_names(
        "production_countries.name", skip_nulls=True
    ),
    "origin_country": lambda: join_names("origin_country", skip_nulls=True),
    "spoken_languages": lambda: join_names("spoken_languages.english_name"),
    "cast": lambda: join_names("credits.cast.name"),
    "cast_size": lambda: entry_count("credits.cast.name"),
    "crew_size": lambda: entry_count("credits.crew.job"),
    "director": director_names,
    "actor_ids": lambda: distinct_ids("credits.cast.id"),
    "director_ids": director_ids,
    "person_ids": lambda: distinct_ids("credits.cast.id", "credits.crew.id"),
    "company_ids": lambda: distinct_ids("production_companies.id"),
}


@cache
def _film_column(name: str) -> Column:
    return (
        _DERIVED_COLUMNS[name]().alias(name)
        if name in _DERIVED_COLUMNS
        else F.col(name)
    )


def film_columns(*names: str) -> list[Column]:
    """Return expressions for the named film columns over a raw record. Non-derived columns are selected as is."""
    return [_film_column(name) for name in names]


def get_current_films(
    records: DataFrame, *columns: str, **extra: ColumnOrName
) -> DataFrame:
    """Return one row per film with its ``id``, the given ``columns``, and ``extra`` expressions over the raw record."""
    film = F.when(is_listed(), F.struct(*film_columns(*columns), *alias_columns(extra)))
    versions = records.filter(F.isnotnull("id")).select(
        "id", *ARCHIVE_ORDER, film.alias("film")
    )
    return (
        latest_per_key(versions, ["id"], ARCHIVE_ORDER)
        .filter(F.isnotnull("film"))
        .select("id", "film.*")
    )


def load_films(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    catalog: str | None = None,
    **extra: ColumnOrName
) -> DataFrame:
    """Load films from the stored ``catalog`` if given, or from the ``data_dir`` archive via ``get_current_films``."""
    if catalog:
        return read_stored(spark, catalog).select("id", *columns, *alias_columns(extra))
    return get_current_films(read_table(spark, data_dir, "movies"), *columns, **extra)
