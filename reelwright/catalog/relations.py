"""Normalize the films' array columns into separate credit, attribute and people tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.films import get_current_films
from reelwright.catalog.quality import ARCHIVE_ORDER
from reelwright.functions.columns import alias_columns, make_struct
from reelwright.functions.lists import explode_people, select_struct_fields
from reelwright.sources.published import publish
from reelwright.sources.tables import read_table
from reelwright.workspace import output_folder

# The field path to the names of each multi-valued attribute.
ATTRIBUTE_PATHS = {
    "genres": "genres.name",
    "production_companies": "production_companies.name",
    "production_countries": "production_countries.name",
    "spoken_languages": "spoken_languages.english_name",
    "origin_country": "origin_country",
}
_CREDIT_FIELDS = (
    *(
        f"credits.cast.{field}"
        for field in ("id", "name", "credit_id", "character", "order")
    ),
    *(f"credits.crew.{field}" for field in ("id", "name", "credit_id", "job")),
)


def unnest_credits(records: DataFrame) -> DataFrame:
    """Return one row per non-null cast or crew entry of each film, with its zero-based array position."""

    def extract(kind: str, role_field: str, billing_field: str | None = None) -> Column:
        def build_credit(entry: Column) -> Column:
            details = make_struct(
                person_id=entry["id"],
                name=entry["name"],
                credit_id=entry["credit_id"],
                role=entry[role_field],
                billing=(
                    entry[billing_field] if billing_field else F.lit(None).cast("int")
                ),
            )
            return F.when(entry.isNotNull(), details)

        return make_struct(
            kind=F.lit(kind), entries=F.transform(f"credits.{kind}", build_credit)
        )

    films = get_current_films(
        records,
        lists=F.array(extract("cast", "character", "order"), extract("crew", "job")),
    )
    return (
        films.select(F.col("id").alias("movie_id"), F.inline("lists"))
        .select(
            "movie_id", "kind", F.posexplode("entries").alias("list_position", "credit")
        )
        .filter(F.isnotnull("credit"))
        .select("movie_id", "kind", "list_position", "credit.*")
    )


def unnest_attributes(records: DataFrame) -> DataFrame:
    """Return one row per film, attribute and distinct trimmed name, with the name's first array position."""
    attributes = F.array(
        *(
            make_struct(attribute=F.lit(name), names=path)
            for name, path in ATTRIBUTE_PATHS.items()
        )
    )
    exploded = (
        get_current_films(records, lists=attributes)
        .select(F.col("id").alias("movie_id"), F.inline("lists"))
        .withColumn("names", F.transform("names", lambda name: F.trim(name)))
        .withColumn("name", F.explode(F.array_distinct("names")))
    )
    first_position = (F.array_position("names", F.col("name")) - 1).cast("int")
    return exploded.filter(F.col("name") != "").select(
        "movie_id", "attribute", "name", first_position.alias("first_position")
    )


def summarize_people(records: DataFrame) -> DataFrame:
    """Return one row per person with their most frequently credited name, film counts and active years."""
    people_by_kind = {
        kind: select_struct_fields(f"credits.{kind}", "id", "name")
        for kind in ("cast", "crew")
    }
    films = get_current_films(records, "release_year", "director_ids", **people_by_kind)
    unpivoted = films.unpivot(
        ["release_year", "director_ids"], list(people_by_kind), "kind", "people"
    )
    is_cast, is_crew = (
        F.col("counts") & (F.col("kind") == kind) for kind in people_by_kind
    )
    is_director = is_crew & F.array_contains("director_ids", F.col("entry.id"))
    count_conditions = {
        "cast_films": is_cast,
        "crew_films": is_crew,
        "directed_films": is_director,
    }
    entries = explode_people(unpivoted, "people").select(
        "entry.*", "release_year", *alias_columns(count_conditions)
    )
    per_name = entries.groupBy(F.col("id").alias("person_id"), "name").agg(
        F.count("*").alias("entries"),
        *(F.count_if(name).alias(name) for name in count_conditions),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
    )
    return per_name.groupBy("person_id").agg(
        F.min(F.when(F.isnotnull("name"), F.struct(-F.col("entries"), "name")))[
            "name"
        ].alias("name"),
        *(F.sum(name).alias(name) for name in count_conditions),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )


def credits_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all cast and crew entries as one flat table that preserves person ids, roles and order."""
    records = read_table(
        spark,
        data_dir,
        "movies",
        fields=[*ARCHIVE_ORDER, "id", "title", "status", *_CREDIT_FIELDS],
    )
    return publish(unnest_credits(records), output_folder(spark, output)).read()


def attribute_bridge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each film's genres, studios, countries and languages as a bridge table with one value per row."""
    return publish(
        unnest_attributes(read_table(spark, data_dir, "movies")),
        output_folder(spark, output),
    ).read()


def people_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every credited person with their most frequent name, film counts and active years."""
    return summarize_people(read_table(spark, data_dir, "movies"))
