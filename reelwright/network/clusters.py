"""Connected components of people linked by shared films, and clusters of duplicate film ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.films import load_films
from reelwright.functions.text import title_key, trimmed_or_null
from reelwright.operators.components import connected_components
from reelwright.operators.skew import splittable_join
from reelwright.workspace import materialize


def find_people_components(films: DataFrame) -> DataFrame:
    """Return each person with their component's id (its smallest person id), person count and film count.

    Linking everyone in a film to its first person yields the same components as linking every pair.
    """
    film_people = materialize(
        films.filter(F.size("person_ids") > 0).select(
            F.get("person_ids", 0).alias("node"), "person_ids"
        )
    )
    people = connected_components(film_people.select("node", F.explode("person_ids")))
    summary = (
        people.join(film_people.groupBy("node").count(), "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("component_id"),
            F.count("*").alias("component_people"),
            F.sum("count").alias("component_films"),
        )
    )
    return (
        people.join(materialize(summary), "component")
        .drop("component")
        .withColumnRenamed("node", "person_id")
    )


def cluster_duplicates(films: DataFrame) -> DataFrame:
    """Cluster films that match on ``imdb_id`` or on title and release date, directly or transitively.

    ``keep_id`` is the id of the film with the most votes in the cluster.
    """
    match_keys = F.array(
        F.concat(F.lit("key "), trimmed_or_null("imdb_id")),
        F.concat(F.col("release_date").cast("string"), title_key("title")),
    )
    keyed = materialize(
        films.select("id", "vote_count", F.explode(match_keys).alias("mark")).dropna(
            subset="mark"
        )
    )
    dup_keys = (
        keyed.groupBy("mark")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("films"))
        .filter("films > 1")
    )
    edges = materialize(
        splittable_join(keyed, dup_keys, ["mark"]).select(
            "id", "first_id", "vote_count"
        )
    )
    components = connected_components(edges.select("id", "first_id")).withColumnRenamed(
        "node", "id"
    )

    members = edges.select("id", "vote_count").distinct().join(components, "id")
    clusters = members.groupBy("component").agg(
        F.min("id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.max_by("id", F.struct("vote_count", F.bitwise_not("id"))).alias("keep_id"),
    )
    return splittable_join(components, clusters, ["component"]).drop("component")


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all credited people into connected components based on shared films."""
    return find_people_components(load_films(spark, data_dir, "person_ids"))


def duplicate_film_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films duplicated under multiple ids and choose a canonical id for each."""
    return cluster_duplicates(
        load_films(spark, data_dir, "imdb_id", "title", "release_date", "vote_count")
    )
