"""Pairs of frequent collaborators, and pairs of films with similar casts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.films import load_films
from reelwright.functions.columns import make_struct
from reelwright.functions.numbers import money_total
from reelwright.operators.overlap import shared_groups, similar_sets
from reelwright.workspace import materialize


def _build_memberships(
    films: DataFrame, roles: tuple[str, str], *metric_cols: str
) -> DataFrame:
    """Explode each film's ``<role>_ids`` arrays into membership rows. Group size is the number of possible pairs."""
    size = F.size(f"{roles[0]}_ids").cast("long") * F.size(f"{roles[1]}_ids")
    ids_by_role = F.array(
        *(
            make_struct(role=F.lit(role), ids=f"{role}_ids")
            for role in dict.fromkeys(roles)
        )
    )
    group = make_struct(size=size, id="id", **{name: name for name in metric_cols})
    groups = materialize(films.filter(size > 0)).select(
        group.alias("group"), F.inline(ids_by_role)
    )
    return groups.select("role", F.explode("ids").alias("member"), "group")


def recurring_teams(films: DataFrame, min_films: int = 2) -> DataFrame:
    """Return actor-director pairs with at least ``min_films`` shared films, with total revenue and mean rating."""
    roles = ("actor", "director")
    shared_films = shared_groups(
        _build_memberships(films, roles, "revenue_musd", "vote_average"),
        roles,
        min_films,
    )
    return (
        shared_films.groupBy(
            F.col("a").alias("actor_id"), F.col("b").alias("director_id")
        )
        .agg(
            F.count("*").alias("film_count"),
            money_total("group.revenue_musd").alias("total_revenue_musd"),
            F.avg("group.vote_average").alias("mean_rating"),
        )
        .filter(F.col("film_count") >= min_films)
    )


def frequent_costars(films: DataFrame, min_films: int = 3) -> DataFrame:
    """Return actor pairs sharing at least ``min_films`` films. ``overlap`` is the Jaccard index of their film sets."""
    roles = ("actor", "actor")
    shared_films = shared_groups(_build_memberships(films, roles), roles, min_films)
    pairs = shared_films.groupBy(
        "a", "b", (F.col("a_groups") + F.col("b_groups")).alias("appearances")
    ).count()
    return pairs.filter(F.col("count") >= min_films).selectExpr(
        "a AS actor_a",
        "b AS actor_b",
        "count AS shared_films",
        "count / (appearances - count) AS overlap",
    )


def similar_casts(
    films: DataFrame, min_similarity: float = 0.5, min_actors: int = 3
) -> DataFrame:
    """Return film pairs whose casts have a Jaccard similarity of at least ``min_similarity``. The result is exact."""
    casts = films.filter(F.size("actor_ids") >= max(min_actors, 1)).select(
        "id", F.col("actor_ids").alias("items")
    )
    return similar_sets(casts, min_similarity).withColumnRenamed(
        "shared", "shared_actors"
    )


def actor_director_pairs(
    spark: SparkSession, data_dir: str, min_films: int = 2
) -> DataFrame:
    """Find recurring actor-director pairs, with the revenue and rating of their shared films."""
    films = load_films(
        spark, data_dir, "actor_ids", "director_ids", "revenue_musd", "vote_average"
    )
    return recurring_teams(films, min_films)


def costar_pairs(spark: SparkSession, data_dir: str, min_films: int = 3) -> DataFrame:
    """Find pairs of actors who share several films, and measure how much their filmographies overlap."""
    return frequent_costars(load_films(spark, data_dir, "actor_ids"), min_films)


def similar_films_by_cast(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.5
) -> DataFrame:
    """Find pairs of films with similar casts, such as sequels and duplicate entries."""
    return similar_casts(load_films(spark, data_dir, "actor_ids"), min_similarity)
