"""Person centrality, computed with PageRank on the person-film bipartite graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.films import load_films
from reelwright.operators.bipartite import bipartite
from reelwright.workspace import Staged, materialize

DAMPING = 0.85
ITERATIONS = 20
# Truncate the lineage periodically: long plans are slow to optimize and to recompute after an executor is lost.
_ITERATIONS_PER_PLAN = 5
_FILM = ("movie_id", "people")


def influence_scores(
    films: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return each person's ``film_count`` and PageRank ``score``. The scores sum to 1.

    Each iteration distributes scores evenly from people to their films, then from films back to their people.
    Propagating through films makes the cost scale with the number of credits rather than pairs of people.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    credits = materialize(films).select(
        F.col("id").alias("movie_id"),
        F.size("person_ids").alias("people"),
        F.explode("person_ids").alias("person_id"),
    )
    person_stats = Staged(
        credits.groupBy("person_id").agg(
            F.count("*").alias("films"), *(F.min(name).alias(name) for name in _FILM)
        )
    )
    edges = Staged(_build_weighted_edges(credits, person_stats.rows)).replacing(
        person_stats
    )
    uniform_score = 1 / max(person_stats.count, 1)
    score = (
        (1 - damping) * uniform_score + damping * F.expr("sum(received / people)")
    ).alias("score")

    with bipartite(edges, ["person_id", "weight"], _FILM) as (person_adj, film_adj):
        film_scores = edges.rows.groupBy("movie_id").agg(
            (uniform_score * F.sum("weight")).alias("received")
        )
        checkpoint = None
        for iteration in range(1, iterations):
            scores = film_adj.send(film_scores).groupBy("person_id").agg(score)
            film_scores = (
                person_adj.send(scores)
                .groupBy("movie_id")
                .agg(F.expr("sum(score * weight) AS received"))
            )
            if iteration % _ITERATIONS_PER_PLAN == 0:
                checkpoint = Staged(film_scores).replacing(checkpoint)
                film_scores = checkpoint.rows
        film_scores = (
            Staged(film_scores).replacing(checkpoint, edges).rows_in(films.sparkSession)
        )
    return (
        credits.join(film_scores, "movie_id")
        .groupBy("person_id")
        .agg(F.count("*").alias("film_count"), score)
    )


def _build_weighted_edges(credits: DataFrame, person_stats: DataFrame) -> DataFrame:
    """Return person-film edges with a ``weight`` that scales the person's score contribution to the film.

    Most people have only one film, and all such people in a film have the same score, so they are collapsed
    into one representative edge weighted by their count.
    """
    recurring_people = person_stats.filter("films > 1").select(
        "person_id", (1 / F.col("films")).alias("weight")
    )
    collapsed_edges = (
        person_stats.filter("films = 1")
        .groupBy(*_FILM)
        .agg(F.min("person_id").alias("person_id"), F.count("*").alias("weight"))
    )
    return credits.join(recurring_people, "person_id").unionByName(collapsed_edges)


def people_influence(
    spark: SparkSession, data_dir: str, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute each person's PageRank centrality in the person-film graph."""
    return influence_scores(load_films(spark, data_dir, "person_ids"), iterations)
