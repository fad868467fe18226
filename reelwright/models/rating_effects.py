"""Estimate each actor's and director's effect on ratings, controlling for the others on the same films.

This is a ridge regression with one coefficient per person, too large for a single machine. It is solved by
preconditioned conjugate gradients (the Chronopoulos and Gear 1989 variant, which needs one Spark job
per iteration), with the vectors stored as columns of one DataFrame.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.films import load_films
from reelwright.operators.bipartite import AdjacencyList, bipartite
from reelwright.reports.rankings import MIN_VOTES
from reelwright.workspace import Staged, materialize

log = logging.getLogger(__name__)

ROLES = ("actor", "director")
PENALTY = 10.0
TOLERANCE = 0.01

_PERSON = ["role", "person_id"]


def rating_effects(
    films: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Estimate each actor's and director's ``effect`` on the rating, within ``tolerance`` of the exact solution.

    A film's predicted rating is the mean rating plus the effects of its actors and directors. The effects
    minimise the sum of squared errors plus an L2 term weighted by ``penalty``.

    Most people have a single film, and their effect is a fraction of that film's residual. The solver therefore
    covers only people with multiple films, and each film is down-weighted by its number of single-film people.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("penalty and tolerance must be positive")
    centered = _center_ratings(films)
    credits = centered.select("movie_id", F.posexplode("people").alias("role", "ids"))
    credits = credits.select("movie_id", "role", F.explode("ids").alias("person_id"))
    person_stats = credits.groupBy(*_PERSON).agg(
        F.count("*").alias("film_count"), F.min("movie_id").alias("movie_id")
    )
    terms = materialize(
        person_stats.withColumn("term", F.monotonically_increasing_id())
    )
    multi_film = terms.filter("film_count > 1").drop("movie_id")
    single_film = terms.filter("film_count = 1")

    with_counts = centered.join(
        single_film.groupBy("movie_id").count(), "movie_id", "left"
    ).fillna(0, "count")
    weighted = materialize(
        with_counts.select(
            "movie_id", "lift", (penalty / (penalty + F.col("count"))).alias("weight")
        )
    )
    edges = Staged(
        credits.join(multi_film, _PERSON)
        .select("movie_id", "term")
        .join(weighted, "movie_id")
    )
    with bipartite(edges, ["term"], ["movie_id", "weight"]) as (
        term_adjacency,
        film_adjacency,
    ):
        solution = _NormalEquations(term_adjacency, film_adjacency, penalty).solve(
            edges.rows, tolerance
        )
    effects = solution.rows_in(films.sparkSession).select("term", "effect")

    explained = (
        edges.rows.join(effects, "term")
        .groupBy("movie_id")
        .agg(F.sum("effect").alias("explained"))
    )
    residual_share = (
        (F.col("lift") - F.coalesce("explained", F.lit(0))) * F.col("weight") / penalty
    )
    residual_shares = weighted.join(explained, "movie_id", "left").select(
        "movie_id", residual_share.alias("effect")
    )
    columns = [
        F.get(F.lit(list(ROLES)), "role").alias("role"),
        "person_id",
        "film_count",
        "effect",
    ]
    return (
        multi_film.join(effects, "term")
        .select(*columns)
        .union(single_film.join(residual_shares, "movie_id").select(*columns))
    )


def _center_ratings(films: DataFrame) -> DataFrame:
    """Return films with enough votes, with the mean-centered rating (``lift``) and an array of ``people`` per role."""
    eligible_films = films.filter(
        F.isnotnull("vote_average") & (F.col("vote_count") >= MIN_VOTES)
    )
    rated = Staged(eligible_films, mean=F.avg("vote_average"))
    return rated.rows.select(
        F.col("id").alias("movie_id"),
        (F.col("vote_average") - rated.metrics["mean"]).alias("lift"),
        F.array(*(f"{role}_ids" for role in ROLES)).alias("people"),
    )


@dataclass(frozen=True)
class _NormalEquations:
    """``(X'WX + penalty) effect = X'W lift``, where X is the film-by-term design matrix and W the film weights."""

    of_term: AdjacencyList
    of_film: AdjacencyList
    penalty: float

    def solve(self, edges: DataFrame, tolerance: float) -> Staged:
        """Solve for the ``effect`` of each ``term``.

        Each iteration updates the effects along ``direction``; ``pull`` is the system matrix times that direction.
        """
        initial_state = edges.groupBy("term").agg(
            (F.sum("weight") + self.penalty).alias("diagonal"),
            F.expr("sum(weight * lift) AS residual"),
            *(F.lit(0.0).alias(name) for name in ("effect", "direction", "pull")),
        )
        state = self._probe(initial_state)
        gamma = alpha = math.inf
        iterations = 0
        # Every eigenvalue is at least the penalty, so residual norm / penalty bounds the error of every effect.
        while (
            error_bound := math.sqrt(state.metrics["residual"] or 0) / self.penalty
        ) > tolerance:
            beta = state.metrics["energy"] / gamma
            gamma = state.metrics["energy"]
            alpha = gamma / (state.metrics["curvature"] - beta * gamma / alpha)
            direction = F.col("guess") + beta * F.col("direction")
            matvec = F.col("response") + beta * F.col("pull")
            updates = {
                "effect": F.col("effect") + alpha * direction,
                "residual": F.col("residual") - alpha * matvec,
                "direction": direction,
                "pull": matvec,
            }
            previous_state = state
            state = self._probe(state.rows.withColumns(updates))
            previous_state.discard()
            iterations += 1
        log.info(
            "All effects are within %.4f of the exact ones after %d steps",
            error_bound,
            iterations,
        )
        return state

    def _probe(self, terms: DataFrame) -> Staged:
        """Stage ``terms`` with the Jacobi-preconditioned residual (``guess``) and its matrix product (``response``)."""
        preconditioned = terms.withColumn("guess", F.expr("residual / diagonal"))
        per_film = (
            self.of_term.send(preconditioned)
            .groupBy("movie_id")
            .agg(F.sum("guess").alias("shift"))
        )
        per_term = (
            self.of_film.send(per_film)
            .groupBy("term")
            .agg(F.expr("sum(weight * shift) AS shift"))
        )
        state = per_term.join(preconditioned, "term").withColumn(
            "response", F.col("shift") + self.penalty * F.col("guess")
        )
        return Staged(
            state.drop("shift"),
            residual=F.expr("sum(residual * residual)"),
            energy=F.expr("sum(residual * guess)"),
            curvature=F.expr("sum(response * guess)"),
        )


def people_rating_effects(
    spark: SparkSession, data_dir: str, penalty: float = PENALTY
) -> DataFrame:
    """Estimate each director's and actor's effect on ratings, controlling for the others on the same films."""
    return rating_effects(
        load_films(
            spark, data_dir, "vote_average", "vote_count", "actor_ids", "director_ids"
        ),
        penalty,
    )
