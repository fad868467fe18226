"""Degrees of separation: single-source shortest paths in the co-star graph.

The breadth-first search (BFS) expands one level per Spark job. Only the frontier is joined to the cached
adjacency lists, and only newly visited actors are written. Once the dense core has been visited, the remaining
graph splits into components. Each component that fits in one task is searched to completion locally, so a long
chain of films doesn't cost one job per level.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.films import load_films
from reelwright.operators.bipartite import bipartite
from reelwright.operators.components import connected_components
from reelwright.operators.skew import shuffle_partitions, splittable_join, task_rows
from reelwright.session import register_pickle_by_value
from reelwright.workspace import Staged, materialize

register_pickle_by_value(__name__)

# BFS depth at which small components are first split off. The interval doubles after each split.
_FIRST_SPLIT_DEPTH = 8
_PATH_SCHEMA = "person_id long, distance int, via_movie_id long"
# Among the remaining credits, only those of the most recently visited actors (the frontier) have a distance.
_ON_FRONTIER = "distance IS NOT NULL"
_UNREACHED = "distance IS NULL"


def compute_shortest_paths(films: DataFrame, centre: int | None = None) -> DataFrame:
    """Return each actor's ``distance`` from ``centre``, or null if the actor is unreachable.

    ``centre`` defaults to the actor with the most films. ``via_movie_id`` is the smallest id among the films
    that the actor shares with someone one hop closer.
    """
    credits = materialize(films).select(
        F.col("id").alias("movie_id"), F.explode("actor_ids").alias("person_id")
    )
    if centre is None:
        most_credited = (
            credits.groupBy("person_id")
            .count()
            .orderBy(F.desc("count"), "person_id")
            .first()
        )
        centre = most_credited.person_id if most_credited else None
    remaining = credits.withColumn("distance", F.when(F.col("person_id") == centre, 0))
    paths = [
        remaining.select(
            "person_id", "distance", F.lit(None).cast("long").alias("via_movie_id")
        )
    ]

    distances = range(1, _FIRST_SPLIT_DEPTH + 1)
    while remaining is not None:
        levels, remaining = _expand_frontier(remaining, distances)
        paths += levels
        if remaining is not None:
            component_paths, remaining = _search_small_components(remaining)
            paths.append(component_paths)
        distances = range(distances.stop, distances.stop + 2 * len(distances))

    # Every actor has initial placeholder rows and at most one row with a path, so max picks that path.
    path_aggs = [F.max(name).alias(name) for name in ("distance", "via_movie_id")]
    return reduce(DataFrame.unionByName, paths).groupBy("person_id").agg(*path_aggs)


def _expand_frontier(
    credits: DataFrame, distances: range
) -> tuple[list[DataFrame], DataFrame | None]:
    """Return the paths found at each of ``distances``, and the remaining credits (None if the frontier is empty)."""
    spark = credits.sparkSession
    edges = Staged(credits)
    levels = [edges.rows.filter(_ON_FRONTIER).select("person_id").distinct()]

    def union_actor_ids(level_dfs: list[DataFrame]) -> DataFrame:
        return reduce(
            DataFrame.union, (level.select("person_id") for level in level_dfs)
        )

    with bipartite(edges, ["person_id"], ["movie_id"]) as (person_adj, film_adj):
        for distance in distances:
            frontier_films = (
                person_adj.send(union_actor_ids(levels[-1:]))
                .select("movie_id")
                .distinct()
            )
            costars = (
                film_adj.send(frontier_films)
                .groupBy("person_id")
                .agg(F.min("movie_id").alias("via_movie_id"))
            )
            # A neighbour of the frontier is either unvisited or in one of the last two levels.
            next_frontier = Staged(
                costars.join(union_actor_ids(levels[-2:]), "person_id", "left_anti")
            )
            if not next_frontier.count:
                edges.discard()
                return levels[1:], None
            levels.append(
                next_frontier.rows_in(spark).withColumn("distance", F.lit(distance))
            )
    remaining = edges.rows.drop("distance").join(
        union_actor_ids(levels[:-1]), "person_id", "left_anti"
    )
    return levels[1:], materialize(
        remaining.join(levels[-1].drop("via_movie_id"), "person_id", "left")
    )


def _search_small_components(credits: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the paths in small components and the credits of any large ones. Unreachable components are dropped."""
    spark = credits.sparkSession
    first_actors = (
        credits.filter(_UNREACHED)
        .groupBy("movie_id")
        .agg(F.min("person_id").alias("node"))
    )
    edges = splittable_join(credits, first_actors, ["movie_id"])
    labelled = edges.join(
        connected_components(edges.filter(_UNREACHED).select("node", "person_id")),
        "node",
    )
    stats = labelled.groupBy("component").agg(
        F.count("*").alias("size"), F.count("distance").alias("ways_in")
    )
    is_large = F.col("size") > task_rows(spark)
    staged = Staged(
        splittable_join(labelled, stats.filter("ways_in > 0"), ["component"]),
        large=F.count_if(is_large),
    )

    batch_id = F.pmod(
        F.xxhash64("component"),
        max(shuffle_partitions(spark), staged.count // task_rows(spark)),
    )
    small_components = staged.rows.filter(~is_large).select(
        batch_id.alias("batch"), *credits.columns
    )
    paths = small_components.groupBy("batch").applyInArrow(
        _breadth_first_search, _PATH_SCHEMA
    )
    return paths, (
        staged.rows.filter(is_large).select(*credits.columns)
        if staged.metrics["large"]
        else None
    )


def _breadth_first_search(credits: pa.Table) -> pa.Table:
    """Continue the BFS in memory from the current frontier, over a batch of complete components."""
    movie_ids, movie_idx = np.unique(
        credits["movie_id"].to_numpy(), return_inverse=True
    )
    person_ids, person_idx = np.unique(
        credits["person_id"].to_numpy(), return_inverse=True
    )
    get_movie_credits = _build_credit_lookup(movie_idx)
    get_person_credits = _build_credit_lookup(person_idx)
    distances = np.full(len(person_ids), -1, np.int32)
    via_movie_idx = np.full(len(person_ids), -1)
    distances[person_idx] = credits["distance"].fill_null(-1).to_numpy()
    frontier = np.flatnonzero(distances >= 0)
    distance = distances.max()
    while len(frontier):
        credit_idx = get_movie_credits(
            np.unique(movie_idx[get_person_credits(frontier)])
        )
        credit_idx = credit_idx[distances[person_idx[credit_idx]] < 0]
        # Credits are ordered by film, so an actor's first credit gives the smallest connecting movie id.
        frontier, first_idx = np.unique(person_idx[credit_idx], return_index=True)
        distance += 1
        distances[frontier], via_movie_idx[frontier] = (
            distance,
            movie_idx[credit_idx[first_idx]],
        )
    paths = pa.table(
        {
            "person_id": person_ids,
            "distance": distances,
            "via_movie_id": movie_ids[via_movie_idx],
        }
    )
    return paths.filter(via_movie_idx >= 0)


def _build_credit_lookup(nodes: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Given each credit's node index, return a function that maps nodes to their credit indices, grouped by node."""
    credits_by_node = np.argsort(nodes)
    counts = np.bincount(nodes)
    end_offsets = np.cumsum(counts)

    def get_credits(query_nodes: np.ndarray) -> np.ndarray:
        offsets = np.repeat(
            end_offsets[query_nodes] - np.cumsum(counts[query_nodes]),
            counts[query_nodes],
        )
        return credits_by_node[np.arange(len(offsets)) + offsets]

    return get_credits


def degrees_of_separation(
    spark: SparkSession, data_dir: str, centre: int | None = None
) -> DataFrame:
    """Compute each actor's degrees of separation from ``centre``, by default the actor with the most films."""
    return compute_shortest_paths(load_films(spark, data_dir, "actor_ids"), centre)
