"""Detect communities of frequent collaborators using label propagation on the person-film bipartite graph."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.catalog.films import load_films
from reelwright.operators.bipartite import AdjacencyList, bipartite
from reelwright.operators.skew import splittable_join, task_rows
from reelwright.workspace import Staged

log = logging.getLogger(__name__)

MIN_COMMUNITY_SIZE = 3
MIN_COMMUNITY_FILMS = 2


def _count_with_tiebreaker(candidate_col: str) -> Column:
    """Return ``count`` plus a fractional hash-based tiebreaker. Breaking ties by id would favour the oldest ids."""
    return F.col("count") + F.hash(candidate_col) / 2**33


def _majority_vote(votes: DataFrame, node_col: str) -> DataFrame:
    """Return the most frequent ``label`` per ``node_col``, its vote count (``agreeing``) and the ``total`` votes."""
    vote_counts = votes.groupBy(node_col, "label").count()
    majority_label = F.max_by("label", _count_with_tiebreaker("label"))
    return vote_counts.groupBy(node_col).agg(
        majority_label.alias("label"),
        F.max("count").alias("agreeing"),
        F.sum("count").alias("total"),
    )


class _Side:
    """State of one side of the graph (people or films): the current ``labels``, with a ``changed`` flag per node."""

    def __init__(self, node: str, neighbours: AdjacencyList, broadcast_limit: int):
        self.node = node
        self.neighbours = neighbours
        self._few = broadcast_limit
        self.labels: Staged | None = None

    def follow(self, other: "_Side") -> None:
        """Update labels by majority vote of the ``other`` side, recomputing only nodes with a changed neighbour."""
        other_labels = other.labels.rows.select(other.node, "label")
        if self.labels is None:
            self.hold(
                _majority_vote(
                    other.neighbours.send(other_labels), self.node
                ).withColumn("changed", F.lit(True))
            )
            return
        active_nodes = (
            other.neighbours.send(other.labels.rows.filter("changed"))
            .select(self.node)
            .distinct()
        )
        active_edges = self.neighbours.send(active_nodes)
        broadcast_limit = self._few
        if (
            other.labels.metrics["reach"] > broadcast_limit
            or self.labels.count + other.labels.count <= broadcast_limit
        ):
            self._recount(
                other.neighbours.attach(active_edges, other_labels), is_small=False
            )
            return
        # On larger graphs the last few nodes take more iterations to converge, so avoid a full shuffle in each one.
        staged_edges = Staged(active_edges)
        if staged_edges.count <= broadcast_limit:
            self._recount(
                other_labels.join(F.broadcast(staged_edges.rows), other.node),
                is_small=True,
            )
        else:
            self._recount(
                other.neighbours.attach(staged_edges.rows, other_labels), is_small=True
            )
        staged_edges.discard()

    def _recount(self, votes: DataFrame, is_small: bool) -> None:
        """Assign the nodes in ``votes`` their majority label. If ``is_small``, broadcast updates to avoid a shuffle."""
        majority = _majority_vote(votes, self.node)
        value_cols = majority.columns[1:]
        updates = majority.select(self.node, F.struct(*value_cols).alias("fresh"))
        joined = self.labels.rows.join(
            F.broadcast(updates) if is_small else updates, self.node, "left"
        )
        merged_cols = (
            F.coalesce(f"fresh.{name}", name).alias(name) for name in value_cols
        )
        self.hold(
            joined.select(
                self.node, *merged_cols, F.expr("fresh.label != label AS changed")
            )
        )

    def hold(self, labels: DataFrame) -> None:
        affected_edge_count = F.expr("sum(if(changed, total, 0))")
        staged = Staged(
            labels,
            changes=F.count_if("changed"),
            agreed=F.sum("agreeing"),
            reach=affected_edge_count,
        )
        self.labels = staged.replacing(self.labels)


def propagate_labels(films: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label each recurring person and each of their films with the most frequent ``label`` among its neighbours.

    People and films are updated alternately until no label changes. Convergence is guaranteed: every change either
    increases the number of edges with matching labels, or preserves it and moves to a label with a higher tiebreaker.
    """
    staged_films = Staged(films)
    credits = staged_films.rows.select(
        F.col("id").alias("movie_id"), F.explode("person_ids").alias("person_id")
    )
    recurring_people = (
        credits.groupBy("person_id")
        .count()
        .filter(F.col("count") >= MIN_COMMUNITY_FILMS)
    )
    edges = Staged(splittable_join(credits, recurring_people, ["person_id"])).replacing(
        staged_films
    )

    # Seed each film with its lowest-degree recurring person. Seeding from hubs would let one label dominate the graph.
    min_degree_person = F.min_by("person_id", _count_with_tiebreaker("person_id"))
    initial_labels = edges.rows.groupBy("movie_id").agg(
        min_degree_person.alias("label")
    )
    with bipartite(edges, ["person_id"], ["movie_id"]) as (person_adj, film_adj):
        broadcast_limit = task_rows(films.sparkSession)
        people = _Side("person_id", person_adj, broadcast_limit)
        movies = _Side("movie_id", film_adj, broadcast_limit)
        people.hold(
            _majority_vote(film_adj.send(initial_labels), "person_id").withColumn(
                "changed", F.lit(True)
            )
        )
        source, target = people, movies
        while True:
            target.follow(source)
            if not target.labels.metrics["changes"]:
                break
            source, target = target, source
    edges.discard()
    log.info(
        "%d of %d credits of regulars lie within their circles",
        people.labels.metrics["agreed"] or 0,
        edges.count,
    )
    return people.labels.rows_in(films.sparkSession), movies.labels.rows_in(
        films.sparkSession
    )


def detect_communities(
    films: DataFrame, min_size: int = MIN_COMMUNITY_SIZE
) -> DataFrame:
    """Return one row per member of each community with at least ``min_size`` people.

    A member has at least two films in the community, and those make up at least half of the member's films.
    ``community_id`` is the community's smallest person id. ``cohesion`` is the fraction of all its members'
    credits that belong to the community's films.
    """
    person_labels, _ = propagate_labels(films)
    people = person_labels.withColumnsRenamed(
        {"total": "film_count", "agreeing": "community_films"}
    )
    members = people.filter(
        F.col("community_films")
        >= F.greatest(F.lit(MIN_COMMUNITY_FILMS), F.col("film_count") / 2)
    )
    communities = members.groupBy("label").agg(
        F.min("person_id").alias("community_id"),
        F.count("*").alias("community_size"),
        (F.sum("community_films") / F.sum("film_count")).alias("cohesion"),
    )
    assigned = splittable_join(
        members, communities.filter(F.col("community_size") >= min_size), ["label"]
    )
    return assigned.select(
        "person_id",
        "community_id",
        "community_size",
        "cohesion",
        "film_count",
        "community_films",
    )


def collaboration_communities(
    spark: SparkSession, data_dir: str, min_size: int = MIN_COMMUNITY_SIZE
) -> DataFrame:
    """Find communities of cast and crew who frequently work together within the collaboration network."""
    return detect_communities(load_films(spark, data_dir, "person_ids"), min_size)
