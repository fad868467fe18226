from collections import Counter, defaultdict
from random import Random

import pytest

from reelwright.catalog.films import load_films
from reelwright.network import circles
from reelwright.network.circles import detect_communities, propagate_labels
from reelwright.network.clusters import (
    collaboration_components,
    duplicate_film_clusters,
)
from reelwright.network.influence import people_influence
from reelwright.network.separation import degrees_of_separation, compute_shortest_paths
from reelwright.operators.skew import TASK_ROWS_SETTING
from reelwright.workspace import Staged
from tests import brute_force
from tests.support import (
    film_rows,
    movie,
    sample_dir,
    settings,
    table,
    collect_sorted_tuples,
    watching_jobs,
    write_tables,
)


def people_by_film(data_dir: str, column: str) -> dict[int, list[int]]:
    return {film["id"]: film[column] or [] for film in film_rows(data_dir)}


def test_components(spark, any_dir):
    films = people_by_film(any_dir, "person_ids")
    component_by_person = brute_force.components_of(films.values())
    film_counts = Counter(
        component_by_person[people[0]] for people in films.values() if people
    )
    component_stats = {
        nodes: (min(nodes), len(nodes), count) for nodes, count in film_counts.items()
    }
    expected = sorted(
        (person, *component_stats[nodes])
        for person, nodes in component_by_person.items()
    )
    assert collect_sorted_tuples(collaboration_components(spark, any_dir)) == expected


def test_degrees_of_separation(spark, any_dir):
    assert collect_sorted_tuples(
        degrees_of_separation(spark, any_dir)
    ) == brute_force.separation(people_by_film(any_dir, "actor_ids"))


@pytest.mark.parametrize(("length", "task_rows"), [(500, 10_000), (14, 20), (14, 8)])
def test_shortest_paths_fully_traverse_long_chains(spark, length, task_rows):
    cycle = {n: [n, (n + 1) % 23] for n in range(23)}
    chain = {1000 - n: [0 if n == 0 else 100 + n, 101 + n] for n in range(length)}
    films = {**cycle, **chain, -5: [104, 105], 2000: [3000, 3001]}
    with settings(spark, {TASK_ROWS_SETTING: str(task_rows)}):
        paths_df = compute_shortest_paths(
            table(spark, list(films.items()), "id long, actor_ids array<long>"),
            centre=0,
        )
        assert collect_sorted_tuples(paths_df) == brute_force.separation(
            films, centre=0
        )


def test_influence(spark, any_dir):
    films = people_by_film(any_dir, "person_ids")
    rows = people_influence(spark, any_dir).collect()
    assert {row.person_id: row.film_count for row in rows} == brute_force.film_counts(
        films
    )
    assert {row.person_id: row.score for row in rows} == pytest.approx(
        brute_force.influence(films, 20), rel=1e-9
    )


def test_duplicates_are_linked_transitively_by_imdb_id_and_title(spark, tmp_path):
    date_fields = {"release_date": "2001-01-01"}
    rows = [
        movie(1, 1, imdb_id="k1"),
        movie(2, 2, imdb_id=" k1 ", title="Heat", vote_count=5, **date_fields),
        movie(3, 3, imdb_id="k2", title=" HEAT", vote_count=5, **date_fields),
        movie(4, 4, imdb_id="k2"),
        movie(5, 5, imdb_id="", title="Héat", **date_fields),
        movie(6, 6, imdb_id="", title="Heat"),
    ]
    clusters_df = duplicate_film_clusters(spark, write_tables(tmp_path, movies=rows))
    assert collect_sorted_tuples(clusters_df) == [
        (film_id, 1, 4, 2) for film_id in (1, 2, 3, 4)
    ]


def test_detects_planted_communities_despite_hub_and_noise_edges(spark):
    rng = Random(2)
    hub_id = 1
    communities = [range(start, start + 10) for start in range(100, 1300, 100)]
    casts = [rng.sample(community, 6) for community in communities for _ in range(15)]
    films = [
        (
            n,
            list(
                {
                    *cast,
                    10_000 + n,
                    hub_id if n % 3 == 0 else rng.choice(rng.choice(communities)),
                }
            ),
        )
        for n, cast in enumerate(casts)
    ]
    films_df = table(spark, [*films, (999, [])], "id long, person_ids array<long>")
    actual = collect_sorted_tuples(
        detect_communities(films_df), "person_id", "community_id", "community_size"
    )
    assert actual == [
        (person, community[0], 10) for community in communities for person in community
    ]


def test_label_propagation_task_count_is_bounded_by_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    communities = [[start, start + 1, start + 2] for start in range(0, 60 * cores, 3)]
    films_df = table(
        spark, list(enumerate(communities * 2)), "id long, person_ids array<long>"
    )
    with settings(
        spark, {"spark.sql.shuffle.partitions": "200", TASK_ROWS_SETTING: "30"}
    ):
        with watching_jobs(spark) as jobs:
            actual = collect_sorted_tuples(
                detect_communities(films_df), "person_id", "community_id"
            )
    assert actual == [
        (person, community[0]) for community in communities for person in community
    ]
    assert max(task_count for job in jobs for task_count in job) <= 2 * cores


def test_label_propagation_uses_broadcast_joins_near_convergence(
    spark, monkeypatch, capsys
):
    rng = Random(3)
    stable_casts = [[start, start + 1, start + 2] for start in range(1000, 1600, 3)] * 2
    overlapping_casts = [rng.sample(range(30), 4) for _ in range(30)]
    films_df = table(
        spark,
        list(enumerate(stable_casts + overlapping_casts)),
        "id long, person_ids array<long>",
    )
    expected = [
        collect_sorted_tuples(labels_df.drop("changed"))
        for labels_df in propagate_labels(films_df)
    ]

    def explain_and_stage(df, **metrics):
        df.explain()
        return Staged(df, **metrics)

    monkeypatch.setattr(circles, "Staged", explain_and_stage)
    with settings(spark, {TASK_ROWS_SETTING: "200"}):
        assert [
            collect_sorted_tuples(labels_df.drop("changed"))
            for labels_df in propagate_labels(films_df)
        ] == expected
    last_plan = capsys.readouterr().out.split("== Physical Plan ==")[-1]
    assert (
        last_plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in last_plan
    )


def test_single_shared_film_forms_no_community(spark):
    assert detect_communities(
        table(spark, [(1, list(range(50)))], "id long, person_ids array<long>")
    ).isEmpty()


def test_label_propagation_converges_to_fixed_point(spark):
    data_dir = sample_dir("sf0.1")
    people_df, movies_df = propagate_labels(load_films(spark, data_dir, "person_ids"))
    person_labels = dict(collect_sorted_tuples(people_df, "person_id", "label"))
    movie_labels = dict(collect_sorted_tuples(movies_df, "movie_id", "label"))
    person_neighbor_labels = defaultdict(Counter)
    movie_neighbor_labels = defaultdict(Counter)
    for movie_id, person_ids in people_by_film(data_dir, "person_ids").items():
        for person_id in person_labels.keys() & person_ids:
            person_neighbor_labels[person_id][movie_labels[movie_id]] += 1
            movie_neighbor_labels[movie_id][person_labels[person_id]] += 1
    for labels, neighbor_labels in (
        (person_labels, person_neighbor_labels),
        (movie_labels, movie_neighbor_labels),
    ):
        assert all(
            neighbor_labels[node][label] == max(neighbor_labels[node].values())
            for node, label in labels.items()
        )
    assert dict(collect_sorted_tuples(people_df, "person_id", "agreeing")) == {
        p: person_neighbor_labels[p][label] for p, label in person_labels.items()
    }
