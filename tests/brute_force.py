"""Brute-force reference implementations for verifying the distributed graph algorithms."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

Films = Mapping[int, list[int]]


def components_of(groups: Iterable[Iterable[int]]) -> dict[int, frozenset[int]]:
    """Map each node to its connected component, treating nodes in the same group as connected."""
    component: dict[int, set[int]] = {}
    for group in filter(None, groups):
        largest, *others = sorted(
            (component.setdefault(node, {node}) for node in group),
            key=len,
            reverse=True,
        )
        for other in others:
            if other is not largest:
                largest |= other
                component.update(dict.fromkeys(other, largest))
    frozen = {
        id(nodes): frozenset(nodes)
        for nodes in {id(nodes): nodes for nodes in component.values()}.values()
    }
    return {node: frozen[id(nodes)] for node, nodes in component.items()}


def film_counts(films: Films) -> Counter:
    return Counter(person for people in films.values() for person in people)


def separation(films: Films, centre: int | None = None) -> list[tuple]:
    """Return each actor with their BFS distance from ``centre`` and the film linking them to the previous level."""
    counts = film_counts(films)
    if centre is None:
        centre = min(counts, key=lambda person: (-counts[person], person), default=None)
    paths, frontier, distance = {centre: (0, None)}, {centre}, 0
    while frontier:
        distance += 1
        for film in sorted(
            film for film, actors in films.items() if not frontier.isdisjoint(actors)
        ):
            for actor in films[film]:
                paths.setdefault(actor, (distance, film))
        frontier = {actor for actor, (hops, _) in paths.items() if hops == distance}
    return [(actor, *paths.get(actor, (None, None))) for actor in sorted(counts)]


def influence(films: Films, iterations: int) -> dict[int, float]:
    counts = film_counts(films)
    scores = {person: 1 / len(counts) for person in counts}
    for _ in range(iterations):
        contributions = defaultdict(float)
        for people in films.values():
            film_score = sum(scores[person] / counts[person] for person in people)
            for person in people:
                contributions[person] += film_score / len(people)
        scores = {
            person: 0.15 / len(counts) + 0.85 * contributions[person]
            for person in counts
        }
    return scores
