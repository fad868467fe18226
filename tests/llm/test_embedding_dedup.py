import re
import tracemalloc

import numpy as np
import pytest

from reelwright.llm import embedding_dedup
from reelwright.llm.embedding_dedup import (
    group_similar_vectors,
    compute_required_passes,
)
from reelwright.llm.staging import stage
from tests.brute_force import components_of
from tests.llm.support import with_conflicting_columns
from tests.support import table, collect_sorted_tuples


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        table(spark, list(rows), "vec_id long, embedding array<double>")
    )


def test_links_and_components_match_brute_force(spark, as_if_huge):
    rng = np.random.default_rng(1)

    def make_cluster(count: int, stddev: float) -> np.ndarray:
        centroid = rng.standard_normal(24)
        return centroid / np.linalg.norm(centroid) + stddev * rng.standard_normal(
            (count, 24)
        )

    # Include clusters much larger than the window: tight, loose (only some pairs link), and identical vectors.
    clusters = [
        make_cluster(600, 0.01),
        make_cluster(700, 0.045),
        make_cluster(300, 0),
        *(make_cluster(2, 0.045) for _ in range(100)),
        make_cluster(300, 9),
    ]
    vectors = rng.permutation(np.vstack(clusters))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = components_of(np.flatnonzero(row).tolist() for row in adjacency)

    result_df = group_similar_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist())), window=100
    )
    assert collect_sorted_tuples(result_df) == [
        (n, row.sum() - 1, min(components[n]), n == min(components[n]))
        for n, row in enumerate(adjacency)
    ]


def test_finds_similar_pairs_in_dense_cluster(spark):
    def normalize(rows: np.ndarray) -> np.ndarray:
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    # With a cosine similarity of about 0.85, the cluster's vectors fall into a few key ranges without being linked.
    rng = np.random.default_rng(2)
    centroid, noise, offsets = (
        normalize(rng.standard_normal((count, 64))) for count in (1, 4000, 300)
    )
    cluster = normalize(0.85**0.5 * centroid + 0.15**0.5 * noise)
    offsets = normalize(
        offsets - (offsets * cluster[:300]).sum(axis=1, keepdims=True) * cluster[:300]
    )
    vectors = np.vstack(
        [cluster, 0.955 * cluster[:300] + (1 - 0.955**2) ** 0.5 * offsets]
    )
    adjacency = vectors @ vectors.T >= 0.95

    result_df = group_similar_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist())), window=16
    )
    assert collect_sorted_tuples(result_df, "vec_id", "n_links") == list(
        enumerate(adjacency.sum(axis=1) - 1)
    )


def test_single_pass_links_within_windows_and_prefixes_with_limited_reshuffling(
    spark, as_if_huge, monkeypatch
):
    link_whole_buckets = embedding_dedup._link_whole_buckets
    reshuffled_counts = []

    def spy_link_whole_buckets(members_df, *args):
        reshuffled_counts.append(members_df.count())
        return link_whole_buckets(members_df, *args)

    monkeypatch.setattr(embedding_dedup, "_link_whole_buckets", spy_link_whole_buckets)
    # Bias the noisy pairs in one direction so that most fall into oversized prefix buckets.
    rng = np.random.default_rng(3)
    vectors = np.repeat(
        rng.standard_normal((1500, 24)) + 1, 2, axis=0
    ) + 0.2 * rng.standard_normal((3000, 24))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    # Use a single pass so that later passes cannot recover missed pairs.
    window, recall, prefix_bits = 16, 0.3, 8
    assert compute_required_passes(len(vectors), 0.95, window, recall) == 1
    keys = (
        unit_vectors @ np.random.default_rng([0, 0]).standard_normal((24, 63)) > 0
    ) @ (1 << np.arange(63))
    position = np.argsort(np.argsort(keys, kind="stable"))
    prefix = keys >> (63 - prefix_bits)
    same_prefix = prefix[:, None] == prefix
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & (
        same_prefix | (abs(position[:, None] - position) <= window)
    )
    components = components_of(np.flatnonzero(row).tolist() for row in adjacency)

    result_df = group_similar_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist())),
        window=window,
        recall=recall,
    )
    assert collect_sorted_tuples(result_df, "vec_id", "component_id") == [
        (n, min(components[n])) for n in range(len(vectors))
    ]
    num_in_oversized_buckets = (same_prefix.sum(axis=1) > window + 1).sum()
    assert 0 < sum(reshuffled_counts) < num_in_oversized_buckets / 2


def test_groups_mixed_dimension_vectors_without_extra_key_sort(
    spark, as_if_huge, monkeypatch
):
    plans = []

    def spy_stage(df, **metrics):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, **metrics)

    monkeypatch.setattr(embedding_dedup, "stage", spy_stage)
    rng = np.random.default_rng(4)
    originals = [rng.standard_normal(dim) for dim in (32, 33, 40) * 100]
    vectors = [(scale * vector).tolist() for vector in originals for scale in (1, 2)]

    result_df = group_similar_vectors(
        make_embeddings_df(spark, enumerate(vectors)), window=16, recall=0.8
    )
    assert collect_sorted_tuples(result_df) == [
        (n, 1, n - n % 2, n % 2 == 0) for n in range(len(vectors))
    ]
    assert plans and not any(re.search(r"Sort \[.*\bkey#", plan) for plan in plans)


@pytest.mark.parametrize(
    ("count", "window"), [(1, 5), (64, 1), (65, 64), (300, 17), (300, 256), (100, 500)]
)
def test_links_only_similar_vectors_within_window(count, window):
    angles = np.random.default_rng(5).uniform(0, 2, count)
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    expected = np.nonzero(
        np.tril(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1), window)
    )
    assert np.array_equal(
        embedding_dedup._find_links_in_window(unit_vectors, 0.95, window), expected
    )


def test_window_comparison_does_not_allocate_full_pairwise_matrix():
    vectors = np.random.default_rng(6).standard_normal((2000, 24))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    tracemalloc.start()
    try:
        embedding_dedup._find_links_in_window(unit_vectors, 0.95, 256)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(unit_vectors) ** 2


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 100),
        *(
            (1, [1.0, 0.0]),
            (2, [1e300, 1e299]),
            (3, [1e-300, 0.0]),
            (4, [1.0, 0.0, 0.0]),
            (5, [-1.0, 0.0]),
        ),
        *((6, [0.0, 1.0]), (6, [1.0, 0.4]), (6, [1.0, 0.4]), (None, [1.0, 0.0])),
    ]
    assert collect_sorted_tuples(
        group_similar_vectors(make_embeddings_df(spark, rows)),
        "vec_id",
        "n_links",
        "component_id",
    ) == [
        *((1, 2, 1), (2, 3, 1), (3, 2, 1), (4, 0, 4), (5, 0, 5), (6, 1, 1)),
        *((n, 0, n) for n in range(100, 112)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(make_embeddings_df(spark, [])).isEmpty()


def test_required_passes_grow_slowly_with_vector_count():
    assert [
        compute_required_passes(10**power, 0.95, 256, 0.999) for power in (2, 4, 6, 9)
    ] == [1, 10, 24, 76]
