"""Tests for HyperMinHash sketches and near-duplicate grouping, using synthetic texts."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from reelwright.llm.hyperminhash import (
    compute_band_keys,
    estimate_jaccard,
    expected_collisions,
    rows_per_band,
    sketch,
)
from reelwright.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from reelwright.llm.queries import near_duplicate_groups
from tests.brute_force import components_of
from tests.llm.support import assert_extra_columns_kept, documents, words
from tests.support import assert_matches_sql, sample_dir, collect_sorted_tuples


def sketch_pairs(
    num_pairs: int, shared: int, own: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, shared + 2 * own), dtype=np.uint64
    )
    sizes = np.full(num_pairs, shared + own)
    return (
        sketch(hashes[:, :-own].ravel(), sizes),
        sketch(hashes[:, own:].ravel(), sizes),
        sizes,
    )


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 7 << 56 | 0b0001_1000000011 << 38
    (registers,) = sketch(
        np.array([min_hash + 2**50, min_hash], np.uint64), np.array([2])
    )
    assert np.flatnonzero(registers).tolist() == [7]
    assert divmod(int(registers[7]), 2**10) == (3 + 1, 0b1000000011)


def test_jaccard_estimate_corrects_for_random_collisions():
    left, right, sizes = sketch_pairs(4000, shared=0, own=600)
    assert ((left == right) & (left > 0)).sum() == pytest.approx(
        expected_collisions(sizes, sizes).sum(), rel=0.2
    )
    assert estimate_jaccard(left, right, sizes, sizes)[0].mean() == pytest.approx(
        0, abs=3e-5
    )


@pytest.mark.parametrize("own", [1, 10, 100])
def test_pairs_at_threshold_are_estimated_accurately_and_share_a_band(own):
    left, right, sizes = sketch_pairs(1000, shared=8 * own, own=own)
    band_size = rows_per_band(0.8, miss_rate=1e-4)
    assert estimate_jaccard(left, right, sizes, sizes)[0].mean() == pytest.approx(
        0.8, abs=0.005
    )
    assert (
        (compute_band_keys(left, band_size) == compute_band_keys(right, band_size))
        .any(axis=1)
        .all()
    )
    assert not (
        compute_band_keys(left[1:], band_size)
        == compute_band_keys(left[:-1], band_size)
    ).any()


def test_groups_match_brute_force_for_skewed_buckets_and_chains(spark, as_if_huge):
    rng = Random(5)
    template = words(rng, 100)
    boilerplate = words(rng, 60)
    chain = words(rng, 200)

    def mutate_template(num_edits: int) -> list[str]:
        positions = rng.sample(range(len(template)), num_edits)
        return [
            f"{word}{rng.randrange(2)}" if i in positions else word
            for i, word in enumerate(template)
        ]

    texts = [mutate_template(rng.choice((1, 1, 2, 2, 3))) for _ in range(120)]
    texts += [boilerplate + words(rng, rng.randint(3, 20)) for _ in range(60)]
    texts += [chain[start : start + 100] for start in range(0, 100, 7)] + [
        chain[:100]
    ] * 50
    rng.shuffle(texts)
    shingles = [set(zip(text, text[1:], text[2:])) for text in texts]
    ids = range(len(shingles))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b])
    ]
    components = components_of([*edges, *([n] for n in ids)])

    groups_df = group_near_duplicates(
        documents(spark, enumerate(map(" ".join, texts))),
        shingle_words=3,
        threshold=0.85,
    )
    assert collect_sorted_tuples(groups_df) == [
        (n, len(shingles[n]), min(components[n]), n == min(components[n])) for n in ids
    ]


def test_grouping_handles_exact_threshold_long_texts_and_edge_cases(spark):
    short_words = [f"w{n}" for n in range(15)]
    long_words = words(Random(1), 60_000)
    rows = [
        *(
            (1, " ".join(short_words[:12])),
            (2, " ".join(short_words[:14])),
            (3, " ".join(short_words[2:])),
        ),
        *(
            (4, " ".join(long_words)),
            (5, " ".join(long_words[5000:])),
            (6, " ".join(long_words[:40_000])),
        ),
        *(
            (7, "Two\tWORDS"),
            (8, " two words\n"),
            (8, " two words\n"),
            (9, "two"),
            (10, "twÉ"),
            (11, "twé"),
        ),
        *(
            (12, None),
            (13, ""),
            (14, " \n"),
            (None, "two words"),
            (15, "two"),
            (15, "twé"),
        ),
    ]
    assert collect_sorted_tuples(
        group_near_duplicates(documents(spark, rows)),
        "doc_id",
        "n_shingles",
        "component_id",
    ) == [
        *(
            (None, 1, None),
            (1, 8, 1),
            (2, 10, 1),
            (3, 9, 3),
            (4, 59_996, 4),
            (5, 54_996, 4),
            (6, 39_996, 6),
        ),
        *((7, 1, 7), (8, 1, 7), (8, 1, 7), (9, 1, 9), (10, 1, 10), (11, 1, 9)),
        *((12, 0, 12), (13, 0, 13), (14, 0, 14), (15, 1, 9), (15, 1, 9)),
    ]


def test_deduplication_keeps_first_document_per_group_unchanged(spark):
    docs_df = documents(
        spark, [(2, "a b"), (1, "A B"), (3, None), (4, None), (None, "a b")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "a b"),
        (1, "A B"),
        (3, None),
        (4, None),
    ]
    assert_extra_columns_kept(deduplicated_df, docs_df)
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_groups_match_all_pairs_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        near_duplicate_groups(spark, data_dir), "near_duplicate_groups", data_dir
    )
