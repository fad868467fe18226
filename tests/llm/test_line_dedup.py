"""Tests for exact and near-duplicate line removal. The lines are synthetic."""

import re
import time
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reelwright.llm import line_dedup
from reelwright.llm.edit_bounds import is_within_by_probes
from reelwright.llm.line_dedup import (
    _is_within_edit_distance,
    build_block_masks,
    dedup_lines,
    compute_line_fingerprints,
    find_duplicate_lines,
)
from tests.brute_force import components_of
from tests.llm.support import assert_extra_columns_kept, documents, words
from tests.support import table, collect_sorted_tuples, watching_jobs

SPARK_HASH_SEED = 42


def normalize_line(line: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def simhash_of_word(word: str) -> int:
    return xxhash.xxh64_intdigest(word.encode(), SPARK_HASH_SEED)


def simhash(form: str) -> int:
    hashes = list(map(simhash_of_word, set(form.split())))
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def edit_distance(a: str, b: str) -> int:
    offsets = np.arange(len(b) + 1)
    b_chars = np.array(list(b))
    row = offsets
    for i, char in enumerate(a, 1):
        row = np.concatenate(
            [[i], np.minimum(row[1:] + 1, row[:-1] + (b_chars != char))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def are_similar(a: str, b: str) -> bool:
    max_edits = max(len(a), len(b)) // 5
    return abs(len(a) - len(b)) <= max_edits and edit_distance(a, b) <= max_edits


@pytest.mark.parametrize(
    ("max_bits", "fingerprints"),
    [(0, 5), (3, 100), (3, 10**7), (3, 10**12), (6, 10**6)],
)
def test_similar_fingerprints_match_under_at_least_one_mask(max_bits, fingerprints):
    rng = Random(0)
    masks = [mask % 2**64 for mask in build_block_masks(max_bits, fingerprints)]
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), max_bits)) for _ in range(500)
    ]
    assert all(
        any(difference & mask == 0 for mask in masks) for difference in differences
    )
    assert all(2 ** mask.bit_count() > fingerprints for mask in masks)


def test_fingerprints_are_bitwise_majority_of_word_hashes(spark):
    # Words whose hashes all set the highest and lowest bits push those counter lanes to their maximum value.
    saturating_words = [
        word
        for word in map(str, range(140_000))
        if simhash_of_word(word) & (2**63 + 1) == 2**63 + 1
    ]
    lines = [
        "One",
        "Two WORDS, two!",
        "Ünï 42 ß",
        *(" ".join(saturating_words[:n]) for n in (127, 128, 32_767, 32_768)),
    ]
    actual = collect_sorted_tuples(
        compute_line_fingerprints(documents(spark, [(1, "\n".join(lines))])),
        "place.line",
        "node.simhash",
    )
    assert [value % 2**64 for _, value in actual] == [
        simhash(normalize_line(line)) for line in lines
    ]


def test_duplicate_groups_match_brute_force(spark, as_if_huge):
    rng, lines = Random(2), []
    for length, num_copies in ((60, 50), (30, 15), (8, 5)):
        base = words(rng, length)
        for pos in rng.choices(range(length), k=num_copies):
            lines.append(
                " ".join(
                    [*base[:pos], *words(rng, rng.randint(0, 2)), *base[pos + 1 :]]
                )
            )
        # Reversing the word order gives the same SimHash, but not a near-duplicate.
        lines += [
            " ".join(reversed(base)),
            " ".join(reversed(base)).upper(),
            " ".join([*reversed(base), base[0]]),
        ]
    rng.shuffle(lines)
    normalized_lines = [normalize_line(line) for line in lines]
    hashes = list(map(simhash, normalized_lines))
    edges = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if are_similar(normalized_lines[a], normalized_lines[b])
    ]
    assert (
        30
        < sum((hashes[a] ^ hashes[b]).bit_count() <= 3 for a, b in edges)
        < len(edges)
    )
    assert any(
        hashes[a] == hashes[b] and (a, b) not in edges
        for a, b in combinations(range(len(lines)), 2)
    )

    docs_df = documents(
        spark,
        (
            (start // 3, "\n".join(lines[start : start + 3]))
            for start in range(0, len(lines), 3)
        ),
    )
    expected = [
        (*divmod(n, 3), *divmod(min(component), 3))
        for n, component in components_of(edges).items()
        if n != min(component)
    ]
    assert collect_sorted_tuples(find_duplicate_lines(docs_df)) == sorted(expected)


def test_finds_near_duplicates_regardless_of_simhash_distance(spark):
    # The lines and their misspellings are synthetic.
    rng = Random(4)
    pairs = [("colour", "color"), ("read more", "readmore")]
    for length in [3, 6, 12, 25, 60] * 60:
        base = words(rng, length)
        edited = list(base)
        for pos in rng.sample(range(length), max(1, length // 7)):
            edited[pos] = rng.choice([*words(rng, 1), f"{base[pos]}x"])
        pairs.append((" ".join(base), " ".join(edited)))
    expected = {(n, 1, n, 0) for n, pair in enumerate(pairs) if are_similar(*pair)}
    assert 200 < len(expected) < len(pairs)

    actual = set(
        collect_sorted_tuples(
            find_duplicate_lines(documents(spark, enumerate(map("\n".join, pairs))))
        )
    )
    assert {(0, 1, 0, 0), (1, 1, 1, 0)} <= actual <= expected
    assert len(actual) >= 0.99 * len(expected)


def test_matches_long_lines_with_substituted_chars_shifted_words_or_repeated_phrases(
    spark,
):
    # The lines and their edits are synthetic.
    rng, pairs = Random(5), []
    for _ in range(60):
        line = " ".join(words(rng, 50))
        edit_positions = set(rng.sample(range(len(line)), len(line) // 10))
        pairs.append(
            (
                line,
                "".join(
                    "x" if pos in edit_positions else char
                    for pos, char in enumerate(line)
                ),
            )
        )
    for _ in range(10):
        phrase, base = words(rng, 2), words(rng, 200)
        pairs.append((" ".join(phrase * 300), " ".join(phrase * 280)))
        pairs.append((" ".join(base), " ".join(["new", *base[:90], *base[95:-1]])))
        pairs.append(
            (" ".join(base := words(rng, 40)), " ".join([*base[20:], *base[:20]]))
        )
    expected = {(n, 1, n, 0) for n, pair in enumerate(pairs) if are_similar(*pair)}

    actual = set(
        collect_sorted_tuples(
            find_duplicate_lines(documents(spark, enumerate(map("\n".join, pairs))))
        )
    )
    assert {row for row in expected if row[0] >= 60} <= actual <= expected
    assert len(expected) == 80 and len(actual) >= 71


def evaluate_is_within(spark, pairs: list[tuple[str, str, int]]) -> list[bool]:
    pairs_df = table(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n long, a string, b string, allowed int",
    )
    return [
        is_within
        for _, is_within in collect_sorted_tuples(
            pairs_df.select(
                "n",
                _is_within_edit_distance(*map(F.col, pairs_df.columns[1:])).alias("ok"),
            )
        )
    ]


def test_edit_distance_check_is_exact_at_threshold_boundary(spark):
    rng, pairs = Random(7), []
    for _ in range(200):
        base = words(rng, rng.randint(15, 80))
        edited = list(base)
        for _ in range(rng.randint(1, 4)):
            pos = rng.choice([0, len(edited), rng.randint(0, len(edited))])
            edited[pos : pos + rng.choice([0, 1, 3])] = words(
                rng, rng.choice([0, 1, 3, 20])
            )
        if edited != base:
            pairs.append(
                (" ".join(base).replace("a", "ä"), " ".join(edited).replace("a", "ä"))
            )
    cases = [(a, b, edit_distance(a, b) - delta) for a, b in pairs for delta in (0, 1)]
    assert evaluate_is_within(spark, cases) == [True, False] * len(pairs)


def test_quickly_rejects_long_lines_sharing_only_one_passage(spark):
    rng = Random(8)
    passage = [f"shared{n}" for n in range(30)]
    first = " ".join([*words(rng, 10_000), *passage, *words(rng, 10_000)])
    second = " ".join(
        [*map(str, range(10_000)), *passage, *map(str, range(10_000, 20_000))]
    )
    length = min(len(first), len(second))
    start_time = time.monotonic()
    assert evaluate_is_within(
        spark, [(first[:length].strip(), second[:length].strip(), length // 100)]
    ) == [False]
    assert time.monotonic() - start_time < 15


def evaluate_probe(spark, pairs: list[tuple[str, str, int]]) -> list[bool | None]:
    pairs_df = table(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n long, a string, b string, allowed int",
    )
    probe_expr = is_within_by_probes(*map(F.col, pairs_df.columns[1:]))
    return [
        is_close
        for _, is_close in collect_sorted_tuples(
            pairs_df.select("n", probe_expr.alias("is_close"))
        )
    ]


@pytest.mark.parametrize(
    ("first_letter", "is_probed"),
    [("a", True), ("à", True), ("а", True), ("𠀀", False)],
)
def test_edit_distance_check_is_exact_for_edits_around_shared_passage(
    spark, first_letter, is_probed
):
    # The lines are generated from random letters.
    rng = Random(9)
    alphabet = [chr(ord(first_letter) + n) for n in range(20)]

    def make_random_string(min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    passages = [make_random_string(500, 600) for _ in range(60)]
    pairs = [
        [make_random_string(5, 60) + passage + make_random_string(5, 60) for _ in "ab"]
        for passage in passages
    ]
    cases = [(a, b, edit_distance(a, b) - delta) for a, b in pairs for delta in (0, 1)]
    probe_results = evaluate_probe(spark, cases)
    expected = [True, False] * len(pairs)
    assert all(
        result in (None, expected_result)
        for result, expected_result in zip(probe_results, expected)
    )
    assert (probe_results.count(None) < 10) == is_probed
    assert evaluate_is_within(spark, cases) == expected


def test_edit_distance_is_not_overestimated_for_shared_passages(spark):
    # Synthetic lines with overlapping number ranges, moved words and character substitutions.
    rng, pairs = Random(10), []
    for offset in (10, 20, 30, 40):
        pairs.append(
            [
                " ".join(f"item{n}" for n in range(start, start + 90))
                for start in (100, 100 + offset)
            ]
        )
    for _ in range(40):
        base, step = words(rng, 100), rng.randint(4, 20)
        line = " ".join(base)
        pairs.append([line, " ".join([*base[step:], *base[:step]])])
        pairs.append(
            [
                line,
                "".join(
                    "x" if pos % step == 0 else char for pos, char in enumerate(line)
                ),
            ]
        )
    cases = [(a, b, edit_distance(a, b) - delta) for a, b in pairs for delta in (0, 1)]
    assert evaluate_is_within(spark, cases) == [True, False] * len(pairs)


def test_skips_comparing_already_connected_near_duplicates(spark, monkeypatch):
    comparison_counts = []
    original_verified = line_dedup._verified

    def spy_verified(pairs, *args):
        comparison_counts.append(pairs.count)
        return original_verified(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    line = " ".join(words(Random(11), 40))
    docs_df = documents(spark, [(n, f"{line} {n}") for n in range(12)])
    assert collect_sorted_tuples(find_duplicate_lines(docs_df)) == [
        (n, 0, 0, 0) for n in range(1, 12)
    ]
    assert sum(comparison_counts) == 11


def test_avoids_pairwise_comparison_of_lines_sharing_only_one_passage(
    spark, monkeypatch
):
    comparison_counts = []
    original_verified = line_dedup._verified

    def spy_verified(pairs, *args):
        comparison_counts.append(pairs.count)
        return original_verified(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    rng = Random(12)
    passage = words(rng, 25)
    lines = [" ".join([*words(rng, 18), *passage, *words(rng, 18)]) for _ in range(100)]
    docs_df = documents(
        spark, enumerate([*lines, *(f"{line} too" for line in lines[:20])])
    )
    assert collect_sorted_tuples(find_duplicate_lines(docs_df)) == [
        (100 + n, 0, n, 0) for n in range(20)
    ]
    assert comparison_counts[-1] < len(lines)


def test_long_near_duplicates_with_repeated_or_moved_words_skip_char_comparison(
    spark, monkeypatch
):
    # The lines and their edits are synthetic.
    monkeypatch.setattr(line_dedup, "_by_letter", lambda *_: F.lit(False))
    repeated_words = ["other" if pos % 20 == 0 else "again" for pos in range(2001)]
    base = [f"word{n}" for n in range(2000)]
    reordered_words = [
        "new",
        *base[1800:1806],
        *base[1:1800],
        *base[1806:-1],
        "new",
        "end",
    ]
    pairs = [
        (" ".join(repeated_words), " ".join(["again"] * 1900)),
        (" ".join(base), " ".join(reordered_words)),
    ]
    assert evaluate_is_within(spark, [(a, b, len(a) // 10) for a, b in pairs]) == [
        True,
        True,
    ]


def test_spark_job_count_is_bounded_for_small_input(spark):
    docs_df = documents(
        spark,
        [
            (1, "The same old line\nThe same odd line"),
            (2, " ".join(words(Random(6), 40))),
        ],
    )
    with watching_jobs(spark) as jobs:
        assert collect_sorted_tuples(find_duplicate_lines(docs_df)) == [(1, 1, 1, 0)]
    assert len(jobs) < 100


def test_dedup_lines_rebuilds_text_for_edge_case_rows_and_long_lines(spark):
    long_line = " ".join(words(Random(3), 3000))
    docs_df = documents(
        spark,
        [
            *(
                (None, "First"),
                (1, "Menu\n\n---\nfirst!\nBody\nMENU\n"),
                *[(2, "Twice\nmenu\n---")] * 2,
            ),
            *(
                (3, "body"),
                (4, None),
                (5, ""),
                (6, long_line),
                (7, f"{long_line} more\nown"),
                (8, "again\n" * 50_000 + "end"),
            ),
        ],
    )
    deduped_df = dedup_lines(docs_df)
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        *(
            (None, "First"),
            (1, "Menu\n\n---\nBody\n"),
            (2, "Twice\n---"),
            (2, "Twice\n---"),
        ),
        *((3, ""), (4, None), (5, ""), (6, long_line), (7, "own"), (8, "again\nend")),
    ]
    assert_extra_columns_kept(deduped_df, docs_df)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
