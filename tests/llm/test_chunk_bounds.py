"""Tests for the edit distance lower bound. Texts and edits are generated from random letters."""

from random import Random

from reelwright.llm.chunk_bounds import build_bit_planes, filter_by_chunk_bound
from tests.llm.test_line_dedup import edit_distance
from tests.support import table, collect_sorted_tuples


def kept(spark, pairs: list[tuple[str, str, int]]) -> list[int]:
    texts = [
        (2 * n + side, len(pair[side]), pair[side])
        for n, pair in enumerate(pairs)
        for side in (0, 1)
    ]
    planes_df = build_bit_planes(
        table(spark, texts, "node long, length int, form string")
    )
    pairs_df = table(
        spark,
        [(2 * n, 2 * n + 1, pair[2]) for n, pair in enumerate(pairs)],
        "a long, b long, allowed int",
    )
    for join_key in "ab":
        pairs_df = pairs_df.join(
            planes_df.toDF(join_key, f"{join_key}_length", f"{join_key}_planes"),
            join_key,
        )
    return [a // 2 for a, _ in collect_sorted_tuples(filter_by_chunk_bound(pairs_df))]


def test_lower_bound_never_exceeds_edit_distance(spark):
    rng, pairs = Random(0), []
    for _ in range(1500):
        first_code_point = ord(rng.choice("aàа𠀀"))
        alphabet = [chr(first_code_point + n) for n in range(rng.choice([2, 26, 40]))]
        base = rng.choices(
            alphabet, k=rng.choice([1, 7, 8, 9, 53, 63, 64, 65, 128, 300, 700])
        )
        edited = list(base)
        for _ in range(rng.choice([0, 1, 1, 2, 2, 3, 30])):
            pos = rng.choice([0, len(edited), rng.randint(0, len(edited))])
            num_deleted, num_inserted = rng.choice(
                [(1, 1), (1, 0), (0, 1), (3, 0), (0, 3), (60, 0), (0, 60), (0, 106)]
            )
            edited[pos : pos + num_deleted] = rng.choices(alphabet, k=num_inserted)
        if edited:
            pairs.append(("".join(base), "".join(edited)))
    assert kept(spark, [(a, b, edit_distance(a, b)) for a, b in pairs]) == list(
        range(len(pairs))
    )


def test_prunes_unrelated_and_partially_overlapping_texts(spark):
    rng, pairs = Random(1), []
    for length in (24, 100, 400):
        text_a, text_b, passage = (
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))
            for _ in range(3)
        )
        pairs += [
            (text_a, text_b),
            (text_a + passage, passage + text_b),
            (text_a + passage + text_a, text_b + passage + text_b),
        ]
    assert kept(spark, [(a, b, len(a) // 5) for a, b in pairs]) == []
