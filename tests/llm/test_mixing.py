from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

from reelwright.llm.mixing import (
    mix_sources,
    schedule_sources,
    compute_tempered_weights,
)
from tests.llm.support import assert_extra_columns_kept, with_conflicting_columns
from tests.support import table, collect_sorted_tuples


def make_corpus_df(spark, sizes: dict):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return with_conflicting_columns(
        table(spark, list(enumerate(sources)), "doc_id long, source string")
    )


def reference_schedule(
    shares: dict[str, Fraction], available_blocks: dict[str, int]
) -> list[tuple]:
    """Build an earliest-deadline-first schedule one slot at a time, stopping when the chosen source is exhausted."""
    scheduled_counts, slots = Counter(), []
    while True:
        eligible_sources = [
            source
            for source in shares
            if floor(scheduled_counts[source] / shares[source]) <= len(slots)
        ]
        deadline, source = min(
            (ceil((scheduled_counts[source] + 1) / shares[source]), source)
            for source in eligible_sources
        )
        if scheduled_counts[source] == available_blocks[source]:
            return slots
        slots.append(
            (
                len(slots),
                source,
                scheduled_counts[source],
                floor(scheduled_counts[source] / shares[source]),
                deadline,
            )
        )
        scheduled_counts[source] += 1


def test_each_source_stays_within_one_block_of_target_share(spark, as_if_huge):
    # With one high-weight and many low-weight sources, sorting by deadline alone would schedule the former too early.
    weights = {"heavy": 0.5, "middle": 0.26, **{f"light{n}": 0.03 for n in range(8)}}
    sizes = {source: 600 if source == "heavy" else 100 for source in weights}
    shares = {source: Fraction(str(weight)) for source, weight in weights.items()}
    schedule = schedule_sources(
        make_corpus_df(spark, sizes), weights, block_rows=3
    ).collect()
    assert sorted(row.doc_id for row in schedule) == list(range(1500))
    assert len({row.position for row in schedule}) == 1500

    blocks = sorted(
        {
            (r.slot, r.source, r.block, r.release, r.deadline)
            for r in schedule
            if r.selected
        }
    )
    assert blocks == reference_schedule(
        shares, {source: ceil(size / 3) for source, size in sizes.items()}
    )
    assert len(blocks) > 100
    scheduled_counts = Counter()
    for slot, source, _, release, deadline in blocks:
        scheduled_counts[source] += 1
        assert release <= slot < deadline
        assert all(
            abs(scheduled_counts[name] - share * (slot + 1)) < 1
            for name, share in shares.items()
        )


@pytest.mark.parametrize(
    "scale", [int, lambda blocks: blocks**0.99], ids=["whole", "irrational"]
)
def test_small_source_keeps_target_share_in_long_schedule(spark, scale):
    sizes = {
        "hot": 5003,
        "tiny": 1,
        "small": 3,
        **{f"usual{n}": 7 + 31 * n for n in range(12)},
    }
    weights = {source: scale(size) for source, size in sizes.items()}
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    shares = {
        source: weight / sum(exact_weights.values())
        for source, weight in exact_weights.items()
    }
    schedule_df = schedule_sources(
        make_corpus_df(spark, sizes), weights, block_rows=1
    ).filter("selected")

    blocks = collect_sorted_tuples(
        schedule_df, "slot", "source", "block", "release", "deadline"
    )
    assert blocks == reference_schedule(shares, sizes)
    scheduled_counts = Counter()
    for slot, source, *_ in blocks:
        scheduled_counts[source] += 1
        assert all(
            abs(scheduled_counts[name] - share * (slot + 1)) < 1
            for name, share in shares.items()
        )
    assert scheduled_counts == sizes if scale is int else len(blocks) > 5000


def test_handles_sources_without_weights_or_documents(spark):
    docs_df = make_corpus_df(spark, {"a": 4, "unnamed": 1, None: 1, "unwanted": 2})
    schedule_df = schedule_sources(
        docs_df, {"a": 2, None: 1, "unwanted": 0}, block_rows=1
    )
    assert (
        collect_sorted_tuples(
            schedule_df.filter("source = 'unwanted'"), "block", "slot", "selected"
        )
        == [(None, None, False)] * 2
    )
    source_order = [
        source
        for _, source in collect_sorted_tuples(
            schedule_df.filter("selected"), "slot", "source"
        )
    ]
    assert [source == "a" for source in source_order] == [True, True, False] * 2
    assert (
        schedule_sources(docs_df, {"a": 2, "absent": 1}, block_rows=1)
        .filter("selected")
        .count()
        == 2
    )
    with pytest.raises(ValueError, match="negative"):
        schedule_sources(docs_df, {"a": -1})


def test_mix_sources_returns_full_rows_in_order(spark):
    rows = [
        (1, "a", "x" * 10**6),
        (1, "a", None),
        (None, "b", ""),
        (2, None, "left out"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, source string, text string")
    )
    mixed_df = mix_sources(docs_df, {"b": 1, "a": 1})
    assert [row.doc_id for row in mixed_df.collect()] == [1, 1, None]
    assert {row.text for row in mixed_df.collect()} == {text for _, _, text in rows[:3]}
    assert_extra_columns_kept(mixed_df, docs_df)


def test_tempered_weights_downsample_only_the_large_source(spark):
    docs_df = make_corpus_df(spark, {"large": 900, "medium": 100, "small": 20, None: 5})
    assert dict(compute_tempered_weights(docs_df, block_rows=1).collect()) == {
        "large": 659,
        "medium": 100,
        "small": 20,
        None: 5,
    }


def test_many_equal_sources_are_fully_scheduled_round_robin(spark, as_if_huge):
    sources = [f"site{n:04}" for n in range(1000)]
    docs_df = make_corpus_df(spark, dict.fromkeys(sources, 4))
    schedule_df = schedule_sources(
        docs_df, compute_tempered_weights(docs_df, block_rows=1), block_rows=1
    )
    assert collect_sorted_tuples(
        schedule_df.filter("selected"), "slot", "source"
    ) == list(enumerate(sources * 4))


def test_empty_input_returns_no_rows(spark):
    docs_df = make_corpus_df(spark, {})
    assert compute_tempered_weights(docs_df).isEmpty()
    assert mix_sources(docs_df, {}).isEmpty()
