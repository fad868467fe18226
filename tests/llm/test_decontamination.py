"""Tests for benchmark decontamination. The benchmark items and documents are synthetic."""

from random import Random

from reelwright.llm.decontamination import find_overlaps, remove_documents, remove_spans
from reelwright.llm.queries import benchmark_overlaps
from reelwright.llm.staging import BROADCAST_BYTES_SETTING
from tests.llm.support import (
    assert_extra_columns_kept,
    documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    assert_matches_sql,
    executed_plan,
    sample_dir,
    settings,
    table,
    collect_sorted_tuples,
)

ITEMS = [
    (10, "One two three four"),
    (9, "two three four"),
    (9, "two three four"),
    (3, "Été"),
    (None, "no id"),
]
ITEMS += [(4, None), (5, ""), (6, "?!")]
DOCS = [
    (1, "Say: ONE-two,\nthree_four. Done"),
    (2, "one two four three ÉTÉ été"),
    (3, "(ÉTé)"),
    (3, "(ÉTé)"),
    (3, "same id, but clean"),
    (4, None),
    (5, ""),
    (None, "no id"),
]


def items(spark, rows=ITEMS):
    return with_conflicting_columns(table(spark, rows, "item_id long, text string"))


def test_find_overlaps_handles_windows_short_items_casing_nulls_and_duplicates(spark):
    assert collect_sorted_tuples(
        find_overlaps(documents(spark, DOCS), items(spark), window=3)
    ) == [
        (None, 2, [0, 1], []),
        (1, 6, [1, 2, 3, 4], [9, 10]),
        (2, 6, [], []),
        (3, 1, [0], [3]),
        (3, 4, [], []),
        (4, 0, [], []),
        (5, 0, [], []),
    ]


def test_removes_contaminated_spans_or_documents(spark):
    docs_df = documents(spark, DOCS)
    spans_removed_df = remove_spans(docs_df, items(spark), window=3)
    docs_removed_df = remove_documents(docs_df, items(spark), window=3)
    clean_rows = [DOCS[1], *DOCS[4:7]]
    assert collect_sorted_tuples(spans_removed_df, "doc_id", "text") == [
        (None, ""),
        (1, "Say. Done"),
        clean_rows[0],
        (3, ")"),
        (3, ")"),
        *clean_rows[1:],
    ]
    assert collect_sorted_tuples(docs_removed_df, "doc_id", "text") == clean_rows
    assert_extra_columns_kept(spans_removed_df, docs_df)
    assert_extra_columns_kept(docs_removed_df, docs_df)


def test_removes_all_matching_spans_from_long_texts(spark):
    docs_df = documents(
        spark, [(1, "filler " * 200_000 + "two three four"), (2, "Été stays " * 50_000)]
    )
    cleaned_texts = dict(
        collect_sorted_tuples(remove_spans(docs_df, items(spark)), "doc_id", "text")
    )
    assert cleaned_texts == {1: ("filler " * 200_000)[:-1], 2: " stays" * 50_000 + " "}


def test_empty_tables(spark):
    assert find_overlaps(documents(spark, []), items(spark)).isEmpty()
    assert collect_sorted_tuples(
        find_overlaps(documents(spark, DOCS[:1]), items(spark, []))
    ) == [(1, 6, [], [])]


def test_items_over_broadcast_limit_are_matched_in_batches(spark, tmp_path):
    rng = Random(1)

    def make_text_rows(count: int, min_words: int, max_words: int) -> list[tuple]:
        return [
            (n, " ".join(rng.choices("abB", k=rng.randint(min_words, max_words))))
            for n in range(count)
        ]

    data_dir = write_corpus(
        tmp_path,
        documents=make_text_rows(80, 0, 60),
        benchmark=make_text_rows(15, 5, 14),
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert_matches_sql(
            benchmark_overlaps(spark, data_dir), "benchmark_overlaps", data_dir
        )


def test_sample_matches_sql_with_one_broadcast_join_and_no_python_udfs(spark):
    overlaps_df = benchmark_overlaps(spark, sample_dir("sf0.001"))
    assert_matches_sql(overlaps_df, "benchmark_overlaps", sample_dir("sf0.001"))
    plan = executed_plan(overlaps_df)
    assert plan.count("BroadcastHashJoin") == plan.count("Join") == 1
    assert not any(keyword in plan for keyword in ("Python", "Arrow"))


def test_letter_and_separator_classification_matches_sql(spark, tmp_path):
    texts = [
        (code_point, f"A{chr(code_point)}b")
        for code_point in (*range(0x180), 0x2003, 0x212A, 0x1F600)
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=texts,
        benchmark=[(1, "a b"), (2, "aKb"), (3, "aéb"), (4, "a😀b")],
    )
    assert_matches_sql(
        benchmark_overlaps(spark, data_dir), "benchmark_overlaps", data_dir
    )
