"""End-to-end tests for the corpus pipeline, using synthetic documents."""

from random import Random
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from reelwright.llm.mixing import schedule_sources, compute_tempered_weights
from reelwright.llm.queries import default_tokenizer_file
from reelwright.llm.tables import read_corpus_table
from reelwright.llm.token_store import TokenStore
from tests.llm.support import random_text, with_conflicting_columns, write_corpus
from tests.support import losing_executors, table, collect_sorted_tuples


def test_token_files_reflect_every_stage_despite_executor_loss(spark, tmp_path):
    rng = Random(1)
    benchmark_text = random_text(rng, 3)
    clean = [
        (n, random_text(rng, 12), "en", "large" if n % 5 else f"small{n % 2}")
        for n in range(300)
    ]
    low_quality = [
        (n, random_text(rng, 12).upper(), "en", "large") for n in range(300, 360)
    ]
    duplicates = [
        (400, clean[0][1], "en", "large"),
        (401, clean[1][1] + " More.", "en", "large"),
    ]
    contaminated = (
        402,
        f"{random_text(rng, 6)} {benchmark_text} {random_text(rng, 6)}",
        "en",
        "large",
    )
    label_rows = [(n, int(n < 300)) for n in range(0, 360, 2)]
    data_dir = write_corpus(
        tmp_path,
        documents=[*clean, *low_quality, *duplicates, contaminated],
        labels=label_rows,
        benchmark=[(1, benchmark_text)],
    )

    with losing_executors(spark, times=12, every_seconds=1.5):
        output_rows = collect_sorted_tuples(
            corpus_pipeline.run(spark, data_dir, str(tmp_path / "tokens")),
            "start",
            "doc_id",
            "ids_crc32",
        )

    clean_df = table(
        spark, [(row[0], row[3]) for row in clean], "doc_id long, source string"
    )
    expected_mix = collect_sorted_tuples(
        schedule_sources(clean_df, compute_tempered_weights(clean_df)).filter(
            "selected"
        ),
        "position",
        "doc_id",
    )
    assert [doc_id for _, doc_id, _ in output_rows] == [
        doc_id for _, doc_id in expected_mix
    ]
    assert (
        set(range(0, 300, 5)) < {doc_id for _, doc_id in expected_mix} < set(range(300))
    )

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    for _, doc_id, checksum in output_rows:
        assert checksum == crc32(
            np.array([*tokenizer.encode(clean[doc_id][1]).ids, 2], "<u4")
        )
    assert TokenStore.open(spark, str(tmp_path / "tokens")).documents().count() == len(
        expected_mix
    )


def test_every_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, tmp_path
):
    rows = [
        (None,) * 5,
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, "TWICE"),
        (4, random_text(Random(2), 5000)),
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=[(1, None, None)], benchmark=[(None, None)]
    )
    docs_df = input_df = with_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents")
    )
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        run_stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
    assert collect_sorted_tuples(docs_df, "doc_id") == [(None,), (1,), (2,), (2,), (4,)]


def test_empty_tables_produce_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
