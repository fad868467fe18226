"""Tests for the Katz backoff language model and its packed tables. The texts are synthetic."""

from collections import Counter, defaultdict
from functools import cache
from math import log10
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwright.llm.katz import KatzModel, fit_katz, good_turing_discounts
from reelwright.llm.packed import sum_by_key, from_cells, pack, to_cells, unpack
from reelwright.llm.queries import language_model_scores
from tests.llm.support import documents
from tests.support import assert_matches_sql, sample_dir, collect_sorted_tuples

START, END, UNKNOWN = " start", " end", " unknown"


class ReferenceKatz:
    """Reference Katz model that computes each backoff weight by summing over the full vocabulary."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.steps(text):
                for offset in range(order):
                    self.after[context[offset:]][word] += 1
        count_of_counts = Counter(
            (len(context), count)
            for context, counts in self.after.items()
            for count in counts.values()
        )
        self.discounts = [
            good_turing_discounts([count_of_counts[length, r] for r in range(7)])
            for length in range(order)
        ]
        self.distribution = cache(self.distribution)

    def steps(self, text: str) -> list[tuple[tuple[str, ...], str]]:
        tokens = [*[START] * (self.order - 1), *text.lower().split(), END]
        return [
            (tuple(tokens[n : n + self.order - 1]), word)
            for n, word in enumerate(tokens[self.order - 1 :])
        ]

    def distribution(self, context: tuple[str, ...]) -> dict[str, float]:
        backoff_probs = self.distribution(context[1:]) if context else {UNKNOWN: 1.0}
        counts = self.after.get(context, Counter())
        discounted_counts = {
            word: self.discounts[len(context)][min(count, 6)] * count
            for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        alpha = (1 - sum(discounted_counts.values()) / total) / sum(
            p for word, p in backoff_probs.items() if word not in discounted_counts
        )
        probs = {word: alpha * p for word, p in backoff_probs.items()} | {
            word: mass / total for word, mass in discounted_counts.items()
        }
        assert sum(probs.values()) == pytest.approx(1, abs=1e-12)
        return probs

    def score(self, text: str) -> float:
        return sum(
            log10(self.distribution(h)[w if w in self.after[()] else UNKNOWN])
            for h, w in self.steps(text)
        )


def test_packed_records_round_trip_and_sum_by_key():
    rng = np.random.default_rng(0)
    records = np.stack(
        [
            rng.integers(low, high, 500)
            for low, high in ((0, 1), (0, 2**20), (-(2**63), 2**63))
        ]
    )
    assert (unpack(pack(records)) == records).all()
    assert unpack(pack(records[:, :0])).shape == (3, 0)

    wide_keys = rng.integers(3, size=(3, 500)) << 40
    totals = from_cells(
        to_cells(
            sum_by_key(np.vstack([wide_keys, np.ones(500, np.int64)]), 3), 3, shards=300
        )
    )
    assert {tuple(record[:3]): record[3] for record in totals.T} == Counter(
        map(tuple, wide_keys.T)
    )


def test_good_turing_discounts_match_worked_example():
    # If no n-gram occurs six times, d(r) = (r + 1) n(r + 1) / (r n(r)). Invalid discounts (0 or > 1) fall back to 1.
    assert good_turing_discounts([0, 100, 20, 10, 9, 4, 0]) == pytest.approx(
        [1, 0.4, 0.75, 1, 20 / 36, 1, 1]
    )
    assert good_turing_discounts([0, 120, 30, 10, 5, 3, 2])[1] == pytest.approx(
        (0.5 - 0.1) / 0.9
    )
    assert good_turing_discounts([0] * 7).tolist() == [1] * 7


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_with_sharded_tables(spark, order):
    rng = Random(order)
    texts = [
        " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(40)))
        for _ in range(160)
    ]
    texts[0] = "always together " * 20
    reference = ReferenceKatz(texts[:130], order)
    model = fit_katz(
        documents(spark, enumerate(texts[:130])),
        order,
        block_bytes=15_000,
        shard_records=200,
    )
    scores = dict(
        collect_sorted_tuples(
            model.score(documents(spark, enumerate(texts))), "doc_id", "score"
        )
    )
    assert scores == pytest.approx(
        {n: reference.score(text) for n, text in enumerate(texts)}, rel=1e-10
    )


def test_saved_model_scores_edge_case_rows_and_long_text(spark, tmp_path):
    rows = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, "A\tb"),
        (3, "A\tb"),
        (4, "a " * 300_000 + "b"),
    ]
    fit_katz(documents(spark, rows)).save(str(tmp_path))
    reference = ReferenceKatz([text or "" for _, text in rows], 2)
    model = KatzModel.open(spark, str(tmp_path))
    scored_rows = collect_sorted_tuples(
        model.score(documents(spark, [*rows, (5, "b É")])),
        "doc_id",
        "n_tokens",
        "n_known",
        "score",
    )
    assert model.statistics.tokens == 300_013
    assert [row[:3] for row in scored_rows] == [
        (None, 3, 3),
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 3),
        (3, 3, 3),
        (4, 300_002, 300_002),
        (5, 3, 2),
    ]
    assert [row[3] for row in scored_rows] == pytest.approx(
        [reference.score(text or "") for _, text in [*rows, (5, "b É")]]
    )


def test_all_tokens_are_unknown_with_empty_training_data(spark, tmp_path):
    fit_katz(documents(spark, [])).save(str(tmp_path))
    model = KatzModel.open(spark, str(tmp_path))
    assert collect_sorted_tuples(model.score(documents(spark, [(None, "a b")]))) == [
        (None, 3, 0, 0.0, 0.0)
    ]
    assert model.score(documents(spark, [])).isEmpty()


def test_sample_counts_match_sql_and_model_outperforms_baseline(spark):
    scores_df = language_model_scores(spark, sample_dir("sf0.01"))
    assert_matches_sql(scores_df.drop("score"), "unigram_scores", sample_dir("sf0.01"))
    model_score, baseline_score = (
        scores_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert baseline_score < model_score < 0
