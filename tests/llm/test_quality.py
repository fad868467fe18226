"""Tests for the rule ensemble and text statistics, using synthetic high- and low-quality texts."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwright.llm.labelled import fit_logistic, sample_labelled_docs, sigmoid
from reelwright.llm.quality import (
    QualityClassifier,
    fit_quality,
    compute_text_statistics,
)
from reelwright.llm.queries import quality_scores
from reelwright.llm.rule_ensemble import fit_rules
from tests.llm.support import (
    assert_extra_columns_kept,
    documents,
    labels,
    random_text,
    read_rows,
)
from tests.support import executed_plan, sample_dir, table, collect_sorted_tuples


@pytest.fixture(scope="module")
def classifier(spark) -> QualityClassifier:
    rng = Random(1)
    transforms = [str.upper, lambda text: text.replace(" ", " | "), str, str]
    docs_df = documents(
        spark,
        (
            (n, transforms[n % 4](random_text(rng, rng.randint(1, 9))))
            for n in range(300)
        ),
    )
    return fit_quality(
        docs_df, labels(spark, ((n, int(n % 4 >= 2)) for n in range(300)))
    )


def test_lasso_solution_is_optimal_and_sparse():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((2000, 12))
    targets = rng.random(2000) < sigmoid(1 + 2 * features[:, 0] - features[:, 1])
    intercept, weights = fit_logistic(
        features, targets.astype(float), lasso=60, ridge=0
    )
    gradient = features.T @ (targets - sigmoid(intercept + features @ weights))
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([60, -60], abs=0.1)
    assert np.abs(gradient[2:]).max() < 60


def test_compiled_rules_capture_a_conjunction(spark):
    features = np.random.default_rng(1).random((3000, 3))
    targets = (features[:, 0] > 0.6) & (features[:, 1] <= 0.3)
    ensemble = fit_rules(
        features[:2000],
        ["x", "y", "noise"],
        targets[:2000].astype(int),
        trees=30,
        depth=3,
        lasso=1.0,
    )
    held_out_df = table(
        spark, features[2000:].tolist(), "x double, y double, noise double"
    )
    probabilities = np.array(
        held_out_df.select(ensemble.column(F.struct("*"))).collect()
    ).ravel()
    assert ((probabilities > 0.5) == targets[2000:]).mean() >= 0.99
    assert len(ensemble.weights) <= 25
    assert " and " in str(ensemble).splitlines()[1]


def test_text_statistics_match_worked_example(spark):
    example_row, null_row = compute_text_statistics(
        documents(spark, [(1, "Go go go!\nÉ, 42 #\n\nGo go go!"), (2, None)])
    ).collect()
    assert example_row.statistics.asDict() == pytest.approx(
        {
            **{
                "words": 9,
                "chars_per_word": 28 / 9,
                "words_per_line": 3,
                "stops_per_word": 0,
            },
            **{
                "commas_per_word": 1 / 9,
                "exclamations_per_word": 2 / 9,
                "capital_share": 3 / 28,
            },
            **{"digit_share": 2 / 28, "symbol_share": 1 / 28, "stutter_share": 0},
            **{"repeated_word_share": 3 / 9, "repeated_line_share": 1 / 3},
        }
    )
    assert set(null_row.statistics) == {0}


def test_classifier_handles_edge_cases_and_low_quality_suffix(spark, classifier):
    good_text = random_text(Random(2), 3000)
    docs_df = documents(
        spark,
        [
            (None, good_text),
            (1, good_text),
            (1, good_text),
            (2, good_text + good_text.upper() * 9),
            (3, None),
            (4, ""),
        ],
    )
    scored_df = classifier.score(docs_df.withColumn("score", F.lit("replaced")))
    scores = [score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")]
    assert scores[0] == scores[1] == scores[2] > 0.9 > 0.3 > scores[3]
    assert 0 <= scores[4] == scores[5] <= 1

    filtered_df = classifier.keep_good(docs_df.filter("text != ''"), 0.3)
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(None,), (1,), (1,)]
    assert_extra_columns_kept(filtered_df, docs_df)
    assert classifier.score(documents(spark, [])).isEmpty()


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    docs_df = documents(
        spark, [(1, None), (2, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = labels(
        spark, [(1, 1), (2, 0), (2, 1), (3, None), (4, 2), (5, 1), (None, 1)]
    )
    assert collect_sorted_tuples(sample_labelled_docs(docs_df, labels_df, 10)) == [
        (1, "", 1),
        (2, "b", 1),
    ]
    assert sample_labelled_docs(docs_df, labels_df, 1).count() == 1
    assert fit_quality(docs_df, labels_df).score(
        docs_df
    ).first().score == pytest.approx(2.5 / 3)
    assert fit_quality(docs_df, labels(spark, [])).score(docs_df).first().score == 0.5


def test_held_out_documents_are_classified_accurately_without_shuffles_or_udfs(spark):
    data_dir = sample_dir("sf0.01")
    scored_df = quality_scores(spark, data_dir)
    predicted = dict(
        collect_sorted_tuples(scored_df.filter("held_out"), "doc_id", "predicted")
    )
    true_labels = dict(read_rows(data_dir, "labels", "doc_id", "quality"))
    assert (
        np.mean(
            [
                true_labels[doc_id] == predicted[doc_id]
                for doc_id in true_labels.keys() & predicted.keys()
            ]
        )
        >= 0.97
    )
    plan = executed_plan(scored_df)
    assert not any(keyword in plan for keyword in ("Exchange", "Python", "Arrow"))
