"""Tests for the string kernel and toxicity classifier, using synthetic insults and surrounding text."""

from collections import Counter
from itertools import combinations
from math import sqrt
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reelwright.llm.queries import toxicity_scores
from reelwright.llm.string_kernel import Nystroem, Sentences, SubsequenceKernel, fit_svm
from reelwright.llm.toxicity import ToxicityClassifier, fit_toxicity
from tests.llm.support import documents, labels, random_text, read_rows, words
from tests.support import sample_dir, collect_sorted_tuples

INSULTS = ("blockhead", "nitwit", "scoundrel")


def reference_kernel(left: str, right: str, kernel: SubsequenceKernel) -> float:
    def extract_features(word: str) -> Counter:
        padded, weights = f"^{word}$", Counter()
        for positions in combinations(range(len(padded)), kernel.length):
            if (
                gaps := positions[-1] - positions[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights["".join(padded[position] for position in positions)] += (
                    kernel.decay**gaps
                )
        return weights

    def dot(a: str, b: str) -> float:
        return sum(
            value * extract_features(b)[key]
            for key, value in extract_features(a).items()
        )

    return dot(left, right) / sqrt(dot(left, left) * dot(right, right))


@pytest.fixture(scope="module")
def classifier(spark) -> ToxicityClassifier:
    """Fit a classifier on single sentences, including some null, duplicate and invalid labels."""
    rng = Random(1)
    sentences = [
        [*words(rng, 4), *([INSULTS[n % 3]] if n % 4 == 0 else []), *words(rng, 3)]
        for n in range(600)
    ]
    docs_df = documents(
        spark,
        [
            *enumerate(map(" ".join, sentences)),
            (600, None),
            (601, ""),
            (601, ""),
            (None, "x"),
        ],
    )
    edge_case_labels = [
        (600, 1),
        (601, 0),
        (601, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (9999, 1),
    ]
    return fit_toxicity(
        docs_df,
        labels(spark, [*((n, int(n % 4 == 0)) for n in range(600)), *edge_case_labels]),
        landmarks=96,
    )


def test_kernel_matches_sum_over_all_subsequences():
    kernel = SubsequenceKernel()
    landmarks = ["nitwit", "banana", "éclat"]
    tokens = ["nixtwit", "bananana", "éclair"]
    expected = [
        [reference_kernel(token, landmark, kernel) for landmark in landmarks]
        for token in tokens
    ]
    assert Nystroem(kernel, landmarks).similarities(tokens) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_nystroem_features_preserve_kernel_and_match_key_weight_scores():
    kernel = SubsequenceKernel()
    landmarks = ["nitwit", "dimwit", "nitpick", "nitwit"]
    nystroem = Nystroem(kernel, landmarks)
    sentences = Sentences.of(pa.array(["nitwit. dimwit nitpick", "nitwitty"]))
    features = nystroem.coordinates(sentences)
    expected = reference_kernel("nitwit", "dimwit", kernel) + reference_kernel(
        "nitwit", "nitpick", kernel
    )
    assert features[0] @ features[1] == pytest.approx(expected, abs=1e-5)
    weights = np.array([1.0, -2.0, 0.5])
    scores = sentences.reduce(
        np.add, kernel.dot(sentences.tokens, nystroem.key_weights(weights))
    )
    assert scores == pytest.approx(features @ weights, abs=1e-5)


def test_svm_finds_maximum_margin():
    features = np.array(
        [[-3, 0], [-1, 5], [-1, -5], [1, 5], [1, -5], [9, 1]], np.float32
    )
    bias, weights = fit_svm(features, features[:, 0] > 0, cost=1000)
    assert [bias, *weights] == pytest.approx([0, 1, 0], abs=1e-3)


def test_obfuscated_insults_score_above_all_clean_text(spark, classifier):
    rng = Random(2)
    formatting_variants = [
        "NITWIT",
        "n.i.t.w.i.t",
        "n i t w i t",
        "block-head",
        "sc0oun_drel",
    ]
    misspellings = ["blockhxead", "scounddrel", "niitwit", "blocckheadd"]
    texts = [f"Bali {word} tomu." for word in formatting_variants + misspellings] + [
        random_text(rng, 1) for _ in range(200)
    ]
    scores = [
        score
        for _, score in collect_sorted_tuples(
            classifier.score(documents(spark, enumerate(texts)))
        )
    ]
    assert min(scores[: len(formatting_variants)]) >= 0.7
    assert min(scores[:-200]) > max(scores[-200:])
    assert max(scores[-200:]) < 0.1


def test_classifier_handles_edge_cases_and_insult_at_end_of_long_text(
    spark, classifier
):
    long_text = random_text(Random(3), 10_000)
    rows = [
        (None, "nitwit"),
        (1, None),
        *[(2, "")] * 2,
        (3, "x" * 300_000),
        (4, long_text),
        (5, long_text + " Nitwit"),
    ]
    null_id, null_text, empty, duplicate, long_word, clean, toxic = (
        collect_sorted_tuples(classifier.score(documents(spark, rows)))
    )
    assert null_id[0] is None and null_id[1] >= 0.7
    assert null_text[1] == empty[1] == duplicate[1] < 0.1
    assert long_word[1] < 0.1
    assert clean[1] < toxic[1] >= 0.7
    assert classifier.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("given", "expected"), [([], 0.5), ([(1, 0)], 0.25), ([(1, 0), (2, 1)], 0.5)]
)
def test_scores_fall_back_to_class_prior_without_usable_training_data(
    spark, given, expected
):
    docs_df = documents(spark, [(1, ""), (2, None), (3, "nitwit")])
    scored_df = fit_toxicity(docs_df, labels(spark, given)).score(docs_df)
    assert [score for _, score in collect_sorted_tuples(scored_df)] == pytest.approx(
        [expected] * 3
    )


def test_held_out_documents_are_classified_accurately(spark):
    data_dir = sample_dir("sf0.1")
    predicted = dict(
        collect_sorted_tuples(
            toxicity_scores(spark, data_dir).filter("held_out"), "doc_id", "predicted"
        )
    )
    true_labels = read_rows(data_dir, "labels", "doc_id", "toxic")
    confusion_matrix = Counter(
        (toxic, predicted.get(doc_id)) for doc_id, toxic in true_labels
    )
    assert confusion_matrix[1, 1] >= 0.88 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.005 * confusion_matrix[0, 0]
