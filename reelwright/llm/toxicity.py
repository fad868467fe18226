"""Document toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

Obfuscations such as ``id1iot``, ``i.d.i.o.t``, ``i d i o t`` and ``idiiot`` score at or near the original word.
There is no built-in word list: the model is trained only on labelled texts, either single sentences or documents.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwright.llm.batches import (
    WordCache,
    select_id_and_text,
    cache_per_worker,
    rebatch_by_text_size,
)
from reelwright.llm.labelled import fit_logistic, sample_labelled_docs, sigmoid_column
from reelwright.llm.staging import stage
from reelwright.llm.string_kernel import (
    KEY_BITS,
    Nystroem,
    Sentences,
    SubsequenceKernel,
    distinct_pairs,
    fit_svm,
)
from reelwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MARGIN_FEATURES = ("top_margin", "log_flagged", "root_flagged_share")
_CHUNK_BYTES = 4 * 2**20
# Maximum number of SVM training sentences sampled from each class (toxic, clean and hard negative).
_SENTENCES_PER_CLASS = 8000
# G statistic above which a token is considered associated with toxic texts (p = 1e-5).
_MIN_G_STATISTIC = 19.5
_FIT_ITERATIONS = 3


@dataclass(frozen=True)
class ToxicityClassifier:
    """A sentence-level SVM (``bias``, ``keys``, ``weights``) with a logistic link from its margins to text scores."""

    kernel: SubsequenceKernel
    bias: float
    keys: np.ndarray
    weights: np.ndarray
    link_intercept: float
    link_slopes: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the toxicity probability based on all of its sentences.

        Rows are scored independently, so null and duplicate ids are allowed and identical texts score the same. A null
        or empty text scores as one with nothing detected. Empty input gives empty output; extra columns are ignored.
        """
        bias = self.bias
        get_scorer = cache_per_worker(
            docs.sparkSession,
            _build_token_scorer,
            astuple(self.kernel),
            self.keys,
            self.weights,
        )

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
                sentences = Sentences.of(batch["text"])
                margins = bias + sentences.reduce(
                    np.add, np.array(get_scorer()(sentences.tokens))
                )
                features = _compute_margin_features(
                    margins, sentences.texts, len(batch)
                )
                yield pa.record_batch(
                    [batch["doc_id"], *features], ["doc_id", *_MARGIN_FEATURES]
                )

        texts = select_id_and_text(docs).withColumn(
            "text", _normalize_text(F.col("text"))
        )
        features = texts.mapInArrow(
            extract_features,
            ", ".join(["doc_id long", *(f"{x} double" for x in _MARGIN_FEATURES)]),
        )
        log_odds = sum(
            F.col(name) * float(slope)
            for name, slope in zip(_MARGIN_FEATURES, self.link_slopes)
        )
        return features.select(
            "doc_id", sigmoid_column(log_odds + self.link_intercept).alias("score")
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 24 * 2**20,
    landmarks: int = 768,
    cost: float = 1.0,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityClassifier:
    """Train a classifier on a sample of whole texts, using ``labels`` (``doc_id``, ``label``; 1 is toxic).

    The sample is capped at ``max_rows`` texts and ``max_bytes`` bytes. Null labels are skipped. Unless both classes
    are present, every text scores the smoothed positive rate, which is 0.5 when there are no labels.
    """
    sample = _collect_sample(docs, labels, max_rows, max_bytes)
    is_toxic = sample["label"].to_numpy() == 1
    sentences = Sentences.of(sample["text"].combine_chunks())
    # Release the raw texts to free memory for training.
    del sample
    pa.default_memory_pool().release_unused()
    bias = -1.0
    weights = np.zeros(2**KEY_BITS, np.float32)
    margins = np.full(len(sentences), bias)
    if 0 < is_toxic.sum() < len(is_toxic):
        bias, weights, margins = _fit_sentence_svm(
            sentences, is_toxic, kernel, landmarks, cost
        )
    features = np.column_stack(
        _compute_margin_features(margins, sentences.texts, len(is_toxic))
    )
    intercept, slopes = fit_logistic(
        features, is_toxic.astype(float), lasso=0.0, ridge=0.1
    )
    return ToxicityClassifier(
        kernel,
        bias,
        np.flatnonzero(weights),
        weights[weights != 0],
        float(intercept),
        slopes,
    )


def _normalize_text(text: Column) -> Column:
    """Join spaced-out letters and insert a full stop before each line break that lacks one."""
    joined = F.regexp_replace(text, r" (?<=(?<!\S)\p{L} )(?=\p{L}(?!\p{L}))", "")
    return F.replace(
        F.replace(joined, F.lit(".\n"), F.lit("\n")), F.lit("\n"), F.lit(".\n")
    )


def _collect_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    sample = stage(sample_labelled_docs(docs, labels, max_rows))
    # The unpartitioned window below processes at most ``max_rows`` narrow rows.
    sizes = sample.rows.select("doc_id", F.octet_length("text").alias("bytes")).filter(
        F.col("bytes") <= max_bytes
    )
    running_sizes = sizes.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    )
    capped = sample.rows.join(
        F.broadcast(running_sizes.filter(F.col("bytes") <= max_bytes)),
        "doc_id",
        "left_semi",
    )
    collected = (
        capped.withColumn("text", _normalize_text(F.col("text")))
        .toArrow()
        .sort_by("doc_id")
    )
    sample.discard()
    return collected


def _fit_sentence_svm(
    sentences: Sentences,
    is_toxic: np.ndarray,
    kernel: SubsequenceKernel,
    landmarks: int,
    cost: float,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit the SVM and return its bias, per-subsequence weights and per-sentence margins.

    This is multiple-instance learning (Andrews et al., 2002): all sentences in a clean text are clean, but so are
    most in a toxic text. The initial positives are sentences with a token strongly associated with toxicity;
    later iterations use the sentences flagged by the previous fit.
    """
    rng = np.random.default_rng(0)
    in_toxic_text = is_toxic[sentences.texts]
    g_stats, clean_counts = _compute_token_g_statistics(sentences, is_toxic)
    margins = sentences.reduce(np.maximum, g_stats) - _MIN_G_STATISTIC
    token_scores = np.zeros(len(g_stats))
    landmark_ids = [
        *np.argsort(-g_stats)[: landmarks // 2],
        *np.argsort(-clean_counts)[: landmarks // (2 * _FIT_ITERATIONS)],
    ]
    is_hard_negative = np.zeros(len(sentences), bool)

    def subsample(mask: np.ndarray) -> np.ndarray:
        return rng.permutation(np.flatnonzero(mask))[:_SENTENCES_PER_CLASS]

    for _ in range(_FIT_ITERATIONS):
        is_max_margin = (
            margins
            == _max_margin_per_text(margins, sentences.texts, len(is_toxic))[
                sentences.texts
            ]
        )
        is_positive = in_toxic_text & ((margins > 0) | is_max_margin)
        is_hard_negative |= ~in_toxic_text & (margins > -0.5)
        train_idx = np.unique(
            np.concatenate(
                [
                    subsample(is_positive),
                    subsample(~in_toxic_text),
                    subsample(is_hard_negative),
                ]
            )
        )
        feature_map = Nystroem(
            kernel, [sentences.tokens[token_id] for token_id in np.unique(landmark_ids)]
        )
        bias, coefficients = fit_svm(
            feature_map.coordinates(sentences.take(train_idx)),
            in_toxic_text[train_idx],
            cost,
        )
        weights = feature_map.key_weights(coefficients)
        token_scores = kernel.dot(sentences.tokens, weights)
        margins = bias + sentences.reduce(np.add, token_scores)
        # Add false-positive tokens as landmarks so that the next fit can separate them from toxic ones.
        landmark_ids += [
            *np.argsort(-np.sqrt(clean_counts) * np.maximum(token_scores, 0) ** 2)[
                : landmarks // (2 * _FIT_ITERATIONS)
            ]
        ]
    return bias, weights, margins


def _compute_token_g_statistics(
    sentences: Sentences, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's G statistic for association with toxic texts, and its document frequency in clean texts."""
    text_ids = np.repeat(sentences.texts.astype(np.int32), np.diff(sentences.bounds))
    text_ids, token_ids = distinct_pairs(text_ids, sentences.members)
    doc_freq = np.bincount(token_ids)
    toxic_freq = np.bincount(token_ids[is_toxic[text_ids]], minlength=len(doc_freq))
    expected_freq = doc_freq * is_toxic.mean()
    class_counts = (
        (toxic_freq, expected_freq),
        (doc_freq - toxic_freq, doc_freq - expected_freq),
    )
    g_stats = 2 * sum(
        observed * np.log(np.maximum(observed, 1) / expected)
        for observed, expected in class_counts
    )
    return np.where(toxic_freq > expected_freq, g_stats, 0), doc_freq - toxic_freq


def _max_margin_per_text(
    margins: np.ndarray, text_ids: np.ndarray, text_count: int
) -> np.ndarray:
    max_margins = np.full(text_count, -np.inf)
    np.maximum.at(max_margins, text_ids, margins)
    return max_margins


def _compute_margin_features(
    margins: np.ndarray, text_ids: np.ndarray, text_count: int
) -> list[np.ndarray]:
    """Compute ``_MARGIN_FEATURES`` per text. A sentence's flag weight rises from 0 at margin -0.5 to 1 at margin 1."""
    flagged = np.bincount(
        text_ids, np.clip((margins + 0.5) / 1.5, 0, 1) ** 2, text_count
    )
    share = flagged / np.maximum(np.bincount(text_ids, minlength=text_count), 1)
    return [
        np.clip(_max_margin_per_text(margins, text_ids, text_count), -1, 1.5),
        np.log1p(flagged),
        np.sqrt(share),
    ]


def _build_token_scorer(
    kernel_settings: tuple, keys: np.ndarray, weights: np.ndarray
) -> WordCache:
    kernel = SubsequenceKernel(*kernel_settings)
    dense_weights = np.zeros(2**KEY_BITS, np.float32)
    dense_weights[keys] = weights
    return WordCache(lambda tokens: kernel.dot(tokens, dense_weights).tolist())
