"""Shared classifier utilities: fold assignment, bounded sampling of labelled documents, and logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.operators.latest import latest_per_key
from reelwright.operators.ranking import stable_sample

_NEWTON_STEPS = 25
_SWEEPS = 30
_TOLERANCE = 1e-4


def in_fold(doc_id: Column, fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. A null id is in no fold."""
    return (F.crc32(doc_id.cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    Labels other than 0 and 1, and labels with no matching document, are dropped. Rows are deduplicated by id, keeping
    the greatest label and text.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    sampled_labels = stable_sample(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id"),
        "doc_id",
        max_rows,
    )
    # Sample the ids first to avoid shuffling text outside the sample.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return latest_per_key(texts.join(F.broadcast(sampled_labels), "doc_id"), ["doc_id"])


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def sigmoid_column(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed with a pseudocount of 0.5 per class."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, lasso: float, ridge: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise total log loss plus ``lasso * |w| + ridge * w**2 / 2``.

    Each Newton step is solved by coordinate descent with soft thresholding, which leaves unneeded weights at
    exactly 0. Unless both classes are present, only the intercept is fitted.
    """
    weights = np.concatenate([[prior_log_odds(labels)], np.zeros(features.shape[1])])
    if len(np.unique(labels)) < 2:
        return weights[0], weights[1:]
    # Deduplicate examples and weight them by count. Centring decorrelates the features from the intercept.
    examples = np.ascontiguousarray(
        np.column_stack([features, labels.astype(features.dtype)])
    )
    _, unique_indices, counts = np.unique(
        examples.view(f"V{examples[0].nbytes}"), return_index=True, return_counts=True
    )
    means, labels = features.mean(axis=0), labels[unique_indices]
    design = np.column_stack([np.ones(len(labels)), features[unique_indices] - means])
    is_penalised = np.arange(len(weights)) > 0

    def compute_loss(candidate: np.ndarray) -> float:
        margins = design @ candidate
        coefficients = candidate[1:]
        penalty = (
            lasso * np.abs(coefficients).sum() + ridge * coefficients @ coefficients / 2
        )
        return counts @ (np.logaddexp(0, margins) - labels * margins) + penalty

    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(design @ weights)
        previous_loss = compute_loss(weights)
        weighted_design = (
            design
            * np.sqrt(counts * np.maximum(probabilities * (1 - probabilities), 1e-6))[
                :, None
            ]
        )
        gradient = (
            design.T @ (counts * (probabilities - labels))
            + ridge * is_penalised * weights
        )
        hessian = weighted_design.T @ weighted_design + np.diag(
            ridge * is_penalised + 1e-9
        )
        new_weights = _run_coordinate_descent(
            weights, gradient, hessian, lasso * is_penalised
        )
        while compute_loss(new_weights) > previous_loss + _TOLERANCE:
            new_weights = (weights + new_weights) / 2
        weights = new_weights
        if previous_loss - compute_loss(weights) <= _TOLERANCE * previous_loss:
            break
    return float(weights[0] - means @ weights[1:]), weights[1:]


def _run_coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    lasso: np.ndarray,
) -> np.ndarray:
    """Minimise the quadratic defined by ``gradient`` and ``hessian`` at ``initial_weights``, plus the lasso penalty."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_SWEEPS):
        for j in np.flatnonzero((weights != 0) | (np.abs(gradient) > lasso)):
            rho = hessian[j, j] * weights[j] - gradient[j]
            new_weight = np.sign(rho) * max(abs(rho) - lasso[j], 0) / hessian[j, j]
            gradient += hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
    return weights
