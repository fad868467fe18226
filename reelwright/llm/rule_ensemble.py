"""Sparse rule ensembles (RuleFit; Friedman and Popescu, 2008) that compile into Spark column expressions.

Candidate rules come from shallow boosted trees: each root-to-node path is a conjunction of threshold conditions. Lasso
logistic regression then weights the rules and drops most of them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.columns import all_of
from reelwright.llm.labelled import (
    fit_logistic,
    prior_log_odds,
    sigmoid,
    sigmoid_column,
)

_BINS = 128
_LEARNING_RATE = 0.3
_ROW_SAMPLE_FRACTION = 0.7
_FEATURE_SAMPLE_FRACTION = 0.6


class Condition(NamedTuple):
    feature: str
    is_above: bool
    threshold: float

    def column(self, features: Column) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds of label 1 are ``intercept`` plus the ``weights`` of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def column(self, features: Column) -> Column:
        """Build an expression for the probability of label 1 from a struct column of features."""
        terms = [F.lit(self.intercept)] + [
            F.when(
                all_of(condition.column(features) for condition in rule), weight
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        # Sum pairwise to keep the expression tree shallow.
        while len(terms) > 1:
            terms = [*terms[2:], terms[0] + terms[1]]
        return sigmoid_column(terms[0])

    def __str__(self) -> str:
        by_magnitude = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in by_magnitude
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rules(
    features: np.ndarray,
    names: Sequence[str],
    labels: np.ndarray,
    trees: int,
    depth: int,
    lasso: float,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble to a feature matrix with one column per name. A higher ``lasso`` penalty keeps fewer rules."""
    # Deduplicate rules that match the same rows, keeping the shortest.
    paths = sorted(
        _tree_paths(features, names, labels, trees, depth, seed),
        key=lambda path: -len(path[0]),
    )
    candidates = {
        np.packbits(mask).tobytes(): (rule, mask) for rule, mask in paths
    }.values()
    rule_matrix = (
        np.array([mask for _, mask in candidates], bool)
        .reshape(len(candidates), len(labels))
        .T
    )
    intercept, weights = fit_logistic(rule_matrix, labels, lasso=lasso, ridge=0.0)
    return RuleEnsemble(
        float(intercept),
        {rule: float(w) for (rule, _), w in zip(candidates, weights) if w},
    )


def _tree_paths(
    features: np.ndarray,
    names: Sequence[str],
    labels: np.ndarray,
    trees: int,
    depth: int,
    seed: int,
) -> Iterator[tuple[Rule, np.ndarray]]:
    """Fit gradient-boosted trees and yield the path to each non-root node, with a mask of the rows that reach it."""
    if len(np.unique(labels)) < 2:
        return
    rng = np.random.default_rng(seed)
    bins = np.array(
        [
            np.searchsorted(np.quantile(x, np.arange(1, _BINS) / _BINS), x)
            for x in features.T
        ]
    )
    margins = np.full(len(labels), prior_log_odds(labels))
    for _ in range(trees):
        in_sample = rng.random(len(labels)) < _ROW_SAMPLE_FRACTION
        feature_subset = rng.permutation(len(names))[
            : max(1, round(_FEATURE_SAMPLE_FRACTION * len(names)))
        ]
        probs = sigmoid(margins)
        residuals = in_sample * (labels - probs)
        hessians = in_sample * probs * (1 - probs)
        nodes = [((), np.ones(len(labels), bool))]
        while nodes:
            path, mask = nodes.pop()
            split = len(path) < depth and _find_best_split(
                bins[feature_subset][:, mask], residuals[mask], hessians[mask]
            )
            if not split:
                margins[mask] += (
                    _LEARNING_RATE * residuals[mask].sum() / (hessians[mask].sum() + 1)
                )
                continue
            feature = feature_subset[split[0]]
            values = features[:, feature]
            above = bins[feature] > split[1]
            threshold = (
                float(values[mask & ~above].max() + values[mask & above].min()) / 2
            )
            for side in (False, True):
                nodes.append(
                    (
                        (*path, Condition(names[feature], side, threshold)),
                        mask & (above == side),
                    )
                )
                yield nodes[-1]


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[int, int] | None:
    """Return the highest-gain split as (row of ``bins``, last bin on the left), or None if none reduces the loss."""
    left_sum, left_hess = (
        np.cumsum([np.bincount(row, weights, _BINS) for row in bins], axis=1)
        for weights in (residuals, hessians)
    )
    score = left_sum**2 / (left_hess + 1) + (left_sum[:, -1:] - left_sum) ** 2 / (
        left_hess[:, -1:] - left_hess + 1
    )
    gain = score - score[:, -1:]
    return divmod(int(gain.argmax()), _BINS) if gain.max() > 1e-6 else None
