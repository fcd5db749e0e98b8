"""A classifier chain of sparse logistic models, each using earlier predictions as extra inputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress

import numpy as np

# Features are screened with a G-test; this threshold corresponds to a p-value of 0.001.
MIN_EVIDENCE = 10.8
# Divided by each feature's G-statistic, so likely spurious features are penalized the most.
L1_PENALTY = 10.0
L2_PENALTY = 0.01
TOLERANCE = 0.01
MAX_ITERATIONS = 2000

_LOW_BITS_MASK = (1 << 18) - 1


class FeatureIndex:
    """Index over a sorted feature array. A low-bits prefilter avoids most binary searches."""

    def __init__(self, features: np.ndarray) -> None:
        self._features = features
        self._may_hold = np.zeros(_LOW_BITS_MASK + 1, bool)
        self._may_hold[features & _LOW_BITS_MASK] = True

    def places(self, example: np.ndarray) -> np.ndarray:
        """Return the indices of an example's features in the array, skipping unknown features."""
        candidates = example[self._may_hold[example & _LOW_BITS_MASK]]
        indices = np.searchsorted(self._features, candidates, side="right") - 1
        return indices[self._features[indices] == candidates]


@dataclass(frozen=True)
class LinearModel:
    """Weights for hashed features and the ``context`` (a bias term and earlier probabilities)."""

    features: np.ndarray
    weights: np.ndarray
    context_weights: np.ndarray

    def probability(self, features: np.ndarray, context: Sequence[float]) -> float:
        indices = self._index.places(features)
        return float(
            _sigmoid(self.weights[indices].sum() + self.context_weights @ context)
        )

    @cached_property
    def _index(self) -> FeatureIndex:
        return FeatureIndex(self.features)


def predict_chain(models: Sequence[LinearModel], features: np.ndarray) -> list[float]:
    """Predict the probability of each category, in chain order, for one example."""
    context = [1.0]
    for model in models:
        context.append(model.probability(features, context))
    return context[1:]


def fit_chain(
    examples: Sequence[np.ndarray], labels: np.ndarray, folds: int
) -> list[LinearModel]:
    """Fit one model per label column. Labels are 0, 1 or NaN for unknown.

    Later models train on out-of-fold probabilities for the earlier categories. Unlike true labels
    or in-sample predictions, these reflect the errors the earlier models make on unseen text.
    """
    context, models = np.ones((len(examples), 1)), []
    for position, label in enumerate(labels.T, start=1):
        models.append(_fit(examples, context, label))
        if position < labels.shape[1]:
            context = np.column_stack(
                [context, predict_out_of_fold(examples, context, label, folds)]
            )
    return models


def predict_out_of_fold(
    examples: Sequence[np.ndarray], context: np.ndarray, label: np.ndarray, folds: int
) -> np.ndarray:
    """Predict each example's probability, holding its fold out of screening and fitting."""
    fold_ids = np.arange(len(examples)) % folds
    probabilities = np.zeros(len(examples))
    for fold in range(folds):
        model = _fit(examples, context, np.where(fold_ids == fold, np.nan, label))
        for row in np.flatnonzero(fold_ids == fold):
            probabilities[row] = model.probability(examples[row], context[row])
    return probabilities


def passes_any_screening(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return a mask of features that pass screening in any full or per-fold fit of ``fit_chain``.

    ``totals`` holds example counts by category, fold and label; ``counts`` adds a trailing feature
    axis. Dropping the features that never pass does not change the fitted chain.
    """
    passed = np.zeros(counts.shape[-1], bool)
    for position, (feature_counts, class_totals) in enumerate(
        zip(counts, totals), start=1
    ):
        train_splits = [(feature_counts.sum(axis=0), class_totals.sum(axis=0))]
        if position < len(totals):
            train_splits += zip(
                feature_counts.sum(axis=0) - feature_counts,
                class_totals.sum(axis=0) - class_totals,
            )
        for train_counts, train_totals in train_splits:
            if train_totals[1]:
                passed |= _screen_features(train_counts, train_totals)[0]
    return passed


def _fit(
    examples: Sequence[np.ndarray], context: np.ndarray, label: np.ndarray
) -> LinearModel:
    labelled = np.flatnonzero(~np.isnan(label))
    examples, context, label = (
        [examples[row] for row in labelled],
        context[labelled],
        label[labelled],
    )
    if not label.any():
        return LinearModel(
            np.zeros(0, int), np.zeros(0), -20 * np.eye(context.shape[1])[0]
        )
    features, g_stats = _select_features(examples, label)
    rows_by_feature = _build_inverted_index(features, examples)
    weights, context_weights = _fit_elastic_net(
        rows_by_feature, L1_PENALTY / g_stats, context, label
    )
    return LinearModel(features[weights > 0], weights[weights > 0], context_weights)


def _select_features(
    examples: Sequence[np.ndarray], label: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return features significantly more common in the positive class, and their G-statistics."""
    candidates, counts = _count_by_label(examples, label)
    is_selected, g_stats = _screen_features(
        counts, np.bincount(label.astype(int), minlength=2)
    )
    return candidates[is_selected], g_stats[is_selected]


def _screen_features(
    counts: np.ndarray, class_totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a G-test on per-class feature counts; return the selection mask and G-statistics."""
    observed = np.stack([counts, class_totals[:, None] - counts]) + 1e-9
    expected = (
        observed.sum(axis=1, keepdims=True)
        * (class_totals[:, None] + 1e-9)
        / class_totals.sum()
    )
    g_stats = 2 * (observed * np.log(observed / expected)).sum(axis=(0, 1))
    return (g_stats >= MIN_EVIDENCE) & (observed[0, 1] > expected[0, 1]), g_stats


def _count_by_label(
    examples: Sequence[np.ndarray], label: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features found in positive examples, with their negative and positive counts."""
    features, positive_counts = np.unique(
        np.concatenate([*compress(examples, label)]), return_counts=True
    )
    negatives = np.concatenate([features[:0], *compress(examples, 1 - label)])
    negatives.sort()
    negative_counts = np.searchsorted(
        negatives, features, side="right"
    ) - np.searchsorted(negatives, features)
    return features, np.stack([negative_counts, positive_counts])


def _build_inverted_index(
    features: np.ndarray, examples: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return the indices of the examples containing each feature. ``features`` must be sorted."""
    index = FeatureIndex(features)
    sizes = np.zeros(len(features), int)
    for columns in map(index.places, examples):
        sizes[columns] += 1
    # Fill in place, since sorting all (example, feature) pairs would use several times the memory.
    rows = np.empty(sizes.sum(), np.min_scalar_type(len(examples)))
    write_offsets = sizes.cumsum() - sizes
    for row, columns in enumerate(map(index.places, examples)):
        rows[write_offsets[columns]] = row
        write_offsets[columns] += 1
    return np.split(rows, write_offsets)[:-1]


def _fit_elastic_net(
    rows_by_feature: Sequence[np.ndarray],
    l1_penalties: np.ndarray,
    context: np.ndarray,
    label: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit elastic-net logistic regression by coordinate descent, with non-negative feature weights.

    Since no word can lower a category's score, benign padding cannot mask a toxic passage.
    """
    weights = np.zeros(len(rows_by_feature))
    context_weights = np.zeros(context.shape[1])
    log_odds = np.zeros(len(label))

    def newton_step(
        rows: np.ndarray | slice, values: np.ndarray | float, penalty_gradient: float
    ) -> float:
        probabilities = _sigmoid(log_odds[rows])
        gradient = ((probabilities - label[rows]) * values).sum() + penalty_gradient
        hessian = (probabilities * (1 - probabilities) * values**2).sum() + L2_PENALTY
        return min(1.0, max(-1.0, -gradient / hessian))

    def update_weights(columns: Sequence[int]) -> float:
        previous_weights = np.append(weights, context_weights)
        for column, values in enumerate(context.T):
            step = newton_step(
                slice(None), values, L2_PENALTY * context_weights[column]
            )
            context_weights[column] += step
            log_odds[:] += step * values
        for column in columns:
            step = newton_step(
                rows_by_feature[column],
                1.0,
                l1_penalties[column] + L2_PENALTY * weights[column],
            )
            if step := max(step, -weights[column]):
                weights[column] += step
                log_odds[rows_by_feature[column]] += step
        return np.abs(np.append(weights, context_weights) - previous_weights).max()

    # Update the highest-precision features first, so that most other weights stay at zero.
    precision = [label[rows].sum() / (len(rows) + 1) for rows in rows_by_feature]
    order = np.argsort(precision, kind="stable")[::-1]
    active_columns = order[: len(order) // 20]
    for _ in range(MAX_ITERATIONS):
        if update_weights(active_columns) >= TOLERANCE:
            active_columns = order[weights[order] > 0]
        elif len(active_columns) < len(order):
            active_columns = order
        else:
            return weights, context_weights
    raise ArithmeticError("The classifier's weights did not settle")


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
