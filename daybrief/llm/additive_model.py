"""A generalised additive model with pairwise interactions, stored as lookup tables.

The log odds are an intercept plus one table entry per feature and per selected feature pair
(Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions", 2013).
The tables are trained by cyclic boosting: each round fits one shallow tree per table in turn,
using only that table's features, and adds the tree's leaf values to the table.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from daybrief.llm.arrays import sigmoid

FEATURE_BINS = 128
PAIR_BINS = 16
LEAF_PENALTY = 2.0
# Prior probability that a row is good (label 1).
PRIOR_SHARE = 0.9


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over one or two features, with one axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> "Term":
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features, term_edges, np.zeros([len(axis) + 1 for axis in term_edges])
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(axis, rows[:, col])
            for col, axis in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row."""
        logits = np.full(len(rows), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(rows))
        return sigmoid(logits)


def fit_additive_model(
    rows: np.ndarray,
    labels: np.ndarray,
    rounds: int = 60,
    pairs: int = 6,
    lr: float = 0.1,
) -> AdditiveModel:
    """Fit a main effect per feature, then the top ``pairs`` interactions on the residuals.

    Unless both classes are present, the model has no terms and predicts the smoothed positive rate.
    """
    positive_rate = (labels.sum() + PRIOR_SHARE) / (len(labels) + 1)
    intercept = float(np.log(positive_rate / (1 - positive_rate)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, ())
    logits = np.full(len(labels), intercept)
    edges = [_compute_bin_edges(column, FEATURE_BINS) for column in rows.T]
    main_effects = [Term.blank((feature,), edges) for feature in range(rows.shape[1])]
    _boost(main_effects, rows, labels, logits, rounds, lr)
    interactions = _rank_feature_pairs(rows, labels, logits)[:pairs]
    _boost(interactions, rows, labels, logits, rounds, lr)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each midway between two adjacent distinct values."""
    unique_values = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    lower_idx = np.unique(np.searchsorted(unique_values, quantiles))
    lower_idx = lower_idx[lower_idx < len(unique_values) - 1]
    return (unique_values[lower_idx] + unique_values[lower_idx + 1]) / 2


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    rounds: int,
    lr: float,
) -> None:
    """Run cyclic boosting, updating each term's table and ``logits`` in place."""
    cells_by_term = [term.cells(rows) for term in terms]
    for _ in range(rounds):
        for term, cells in zip(terms, cells_by_term):
            histogram = _histogram(
                cells, _residuals_and_hessians(labels, logits), term.table.shape
            )
            update = lr * _fit_shallow_tree(histogram)[1]
            term.table[:] += update
            logits += update.take(cells)


def _rank_feature_pairs(
    rows: np.ndarray, labels: np.ndarray, logits: np.ndarray
) -> list[Term]:
    """Return a zeroed term for every feature pair, sorted by descending single-tree gain."""
    edges = [_compute_bin_edges(column, PAIR_BINS) for column in rows.T]
    bins = [np.searchsorted(axis, column) for axis, column in zip(edges, rows.T)]
    grad_stats = _residuals_and_hessians(labels, logits)

    def compute_gain(term: Term) -> float:
        first, second = term.features
        cells = bins[first] * term.table.shape[1] + bins[second]
        return _fit_shallow_tree(_histogram(cells, grad_stats, term.table.shape))[0]

    terms = [Term.blank(pair, edges) for pair in combinations(range(rows.shape[1]), 2)]
    return sorted(terms, key=compute_gain, reverse=True)


def _residuals_and_hessians(
    labels: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the residual and log-loss Hessian for each row."""
    predicted = sigmoid(logits)
    return labels - predicted, predicted * (1 - predicted)


def _histogram(
    cells: np.ndarray, grad_stats: tuple, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum residuals and Hessians per cell, stacked along a trailing axis of size two."""
    totals = [np.bincount(cells, weights, np.prod(shape)) for weights in grad_stats]
    return np.stack(totals, axis=-1).reshape(*shape, 2)


def _fit_shallow_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a depth-two tree and return its gain and per-cell values."""
    if histogram.ndim == 2:
        split = _split_gains(histogram).argmax() + 1
        stumps = [
            _fit_stump(side)
            for side in (histogram[:split], histogram[split:])
            if len(side)
        ]
        return sum(gain for gain, _ in stumps), np.concatenate(
            [values for _, values in stumps]
        )
    gain, values = _fit_interaction_tree(histogram)
    swapped_gain, swapped_values = _fit_interaction_tree(histogram.swapaxes(0, 1))
    return (gain, values) if gain >= swapped_gain else (swapped_gain, swapped_values.T)


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Jointly choose a split on the first feature and one per child on the second."""
    left = histogram.cumsum(axis=0)
    right = left[-1] - left
    gains = _split_gains(left).max(axis=1) + _split_gains(right).max(axis=1)
    split = gains.argmax()
    is_left = np.arange(len(histogram))[:, None] <= split
    return gains[split], np.where(
        is_left, _fit_stump(left[split])[1], _fit_stump(right[split])[1]
    )


def _fit_stump(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    gains = _split_gains(histogram)
    split = gains.argmax() + 1
    leaf_sums = np.array([histogram[:split].sum(axis=0), histogram[split:].sum(axis=0)])
    leaf_values = leaf_sums[:, 0] / (leaf_sums[:, 1] + LEAF_PENALTY)
    return gains.max(), np.repeat(leaf_values, [split, len(histogram) - split])


def _split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain from splitting after each bin of the last feature axis."""
    left = histogram.cumsum(axis=-2)
    right = left[..., -1:, :] - left
    return sum(
        side[..., 0] ** 2 / (side[..., 1] + LEAF_PENALTY) for side in (left, right)
    )
