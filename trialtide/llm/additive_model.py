"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of lookup tables, one per feature and one per selected feature pair. Cyclic boosting adds a
shallow tree to each table in turn, so every table can be plotted and scoring only requires binning and summing.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. `shrinkage` is the L2 penalty on leaf values."""

    rounds: int = 60
    learning_rate: float = 0.05
    shrinkage: float = 1.0
    depth: int = 2
    bins: int = 128
    pairs: int = 8
    pair_bins: int = 24
    pair_rounds: int = 30


@dataclass(frozen=True)
class Term:
    """A lookup table of log odds with one axis per feature, binned by that feature's `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], all_edges: list[np.ndarray]) -> "Term":
        edges = tuple(all_edges[feature] for feature in features)
        return cls(
            features, edges, np.zeros([len(bin_edges) + 1 for bin_edges in edges])
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bin_indices = [
            np.searchsorted(bin_edges, rows[:, feature])
            for feature, bin_edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)

    def histogram(
        self, cell_indices: np.ndarray, gradient_stats: np.ndarray
    ) -> np.ndarray:
        """Sum the output of `_residuals_and_hessians` per cell, stacking the two sums on the last axis."""
        sums = [
            np.bincount(cell_indices, values, self.table.size)
            for values in gradient_stats
        ]
        return np.stack(sums, axis=-1).reshape(*self.table.shape, 2)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model whose log odds are the `intercept` plus the sum of its `terms`."""

    intercept: float
    terms: tuple[Term, ...]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row."""
        logits = np.full(len(rows), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(rows))
        return _sigmoid(logits)


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    Empty input gives a model that always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    features = range(rows.shape[1])
    main_edges, pair_edges = (
        [_quantile_bin_edges(values, num_bins) for values in rows.T]
        for num_bins in (params.bins, params.pair_bins)
    )

    main_effects = [Term.blank((feature,), main_edges) for feature in features]
    logits = _boost(
        main_effects, rows, labels, np.full(len(rows), intercept), params.rounds, params
    )

    def score_interaction(pair: Term) -> float:
        return _quadrant_gains(
            pair.histogram(pair.cells(rows), gradient_stats), params.shrinkage
        ).max()

    gradient_stats = _residuals_and_hessians(logits, labels)
    candidates = (Term.blank(pair, pair_edges) for pair in combinations(features, 2))
    interactions = sorted(candidates, key=score_interaction, reverse=True)[
        : params.pairs
    ]
    _boost(interactions, rows, labels, logits, params.pair_rounds, params)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _residuals_and_hessians(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the residual and the log loss Hessian for each row."""
    probabilities = _sigmoid(logits)
    return np.stack([labels - probabilities, probabilities * (1 - probabilities)])


def _quantile_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges halfway between adjacent quantiles, so gaps in the values are split at their midpoint."""
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, num_bins), method="nearest")
    )
    return (quantiles[1:] + quantiles[:-1]) / 2


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    num_rounds: int,
    params: BoostingParams,
) -> np.ndarray:
    """Run `num_rounds` of cyclic boosting, updating each term's table in place, and return the new logits."""
    cell_indices_by_term = [term.cells(rows) for term in terms]
    for _ in range(num_rounds):
        for term, cell_indices in zip(terms, cell_indices_by_term):
            histogram = term.histogram(
                cell_indices, _residuals_and_hessians(logits, labels)
            )
            if len(term.features) == 1:
                tree = _fit_interval_tree(histogram, params.depth, params.shrinkage)
            else:
                tree = _fit_quadrant_tree(histogram, params.shrinkage)
            term.table[...] += params.learning_rate * tree
            logits = logits + params.learning_rate * tree.take(cell_indices)
    return logits


def _gain(sums: np.ndarray, l2_penalty: float) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + l2_penalty)


def _leaf_value(histogram: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Compute a single Newton step over all cells and broadcast it to each cell."""
    residual_sum, hessian_sum = histogram.reshape(-1, 2).sum(axis=0)
    return np.full(histogram.shape[:-1], residual_sum / (hessian_sum + l2_penalty))


def _fit_interval_tree(
    histogram: np.ndarray, max_depth: int, l2_penalty: float
) -> np.ndarray:
    """Greedily fit a tree of up to `max_depth` and return the leaf value for each bin."""
    if not max_depth or len(histogram) == 1:
        return _leaf_value(histogram, l2_penalty)
    prefix_sums = histogram.cumsum(axis=0)
    split_index = 1 + np.argmax(
        _gain(prefix_sums[:-1], l2_penalty)
        + _gain(prefix_sums[-1] - prefix_sums[:-1], l2_penalty)
    )
    return np.concatenate(
        [
            _fit_interval_tree(child, max_depth - 1, l2_penalty)
            for child in np.split(histogram, [split_index])
        ]
    )


def _quadrant_gains(histogram: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Return the gain from splitting both features after each cell."""
    top_left = histogram.cumsum(axis=0).cumsum(axis=1)
    top = top_left[:, -1:]
    left = top_left[-1:]
    total = top_left[-1:, -1:]
    return sum(
        _gain(quadrant, l2_penalty)
        for quadrant in (
            top_left,
            top - top_left,
            left - top_left,
            total - top - left + top_left,
        )
    )


def _fit_quadrant_tree(histogram: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Fit the best tree with one split per feature and return the leaf value for each cell."""
    gains = _quadrant_gains(histogram, l2_penalty)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    halves = np.split(histogram, [row + 1])
    return np.block(
        [
            [
                _leaf_value(quadrant, l2_penalty)
                for quadrant in np.split(half, [column + 1], axis=1)
            ]
            for half in halves
        ]
    )
