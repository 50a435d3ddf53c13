"""The within-class levels of a hierarchical softmax (Morin and Bengio, 2005), modelling P(symbol | class).

Each class is a binary tree over its symbols, with a learned binary decision at each internal node. A symbol's
probability within its class is the product of the decision probabilities on its path, so each class sums to 1.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

MARGIN_LIMIT = 30.0


@dataclass(frozen=True)
class SymbolTree:
    """Paths by level and symbol: node ids in `branches` and directions in `turns` (1, -1, or 0 past the leaf)."""

    branches: np.ndarray
    turns: np.ndarray
    depths: np.ndarray

    def log_odds(self, counts: np.ndarray) -> np.ndarray:
        """Return the node biases that make symbol probabilities proportional to `counts`, which must be positive."""
        counts = np.broadcast_to(counts, self.turns.shape)
        right, left = (
            np.bincount(self.branches[self.turns == sign], counts[self.turns == sign])
            for sign in (1, -1)
        )
        return np.log(right / left)


@cache
def symbol_tree(symbols: int, classes: int) -> SymbolTree:
    """Bisect each class by Zipf mass so low symbol ids get short paths. Uses `symbols - classes` internal nodes."""
    ranks, class_ids = np.divmod(np.arange(symbols), classes)
    cum_mass = np.cumulative_sum(
        1 / (np.arange(ranks[-1] + 1) + 0.5), include_initial=True
    )
    low = np.zeros(symbols, int)
    high = np.bincount(class_ids)[class_ids]
    nodes, signs = [], []
    while not signs or (high - low > 1).any():
        split = np.searchsorted(cum_mass, (cum_mass[low] + cum_mass[high]) / 2).clip(
            low + 1, high - 1
        )
        sign = np.where(ranks >= split, 1, -1) * (high - low > 1)
        nodes.append(((split - 1) * classes + class_ids).astype(np.int32))
        signs.append(sign.astype(np.int8))
        low = np.where(sign > 0, split, low)
        high = np.where(sign < 0, split, high)
    return SymbolTree(
        np.array(nodes),
        np.array(signs),
        np.count_nonzero(signs, axis=0).astype(np.int8),
    )


def unique_with_inverse(
    values: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `values` and the inverse indices without sorting. All values must be below `upper_bound`."""
    is_present = np.zeros(upper_bound, bool)
    positions = np.empty(upper_bound, np.intp)
    is_present[values] = True
    distinct = np.flatnonzero(is_present)
    positions[distinct] = np.arange(len(distinct))
    return distinct, positions.take(values)


class HierarchicalSoftmaxPass:
    """A forward and backward pass for the targets selected by `mask`, given one column of `states` per target.

    `weights` has one column per internal node, with the bias in the last row. Targets are sorted by descending
    depth, so those still active at any level form a prefix.
    """

    def __init__(
        self,
        tree: SymbolTree,
        weights: np.ndarray,
        states: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
    ):
        depths = tree.depths.take(targets) * mask
        order = np.argsort(-depths, kind="stable")
        self.places = np.empty_like(order)
        self.all_branches = weights.shape[1]
        self.places[order] = np.arange(len(order))
        self.states, targets = states.take(order, axis=1), targets.take(order)

        counts = len(order) - np.cumsum(np.bincount(depths, minlength=2))[:-1]
        self.levels = [
            (np.s_[:count], np.s_[end - count : end])
            for count, end in zip(counts, np.cumsum(counts))
        ]
        self.branches, self.turns = (
            np.concatenate(
                [row.take(targets[:count]) for row, count in zip(table, counts)],
                dtype=dtype,
            )
            for table, dtype in ((tree.branches, np.intp), (tree.turns, weights.dtype))
        )
        self.vectors = weights[:-1].take(self.branches, axis=1, mode="wrap")
        margins = weights[-1].take(self.branches)
        for active, decisions in self.levels:
            margins[decisions] += np.einsum(
                "dt,dt->t", self.vectors[:, decisions], self.states[:, active]
            )
        self.odds_against = np.exp(
            -self.turns * margins.clip(-MARGIN_LIMIT, MARGIN_LIMIT)
        )

    def log_probabilities(self) -> np.ndarray:
        """Return the natural logarithm of each target's probability within its class."""
        losses = np.log1p(self.odds_against)
        log_probs = np.zeros(len(self.places), self.odds_against.dtype)
        for active, decisions in self.levels:
            log_probs[active] -= losses[decisions]
        return log_probs.take(self.places)

    def gradients(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the visited nodes and the summed log loss gradients with respect to their weights and the states."""
        grad_margins = -self.turns * self.odds_against / (1 + self.odds_against)
        grad_states = np.zeros_like(self.states)
        grad_vectors = np.empty_like(self.vectors)
        for active, decisions in self.levels:
            grad_states[:, active] += (
                self.vectors[:, decisions] * grad_margins[decisions]
            )
            np.multiply(
                self.states[:, active],
                grad_margins[decisions],
                out=grad_vectors[:, decisions],
            )
        visited_nodes, inverse = unique_with_inverse(self.branches, self.all_branches)
        grad_weights = np.array(
            [np.bincount(inverse, row) for row in (*grad_vectors, grad_margins)],
            grad_states.dtype,
        )
        return visited_nodes, grad_weights, grad_states.take(self.places, axis=1)
