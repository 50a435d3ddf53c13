"""A small causal self-attention network in NumPy, with backpropagation and an Adam optimizer.

Symbols are embedded, a single masked attention head attends to earlier positions in the window, and a hierarchical
softmax over the embedding and the attention output predicts the next symbol: first its class, then its path in that
class's tree. The batch dimension (windows) is the last axis of all arrays, which gives NumPy long contiguous loops
even though the network is narrow.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from trialtide.llm.batches import concat_ranges
from trialtide.llm.symbol_tree import (
    HierarchicalSoftmaxPass,
    SymbolTree,
    unique_with_inverse,
    symbol_tree,
)

LOGIT_LIMIT = 30.0
QUERIES_PER_BLOCK = 5
# The float32 bit layout, and the offset that centres the approximation error of `exponential` on zero.
_MANTISSA_BITS = 23
_EXPONENT_BIAS = 127
_CENTRING = 0.043

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. The first `overlap` positions of a window are context only.

    A symbol's class is its ID modulo `classes`, which must not exceed `symbols`. `width` must be even.
    """

    symbols: int = 1024
    classes: int = 16
    width: int = 16
    key_width: int = 4
    value_width: int = 8
    window: int = 16
    overlap: int = 3
    branch_width: int = 8

    @property
    def stride(self) -> int:
        return self.window - self.overlap

    @property
    def tree(self) -> SymbolTree:
        return symbol_tree(self.symbols, self.classes)

    def initial_weights(self, class_counts: np.ndarray, seed: int) -> Weights:
        """Return initial weights that predict the class priors and attend mostly to the previous position."""
        rng = np.random.default_rng(seed)
        weights = {
            "embedding": rng.normal(0, 0.3, (self.width, self.symbols)),
            "query_key_value": rng.normal(
                0, self.width**-0.5, (2 * self.key_width + self.value_width, self.width)
            ),
            "distance_bias": -np.abs(np.arange(self.window) - 1.0),
            "output": np.zeros((self.classes, self.width + self.value_width)),
            "output_bias": np.log(class_counts / class_counts.sum())[:, None],
            "branch_input": rng.normal(
                0, 0.3, (self.branch_width, self.width + self.value_width)
            ),
            "branches": np.zeros((self.branch_width + 1, self.symbols - self.classes)),
        }
        return {name: values.astype(np.float32) for name, values in weights.items()}


@dataclass(frozen=True)
class Windows:
    """Overlapping windows over a batch of texts, in which every symbol is predicted exactly once.

    Each row of `symbols` holds a window's inputs plus the next symbol. Of the `stride` predictions after the
    overlap, the first `scored` fall within text `text_no` and the rest are padding.
    """

    symbols: np.ndarray
    scored: np.ndarray
    text_no: np.ndarray

    @classmethod
    def over(
        cls,
        symbols: np.ndarray,
        lengths: np.ndarray,
        pad_symbol: int,
        arch: Architecture,
    ) -> "Windows":
        """Split concatenated texts with the given `lengths` into windows.

        Each text is left-padded with `pad_symbol`, and no window crosses a text boundary.
        """
        window_counts = -(-lengths // arch.stride)
        padded_lengths = arch.overlap + 1 + window_counts * arch.stride
        starts = np.cumsum(padded_lengths) - padded_lengths
        padded = np.full(padded_lengths.sum(), pad_symbol, symbols.dtype)
        run_lengths = np.column_stack(
            [
                padded_lengths - window_counts * arch.stride,
                lengths,
                window_counts * arch.stride - lengths,
            ]
        )
        padded[np.repeat([False, True, False] * len(lengths), run_lengths.ravel())] = (
            symbols
        )

        text_indices = np.repeat(np.arange(len(lengths)), window_counts)
        offsets = (
            concat_ranges(np.zeros_like(window_counts), window_counts) * arch.stride
        )
        rows = sliding_window_view(padded, arch.window + 1)[
            starts[text_indices] + offsets
        ]
        return cls(
            rows, np.minimum(lengths[text_indices] - offsets, arch.stride), text_indices
        )

    def __len__(self) -> int:
        return len(self.symbols)

    def __getitem__(self, rows) -> "Windows":
        symbols = (
            self.symbols[rows]
            if isinstance(rows, slice)
            else self.symbols.take(rows, axis=0)
        )
        return Windows(symbols, self.scored[rows], self.text_no[rows])


def exponential(logits: np.ndarray) -> np.ndarray:
    """Approximate `exp` to within 4% by constructing the float's bit pattern directly (Schraudolph, 1999).

    This is three times as fast as `np.exp`, and a softmax built on it still sums to 1. `logits` is overwritten.
    """
    np.clip(logits, -LOGIT_LIMIT, LOGIT_LIMIT, out=logits)
    logits *= 2**_MANTISSA_BITS / math.log(2)
    logits += (_EXPONENT_BIAS - _CENTRING) * 2**_MANTISSA_BITS
    return logits.astype(np.int32).view(np.float32)


class _MaskedAttention:
    """Causal attention for a block of consecutive queries in every window, over the keys up to its last query.

    Axes: `d` features, `q` queries, `k` keys, `w` windows.
    """

    def __init__(
        self, qkv: np.ndarray, bias: np.ndarray, key_width: int, start: int, stop: int
    ):
        value_offset = 2 * key_width
        self.parts = (
            np.s_[:key_width, start:stop],
            np.s_[key_width:value_offset, :stop],
            np.s_[value_offset:, :stop],
        )
        self.queries, self.keys, self.values = (qkv[part] for part in self.parts)
        self.own = np.s_[:, start:stop]
        self.distances = np.arange(start, stop)[:, None] - np.arange(stop)
        causal_mask = (self.distances >= 0).astype(np.float32)

        scores = np.einsum("dqw,dkw->qkw", self.queries, self.keys)
        scores += bias[self.distances, None]
        self.attention = exponential(scores)
        self.attention *= causal_mask[..., None]
        self.attention *= 1 / self.attention.sum(axis=1, keepdims=True)

    def mix_into(self, context: np.ndarray) -> None:
        np.einsum("qkw,dkw->dqw", self.attention, self.values, out=context[self.own])

    def add_gradients(
        self, grad_context: np.ndarray, grad_qkv: np.ndarray, grad_bias: np.ndarray
    ) -> None:
        grad_scores = np.einsum("dqw,dkw->qkw", grad_context[self.own], self.values)
        grad_scores -= np.einsum("qkw,qkw->qw", grad_scores, self.attention)[:, None]
        grad_scores *= self.attention
        grad_queries, grad_keys, grad_values = (grad_qkv[part] for part in self.parts)
        np.einsum("qkw,dkw->dqw", grad_scores, self.keys, out=grad_queries)
        grad_keys += np.einsum("qkw,dqw->dkw", grad_scores, self.queries)
        grad_values += np.einsum("qkw,dqw->dkw", self.attention, grad_context[self.own])
        np.add.at(grad_bias, self.distances, np.einsum("qkw->qk", grad_scores))


class ForwardPass:
    """A forward pass over a batch. Two-dimensional arrays are ordered by position, then by window."""

    def __init__(self, weights: Weights, arch: Architecture, windows: Windows):
        self.weights = weights
        self.shape = arch
        self.predicting = np.s_[arch.overlap * len(windows) :]
        symbols = windows.symbols.T.astype(np.intp, order="C")
        self.inputs = symbols[:-1].ravel()
        self.scored = np.arange(arch.stride)[:, None] < windows.scored

        self.features = np.empty(
            (arch.width + arch.value_width, len(self.inputs)),
            weights["embedding"].dtype,
        )
        self.embedded, context = self.features[: arch.width], self._by_position(
            self.features[arch.width :]
        )
        weights["embedding"].take(self.inputs, axis=1, mode="wrap", out=self.embedded)
        qkv = self._by_position(weights["query_key_value"] @ self.embedded)
        # Process queries in blocks to skip most of the scores that the causal mask would zero out.
        block_bounds = pairwise(
            [*range(arch.overlap, arch.window, QUERIES_PER_BLOCK), arch.window]
        )
        self.blocks = [
            _MaskedAttention(qkv, weights["distance_bias"], arch.key_width, *bounds)
            for bounds in block_bounds
        ]
        for block in self.blocks:
            block.mix_into(context)

        logits = weights["output"] @ self.features[:, self.predicting]
        logits += weights["output_bias"]
        self.odds = exponential(logits)
        self.totals = self.odds.sum(axis=0)
        targets = symbols[arch.overlap + 1 :].ravel()
        target_classes = targets - targets // arch.classes * arch.classes
        self.right = target_classes * self.scored.size + np.arange(self.scored.size)
        hidden_states = weights["branch_input"] @ self.features[:, self.predicting]
        self.descent = HierarchicalSoftmaxPass(
            arch.tree, weights["branches"], hidden_states, targets, self.scored.ravel()
        )

    def _by_position(self, rows: np.ndarray) -> np.ndarray:
        return rows.reshape(len(rows), self.shape.window, -1)

    def log_probabilities(self) -> np.ndarray:
        """Return the total natural log probability of each window's scored symbols."""
        symbol_log_probs = (
            np.log(self.odds.take(self.right) / self.totals)
            + self.descent.log_probabilities()
        )
        return (symbol_log_probs.reshape(self.scored.shape) * self.scored).sum(
            axis=0, dtype=np.float64
        )

    def gradients(self) -> Weights:
        """Return dense gradients of the summed log loss with respect to all weights."""
        grads, active_columns = self.sparse_gradients()
        for name, indices in active_columns.items():
            dense_grad = np.zeros_like(self.weights[name])
            dense_grad[:, indices] = grads[name]
            grads[name] = dense_grad
        return grads

    def sparse_gradients(self) -> tuple[Weights, dict[str, np.ndarray]]:
        """Return `gradients` with only the embeddings and branches used by the batch, plus their column indices."""
        arch = self.shape
        loss_mask = self.scored.ravel()
        qkv_weights = self.weights["query_key_value"]
        output_weights = np.vstack(
            [self.weights["output"], self.weights["branch_input"]]
        )
        embedded_weights, context_weights = np.split(
            output_weights, [arch.width], axis=1
        )
        grad_outputs = np.empty(
            (len(output_weights), len(loss_mask)), output_weights.dtype
        )
        grad_logits = np.multiply(
            self.odds, loss_mask / self.totals, out=grad_outputs[: arch.classes]
        )
        grad_logits.reshape(-1)[self.right] -= loss_mask
        active_branches, grad_branches, grad_outputs[arch.classes :] = (
            self.descent.gradients()
        )
        grad_context = np.empty_like(self.features[arch.width :])
        np.matmul(context_weights.T, grad_outputs, out=grad_context[:, self.predicting])

        grad_qkv = np.zeros((len(qkv_weights), len(self.inputs)), qkv_weights.dtype)
        grad_bias = np.zeros(arch.window)
        for block in self.blocks:
            block.add_gradients(
                self._by_position(grad_context), self._by_position(grad_qkv), grad_bias
            )
        grad_embedded = grad_qkv.T @ qkv_weights
        grad_embedded[self.predicting] += grad_outputs.T @ embedded_weights
        grad_class_weights, grad_branch_input = np.split(
            grad_outputs @ self.features[:, self.predicting].T, [arch.classes]
        )
        active_symbols, inverse_indices = unique_with_inverse(self.inputs, arch.symbols)
        grads = {
            "embedding": _sum_rows_by_group(
                grad_embedded, inverse_indices, len(active_symbols)
            ).T,
            "query_key_value": grad_qkv @ self.embedded.T,
            "distance_bias": grad_bias,
            "output": grad_class_weights,
            "output_bias": np.einsum("cw->c", grad_logits)[:, None],
            "branch_input": grad_branch_input,
            "branches": grad_branches,
        }
        return grads, {"embedding": active_symbols, "branches": active_branches}


def _sum_rows_by_group(
    rows: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum rows by group. Viewing column pairs as complex numbers adds two columns for the cost of one."""
    pairs = rows.view(np.result_type(rows.dtype, np.complex64))
    sums = np.zeros((num_groups, pairs.shape[1]), pairs.dtype)
    for column, values in zip(sums.T, pairs.T):
        np.add.at(column, group_ids, values)
    return sums.view(rows.dtype)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that trains a copy of the given weights.

    Updates are sparse: each step skips embeddings and branches unused by its batch, so large vocabularies stay cheap.
    """

    MEAN_DECAY, SQUARE_DECAY, FLOOR = 0.9, 0.99, 1e-4

    def __init__(self, weights: Weights, arch: Architecture):
        self.shape, self.steps = arch, 0
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }
        self.means, self.squares = (
            {
                name: np.zeros(values.T.shape, np.float32)
                for name, values in weights.items()
            }
            for _ in range(2)
        )

    def step(self, windows: Windows, learning_rate: float) -> None:
        grads, active_columns = ForwardPass(
            self.weights, self.shape, windows
        ).sparse_gradients()
        self.steps += 1
        bias_correction = (1 - self.SQUARE_DECAY**self.steps) ** 0.5 / (
            1 - self.MEAN_DECAY**self.steps
        )
        for name, values in self.weights.items():
            grad = np.ascontiguousarray(grads[name].T, np.float32)
            indices = active_columns.get(name, np.arange(len(grad)))
            exp_avg = self.means[name].take(indices, axis=0)
            exp_avg_sq = self.squares[name].take(indices, axis=0)
            exp_avg += (1 - self.MEAN_DECAY) * (grad - exp_avg)
            exp_avg_sq += (1 - self.SQUARE_DECAY) * (grad * grad - exp_avg_sq)
            self.means[name][indices], self.squares[name][indices] = exp_avg, exp_avg_sq
            values[..., indices] = (
                values.take(indices, axis=-1)
                - (
                    learning_rate
                    * bias_correction
                    * exp_avg
                    / (np.sqrt(exp_avg_sq) + self.FLOOR)
                ).T
            )
