"""A causal self-attention language model over subword ids, trained across a cluster on every training token.

Every subword has its own embedding and output, and its probability comes entirely from the network. The model uses
a hierarchical softmax, because a flat softmax over the full vocabulary would cost thousands of times more than the
attention. The probabilities of all subwords always sum to 1.

Training uses local SGD: in each round, every batch trains its own model replica, and the replicas are averaged.
Round sizes grow geometrically, so the number of rounds is logarithmic in the corpus size. A replica takes megabytes
regardless of its training data size, so each task sums the replicas of several partitions before sending the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialtide.learning.arrays import few_tasks, tree_aggregate
from trialtide.llm.attention import Adam, Architecture, ForwardPass, Weights, Windows
from trialtide.llm.batches import slices_by_weight
from trialtide.llm.subwords import unpack_ids

CHUNK_BYTES = 2 << 20
WINDOWS_PER_BATCH = 1_100
UNSEEN_COUNT = 0.01


@dataclass(frozen=True)
class TrainingSchedule:
    """Settings for the training rounds. The first round runs in one task, with small batches and several epochs.

    This gives later replicas a shared warm start; replicas trained from random weights could not be averaged.
    """

    first_round_bytes: int = 2 << 20
    first_round_passes: int = 2
    first_round_windows: int = 128
    growth: int = 8
    rate: float = 0.02
    rate_decay: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Alphabet:
    """Maps each subword id to a unique network symbol, its frequency rank. `symbol_counts` are smoothed and never 0."""

    symbol_of: np.ndarray
    symbol_counts: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "Alphabet":
        by_rank = np.argsort(-counts, kind="stable")
        return cls(
            np.argsort(by_rank).astype(np.min_scalar_type(len(counts))),
            counts[by_rank] + UNSEEN_COUNT,
        )

    @property
    def end(self) -> int:
        return len(self.symbol_of) - 1

    def symbols(self, ids: np.ndarray) -> np.ndarray:
        return self.symbol_of.take(ids)

    def windows(
        self, symbols: np.ndarray, lengths: np.ndarray, shape: Architecture
    ) -> Windows:
        return Windows.over(symbols, lengths, self.symbol_of[self.end], shape)


@dataclass(frozen=True)
class LanguageModel:
    """A model's architecture, weights and subword-to-symbol mapping."""

    shape: Architecture
    weights: Weights
    alphabet: Alphabet

    def log10_probabilities(self, packed_ids: pa.Array) -> np.ndarray:
        """Return the log10 probability of each full encoded text. Every token, including EOS, is scored once."""
        log_probs = [
            self._log_probabilities(*chunk)
            for chunk in _iter_unpacked_chunks(packed_ids, self.alphabet.end)
        ]
        return np.concatenate([[], *log_probs]) / np.log(10)

    def _log_probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        symbols = self.alphabet.symbols(ids)
        windows = self.alphabet.windows(symbols, lengths, self.shape)
        batches = (
            windows[start : start + WINDOWS_PER_BATCH]
            for start in range(0, len(windows), WINDOWS_PER_BATCH)
        )
        scores = np.concatenate(
            [
                ForwardPass(self.weights, self.shape, batch).log_probabilities()
                for batch in batches
            ]
        )
        return np.bincount(windows.text_no, scores)


def fit_language_model(
    encoded: DataFrame,
    eos_id: int,
    shape: Architecture = Architecture(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> LanguageModel:
    """Train on all rows of a materialised table of packed `ids`, their size in `bytes` and a random `draw` in [0, 1).

    `eos_id` is the last id in the vocabulary and determines the number of symbols. Empty input gives a uniform
    model. Results are reproducible for the same partitioning; otherwise the replicas train on different batches
    and the weights differ slightly.
    """
    total_bytes = encoded.agg(F.sum("bytes")).first()[0]
    num_partitions = encoded.select("ids").rdd.getNumPartitions()
    num_tasks = few_tasks(
        num_partitions, encoded.sparkSession.sparkContext.defaultParallelism
    )

    def count_ids(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            np.bincount(ids, minlength=eos_id + 1)
            for ids, _ in _iter_unpacked_chunks(batch["ids"], eos_id)
        )

    counts = (
        tree_aggregate(
            encoded.select("ids"), num_partitions, count_ids, np.add, num_tasks
        )
        if total_bytes
        else np.zeros(eos_id + 1)
    )
    alphabet = Alphabet.from_counts(counts)
    shape = replace(shape, symbols=eos_id + 1, classes=min(shape.classes, eos_id + 1))
    class_counts = np.bincount(
        np.arange(shape.symbols) % shape.classes, alphabet.symbol_counts
    )
    weights = shape.initial_weights(class_counts, schedule.seed)
    weights["branches"][-1] = shape.tree.log_odds(alphabet.symbol_counts)

    scaled_position = F.greatest(
        F.col("draw") * ((total_bytes or 0) / schedule.first_round_bytes), F.lit(1.0)
    )
    with_rounds = encoded.withColumn(
        "round_no", F.ceil(F.log(float(schedule.growth), scaled_position))
    )
    for (round_no,) in sorted(with_rounds.select("round_no").distinct().collect()):
        texts = with_rounds.filter(F.col("round_no") == round_no)
        if round_no == 0:
            texts = texts.repartition(1).sortWithinPartitions("draw")
        train = partial(_train_replica, weights, alphabet, shape, schedule, round_no)
        steps, *sums = tree_aggregate(
            texts.select("ids"),
            num_partitions if round_no else 1,
            train,
            tasks=num_tasks,
        )
        weights = {
            name: (values / steps).astype(np.float32)
            for name, values in zip(weights, sums)
        }
    return LanguageModel(shape, weights, alphabet)


def _iter_unpacked_chunks(
    packed_ids: pa.Array, eos_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    sizes = pc.binary_length(packed_ids).to_numpy()
    return (
        unpack_ids(packed_ids[rows], eos_id)
        for rows in slices_by_weight(sizes, CHUNK_BYTES)
    )


def _train_replica(
    weights: Weights,
    alphabet: Alphabet,
    shape: Architecture,
    schedule: TrainingSchedule,
    round_no: int,
    batch: pa.RecordBatch,
) -> tuple:
    """Train on all windows of `batch`, decaying the learning rate linearly to 0.

    Return the step count, followed by the weights multiplied by that count for weighted averaging.
    """
    epochs, batch_size = (
        (1, WINDOWS_PER_BATCH)
        if round_no
        else (schedule.first_round_passes, schedule.first_round_windows)
    )
    learning_rate = schedule.rate * schedule.rate_decay**round_no
    rng = np.random.default_rng(schedule.seed)
    optimizer = Adam(weights, shape)
    total_texts = epochs * len(batch)
    processed_texts = 0.0
    for _ in range(epochs):
        for ids, lengths in _iter_unpacked_chunks(batch["ids"], alphabet.end):
            windows = alphabet.windows(alphabet.symbols(ids), lengths, shape)
            minibatches = np.array_split(
                rng.permutation(len(windows)), -(-len(windows) // batch_size)
            )
            for indices in minibatches:
                optimizer.step(
                    windows[indices],
                    learning_rate * (1 - processed_texts / total_texts),
                )
                processed_texts += len(lengths) / len(minibatches)
    return optimizer.steps, *(
        optimizer.steps * values for values in optimizer.weights.values()
    )
