"""Non-negative matrix factorisation (NMF) of a sparse document-term matrix with squared error loss.

Missing entries are treated as 0, whereas Spark's ALS would ignore them. The two factors are solved
alternately, each row by coordinate descent (Cichocki and Phan 2009); a row needs only its own entries
and the other factor's small Gram matrix. Documents stay in their partitions, and term weights are
broadcast up to a size limit. Weights for the remaining, rarest terms are kept in a DataFrame and
joined, so an iteration shuffles only their few entries and never the full matrix.
"""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.domain import DEFAULT_SEED
from trialtide.learning.arrays import FAN_IN, as_lists, as_matrix, tree_aggregate
from trialtide.operators.joins import lookup_join
from trialtide.runtime import cached, checkpoint_df, choose_partition_count, stored

# Maximum number of term weights broadcast to every task (16 MB).
MAX_BROADCAST_WEIGHTS = 2_000_000
MAX_CELLS_PER_TASK = 4_000_000
MAX_ITERATIONS = 500
TOLERANCE = 1e-4
_NNLS_SWEEPS = 25
_WEIGHTS_TYPE = "array<double>"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Factors:
    """Factor DataFrames keyed by `document` and `term`, each with a `weights` column. Topics have unit norm."""

    documents: DataFrame
    terms: DataFrame


def factorize(
    entries: DataFrame,
    rank: int,
    seed: int = DEFAULT_SEED,
    max_iterations: int = MAX_ITERATIONS,
    max_shared_weights: int = MAX_BROADCAST_WEIGHTS,
) -> Factors:
    """Factorise a sparse matrix given as one (`document`, `term`, `value`) row per non-zero entry.

    Stops when an iteration improves the explained fraction of the sum of squares by less than `TOLERANCE`,
    or with a warning after `max_iterations`. `max_shared_weights` controls how many term weights are
    broadcast rather than joined; it does not affect the result.
    """
    entries = stored(entries)
    num_entries, sum_of_squares = entries.selectExpr(
        "count(*)", "sum(value * value)"
    ).first()
    random_weights_sql = f"transform(sequence(1, {rank}), topic -> pmod(xxhash64(term, topic, {seed}), 1000003) / 1000003)"
    initial_weights = F.expr(random_weights_sql).alias("weights")
    if not num_entries:
        return Factors(
            entries.select("document", initial_weights),
            entries.select("term", initial_weights),
        )

    term_counts = stored(entries.groupBy("term").agg(F.count("*").alias("uses")))
    rare_threshold = _rare_term_threshold(term_counts, max_shared_weights // rank)
    is_rare = F.col("uses") <= rare_threshold
    num_partitions = _partitions_for_cells(num_entries)
    common_terms, rare_terms = (
        term_counts.filter(condition).select("term", initial_weights)
        for condition in (~is_rare, is_rare)
    )
    solver_args = (entries, common_terms, rank, num_partitions)
    solver = (
        _HybridTermSolver(*solver_args, rare_terms)
        if rare_threshold
        else _BroadcastTermSolver(*solver_args)
    )
    with solver.matrix_in_place():
        explained = 0.0
        for _ in range(max_iterations):
            prev_explained, explained = explained, solver.iterate()
            if explained - prev_explained < TOLERANCE * sum_of_squares:
                break
        else:
            log.warning(
                "the factorisation was still improving after %d iterations",
                max_iterations,
            )
        return solver.factors()


def _partitions_for_cells(num_entries: int) -> int:
    """Choose a partition count for a matrix with `num_entries` non-zero entries.

    Above `FAN_IN` tasks, each one shuffles a full term factor per iteration, so more are added
    only as needed to stay within `MAX_CELLS_PER_TASK`.
    """
    shuffle_free_partitions = min(
        choose_partition_count(num_entries, min_rows_per_task=20_000), FAN_IN
    )
    return max(shuffle_free_partitions, math.ceil(num_entries / MAX_CELLS_PER_TASK))


def _rare_term_threshold(term_counts: DataFrame, capacity: int) -> int:
    """Return the lowest document frequency (`uses`) that at most `capacity` terms exceed, or 0 if all terms fit.

    The collected histogram is small: a matrix with n entries has fewer than sqrt(2n) distinct frequencies.
    """
    for doc_freq, num_terms in sorted(
        term_counts.groupBy("uses").count().collect(), reverse=True
    ):
        if (capacity := capacity - num_terms) < 0:
            return doc_freq
    return 0


def _solve_nnls(products: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """For each row b of `products`, find the x >= 0 that minimises `x @ gram @ x - 2 * x @ b`."""
    weights = np.zeros(products.shape[::-1])
    targets = np.ascontiguousarray(products.T)
    for _ in range(_NNLS_SWEEPS):
        for topic in np.flatnonzero(gram.diagonal()):
            step = (targets[topic] - gram[topic] @ weights) / gram[topic, topic]
            weights[topic] = np.maximum(weights[topic] + step, 0)
    return weights.T


def _unit_norm_scale(gram: np.ndarray) -> np.ndarray:
    """Return the scale factor that normalises each topic to unit norm, or 1 for an all-zero topic."""
    return 1 / np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))


def _solve_document_weights(
    batch: pa.RecordBatch, term_factor: np.ndarray, gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's optimal document weights W and `X.T @ W`, where X holds its entries for broadcast terms."""
    doc_indices = batch["cells"].value_parent_indices().to_numpy()
    term_indices, values = (
        field.to_numpy() for field in batch["cells"].flatten().flatten()
    )
    products = np.column_stack(
        [
            np.bincount(doc_indices, values * topic[term_indices], len(batch))
            for topic in term_factor
        ]
    )
    if "rare_products" in batch.column_names:
        products = products + as_matrix(batch["rare_products"])
    weights = _solve_nnls(products, gram)
    term_products = [
        np.bincount(term_indices, values * topic[doc_indices], term_factor.shape[1])
        for topic in weights.T
    ]
    return weights, np.column_stack(term_products)


class _BroadcastTermSolver:
    """NMF solver that keeps documents in their partitions and broadcasts the term factor to every task."""

    def __init__(
        self, entries: DataFrame, start: DataFrame, rank: int, partitions: int
    ):
        self._spark = entries.sparkSession
        self._rank = rank
        self._partitions = partitions
        factor = start.toArrow().sort_by("term")
        self._terms = factor["term"]
        self._by_topic = (
            as_matrix(factor["weights"]).T.copy()
            if len(factor)
            else np.empty((rank, 0))
        )
        self._term_gram = self._by_topic @ self._by_topic.T
        term_indices = self._spark.createDataFrame(
            pa.table({"term": self._terms, "at": np.arange(len(factor))})
        )
        self._matrix = self._by_document(
            lookup_join(entries, stored(term_indices), ["term"], "left")
        )

    def _by_document(self, entries: DataFrame) -> DataFrame:
        sparse_row = F.sort_array(F.collect_list(F.struct("at", "value"))).alias(
            "cells"
        )
        documents = (
            entries.repartition(self._partitions, "document")
            .groupBy("document")
            .agg(sparse_row)
        )
        return checkpoint_df(documents.sortWithinPartitions("document"))

    @contextmanager
    def matrix_in_place(self) -> Iterator[None]:
        """Cache the matrix eagerly, since Spark's planner only uses the partitioning of a materialised cache."""
        with cached(self._matrix) as matrix:
            matrix.count()
            yield

    def iterate(self) -> float:
        """Update both factors and return the sum of squares of their product."""
        term_factor, document_gram = self._best_shared_terms(self._matrix)
        term_gram = term_factor @ term_factor.T
        self._by_topic = term_factor * _unit_norm_scale(term_gram)[:, None]
        self._term_gram = self._by_topic @ self._by_topic.T
        return float((document_gram * term_gram).sum())

    def factors(self) -> Factors:
        """Return the current term factor and the optimal document weights for it."""
        return Factors(
            self._best_documents(self._matrix, "document"), self._shared_terms()
        )

    def _best_shared_terms(self, documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Solve for document weights, then return the optimal broadcast term weights and the document Gram matrix."""
        term_factor = self._by_topic
        term_gram = self._term_gram

        def compute_partial_sums(
            batch: pa.RecordBatch,
        ) -> tuple[np.ndarray, np.ndarray]:
            weights, products = _solve_document_weights(batch, term_factor, term_gram)
            return products, weights.T @ weights

        products, document_gram = tree_aggregate(
            documents, self._partitions, compute_partial_sums
        )
        return _solve_nnls(products, document_gram).T, document_gram

    def _best_documents(self, documents: DataFrame, passthrough_col: str) -> DataFrame:
        term_factor = self._by_topic
        term_gram = self._term_gram

        def solve_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                weights = as_lists(
                    _solve_document_weights(batch, term_factor, term_gram)[0]
                )
                yield pa.record_batch(
                    {passthrough_col: batch[passthrough_col], "weights": weights}
                )

        return documents.mapInArrow(
            solve_partition,
            documents.select(
                passthrough_col, F.lit(None).cast(_WEIGHTS_TYPE).alias("weights")
            ).schema,
        )

    def _shared_terms(self) -> DataFrame:
        return self._spark.createDataFrame(
            pa.table({"term": self._terms, "weights": as_lists(self._by_topic.T)})
        )


class _HybridTermSolver(_BroadcastTermSolver):
    """NMF solver that keeps `rare` term weights in a DataFrame to support any vocabulary size."""

    def __init__(
        self,
        entries: DataFrame,
        start: DataFrame,
        rank: int,
        partitions: int,
        rare: DataFrame,
    ):
        super().__init__(entries, start, rank, partitions)
        self._rare_terms = stored(rare)
        self._rare_scale = np.ones(rank)
        self._term_gram = self._term_gram + self._gram(self._rare_terms)

    def _by_document(self, entries: DataFrame) -> DataFrame:
        def collect_entries(key: str, condition: Column) -> Column:
            return F.sort_array(
                F.collect_list(F.when(condition, F.struct(key, "value")))
            )

        entries = entries.withColumn("term", F.when(F.isnull("at"), F.col("term")))
        aggregations = collect_entries("at", F.isnotnull("at")).alias(
            "cells"
        ), collect_entries("term", F.isnull("at")).alias("rare_cells")
        documents = (
            entries.repartition(self._partitions, "document")
            .groupBy("document")
            .agg(*aggregations)
        )
        return documents.sortWithinPartitions("document")

    @contextmanager
    def matrix_in_place(self) -> Iterator[None]:
        """Cache the matrix. All steps read from the cache, so it is shuffled once and never checkpointed."""
        with super().matrix_in_place():
            self._rare_cells = stored(
                self._matrix.select("document", F.inline("rare_cells"))
            )
            yield

    def iterate(self) -> float:
        """Update both factors and return the sum of squares of their product."""
        with cached(self._rare_products()) as products:
            products.count()
            documents = self._matrix_with(products)
            term_factor, document_gram = self._best_shared_terms(
                documents.drop("rare_cells")
            )
            rare_term_docs = self._best_documents(
                documents.filter(F.size("rare_cells") > 0), "rare_cells"
            )
            self._rare_terms = self._best_rare_terms(rare_term_docs, document_gram)
        term_gram = term_factor @ term_factor.T + self._gram(self._rare_terms)
        self._rare_scale = scale = _unit_norm_scale(term_gram)
        self._by_topic, self._term_gram = term_factor * scale[
            :, None
        ], term_gram * np.outer(scale, scale)
        return float((document_gram * term_gram).sum())

    def factors(self) -> Factors:
        """Return the current term factor and the optimal document weights for it."""
        documents = self._matrix_with(self._rare_products()).drop("rare_cells")
        terms = self._shared_terms().unionByName(self._scaled_rare_terms())
        return Factors(stored(self._best_documents(documents, "document")), terms)

    def _scaled_rare_terms(self) -> DataFrame:
        scaled = F.zip_with(
            "weights", F.lit(self._rare_scale), lambda weight, scale: weight * scale
        )
        return self._rare_terms.withColumn("weights", scaled)

    def _summed_products(self) -> Column:
        return F.expr(
            f"array({', '.join(f'sum(value * weights[{topic}])' for topic in range(self._rank))})"
        )

    def _rare_products(self) -> DataFrame:
        """Multiply each document's rare-term entries by the term weights, co-partitioned with the matrix."""
        joined = lookup_join(self._rare_cells, self._scaled_rare_terms(), ["term"])
        by_document = joined.repartition(self._partitions, "document").groupBy(
            "document"
        )
        return by_document.agg(self._summed_products().alias("rare_products"))

    def _matrix_with(self, products: DataFrame) -> DataFrame:
        joined = self._matrix.join(products.hint("merge"), "document", "left")
        return joined.withColumn(
            "rare_products",
            F.coalesce("rare_products", F.array_repeat(F.lit(0.0), self._rank)),
        )

    def _best_rare_terms(
        self, rare_term_docs: DataFrame, document_gram: np.ndarray
    ) -> DataFrame:
        @F.arrow_udf(_WEIGHTS_TYPE)
        def solve(products: pa.Array) -> pa.Array:
            return as_lists(_solve_nnls(as_matrix(products), document_gram))

        by_term = rare_term_docs.select("weights", F.inline("rare_cells")).groupBy(
            "term"
        )
        products = by_term.agg(self._summed_products().alias("products"))
        return stored(products.select("term", solve("products").alias("weights")))

    def _gram(self, factor: DataFrame) -> np.ndarray:
        def compute_gram(batch: pa.RecordBatch) -> np.ndarray:
            weights = as_matrix(batch["weights"])
            return weights.T @ weights

        return tree_aggregate(
            factor.select("weights").coalesce(self._partitions),
            self._partitions,
            compute_gram,
            np.add,
        )
