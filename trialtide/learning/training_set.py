"""Training rows together with the preprocessing that was fitted on them."""

import functools
import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.feature import (
    ElementwiseProduct,
    MinMaxScaler,
    StandardScaler,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.domain import DEFAULT_SEED, LABEL, USER
from trialtide.learning.estimators import copy_with_params, get_model_kind
from trialtide.operators.sampling import (
    balanced_weight,
    class_sizes,
    oversample,
    assign_stratified_folds,
)
from trialtide.runtime import (
    CONCURRENT_JOBS,
    MIN_ROWS_PER_TASK,
    CapacityLimiter,
    checkpoint_deterministically,
    create_local_df,
    get_model_memory_bytes,
    choose_partition_count,
)

FEATURES = "features"
CONVERT_PROB = "convert_prob"
_RAW, _SCALED, _CORRECTED = _INTERMEDIATES = ("_raw", "_scaled", "_corrected")
_WEIGHT = "_weight"
# Declaring both classes saves each fit a pass, and keeps both probabilities if one class is absent.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# However jobs nest their threads, only so many fits hold their working state at once.
_fit_capacity = CapacityLimiter()
_TASKS_PER_CORE = 2
# What a fit holds at its peak, with the copies on their way to tasks, for each node that it is likely to reach.
_BYTES_PER_NODE = 256
_ROWS_PER_NODE = 5

log = logging.getLogger(__name__)

# Fits a Spark scaler on rows of a known number, and gives the factors that correct its output.
Scaling = Callable[[DataFrame, int], tuple[Transformer, Sequence[float]]]


class TooFewUsers(ValueError):
    """There are not enough users to fit on."""


def empty_on_insufficient_users(schema: str) -> Callable[[Callable], Callable]:
    """Make a job with this result schema warn and return no rows when it has `TooFewUsers`."""

    def decorate(job: Callable) -> Callable:
        @functools.wraps(job)
        def guarded(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return job(spark, *args, **kwargs)
            except TooFewUsers as reason:
                log.warning("%s has no result: %s", job.__name__, reason)
                return create_local_df(spark, [], schema)

        return guarded

    return decorate


def standardized(rows: DataFrame, size: int) -> tuple[Transformer, Sequence[float]]:
    """Scaling to mean 0 and population deviation 1. A constant feature becomes 0 for everyone."""
    scaler = StandardScaler(inputCol=_RAW, outputCol=_SCALED, withMean=True).fit(rows)
    sample_to_population = math.sqrt(size / max(size - 1, 1))
    return scaler, [sample_to_population] * len(scaler.mean)


def unit_range(rows: DataFrame, size: int) -> tuple[Transformer, Sequence[float]]:
    """Scaling of the training range to [0, 1]. A constant feature becomes 0, not Spark's 0.5."""
    scaler = MinMaxScaler(inputCol=_RAW, outputCol=_SCALED).fit(rows)
    return scaler, scaler.originalMin.toArray() < scaler.originalMax.toArray()


@dataclass(frozen=True)
class TrainingSet:
    """`rows` of user, label and feature vector, and the `stages` that made the vectors.

    The rows' layout depends on their content alone, so a seed gives the same model however the
    input was ordered or partitioned. Fitted models include the stages, and so take plain columns.
    """

    stages: tuple[Transformer, ...]
    rows: DataFrame
    class_sizes: dict[int, int]
    partitions: int

    @classmethod
    def of(
        cls,
        users: DataFrame,
        columns: Sequence[str],
        scaling: Scaling | None = standardized,
        unscaled: Sequence[str] = (),
        min_rows_per_task: int = MIN_ROWS_PER_TASK,
    ) -> "TrainingSet":
        """Scale null-free `columns` and append any `unscaled` ones. `users` is read twice."""
        sizes = class_sizes(users)
        if not sizes:
            raise TooFewUsers("there are no users to fit on")
        partitions = choose_partition_count(sum(sizes.values()), min_rows_per_task)

        def lay_out(assembler: VectorAssembler, *kept: str) -> DataFrame:
            return checkpoint_deterministically(
                assembler.transform(users).select(USER, LABEL, *kept), partitions, USER
            )

        if scaling is None:
            assembler = VectorAssembler(
                inputCols=[*columns, *unscaled], outputCol=FEATURES
            )
            return cls((assembler,), lay_out(assembler, FEATURES), sizes, partitions)

        assembler = VectorAssembler(inputCols=list(columns), outputCol=_RAW)
        raw = lay_out(assembler, _RAW, *unscaled)
        scaler, factors = scaling(raw, sum(sizes.values()))
        corrected = _CORRECTED if unscaled else FEATURES
        stages = [
            scaler,
            ElementwiseProduct(
                scalingVec=Vectors.dense(factors), inputCol=_SCALED, outputCol=corrected
            ),
        ]
        if unscaled:
            stages.append(
                VectorAssembler(inputCols=[_CORRECTED, *unscaled], outputCol=FEATURES)
            )
        rows = PipelineModel(stages).transform(raw).select(USER, LABEL, FEATURES)
        return cls((assembler, *stages), rows, sizes, partitions)

    @property
    def size(self) -> int:
        """The number of training rows."""
        return sum(self.class_sizes.values())

    def vectorize(self, users: DataFrame) -> DataFrame:
        """Add `features` to any users, treating them like the training rows."""
        return PipelineModel(list(self.stages)).transform(users).drop(*_INTERMEDIATES)

    def balanced(self) -> "TrainingSet":
        """The set with row weights under which both outcomes count alike."""
        return replace(
            self, rows=self.rows.withColumn(_WEIGHT, balanced_weight(self.class_sizes))
        )

    def oversampled(self, seed: int = DEFAULT_SEED) -> "TrainingSet":
        """The set with the rarer outcome's rows repeated until both are equally frequent."""
        rows = checkpoint_deterministically(
            oversample(self.rows, seed), self.partitions, USER, "copy_no"
        )
        sizes = dict.fromkeys(self.class_sizes, max(self.class_sizes.values()))
        return replace(self, rows=rows, class_sizes=sizes)

    def in_folds(self, folds: int, seed: int = DEFAULT_SEED) -> "TrainingSet":
        """The set with a stratified `fold_no`. Folds are fitted side by side, so each needs fewer tasks."""
        partitions = choose_partition_count(self.size, folds * MIN_ROWS_PER_TASK)
        rows = checkpoint_deterministically(
            assign_stratified_folds(self.rows, folds, seed), partitions, USER
        )
        return replace(self, rows=rows, partitions=partitions)

    def filled_folds(self, folds: int) -> range:
        """The numbers of the folds that `in_folds` deals at least one user to."""
        return range(min(folds, max(self.class_sizes.values())))

    def fit(self, estimator: Estimator) -> PipelineModel:
        """Fit an estimator on all rows, and put the preprocessing in front of its model."""
        return PipelineModel([*self.stages, fit_vectors(estimator, self.rows)])


def fit_vectors(estimator: Estimator, rows: DataFrame) -> Model:
    """Fit an estimator on some of a `TrainingSet`'s rows, with their weights if it takes any."""
    columns = {"labelCol": LABEL, "featuresCol": FEATURES}
    if _WEIGHT in rows.columns and estimator.hasParam("weightCol"):
        columns["weightCol"] = _WEIGHT
    with _fit_capacity.take(_fit_capacity_fraction(estimator, rows)):
        return copy_with_params(estimator, columns).fit(
            rows.withMetadata(LABEL, _BINARY_LABEL_METADATA)
        )


def _fit_capacity_fraction(estimator: Estimator, rows: DataFrame) -> Fraction:
    """How much of the room for concurrent fits this one takes.

    A forest caches several numbers per row and tree, so more forests than keep the cores busy only push one
    another out of memory. The cores always allow two, so that one has tasks while the other is between passes.
    No more run than the session's heap has room for.
    """
    least = Fraction(1, CONCURRENT_JOBS)
    if get_model_kind(estimator) != "forest":
        return least
    cores = rows.sparkSession.sparkContext.defaultParallelism
    of_cores = min(
        Fraction(rows.rdd.getNumPartitions(), _TASKS_PER_CORE * cores), Fraction(1, 2)
    )
    return max(least, of_cores, Fraction(1, _max_concurrent_forests(estimator, rows)))


def _max_concurrent_forests(forest: Estimator, rows: DataFrame) -> int:
    """About how many such forests can grow at once in the session's heap, and at least one.

    Depth and rows both bound a tree's nodes. The rows are counted only if the depth alone leaves too little room.
    """
    room = get_model_memory_bytes(rows.sparkSession) // (
        forest.getNumTrees() * _BYTES_PER_NODE
    )
    nodes = 2 ** (forest.getMaxDepth() + 1)
    if nodes * CONCURRENT_JOBS > room:
        nodes = min(
            nodes,
            1 + rows.count() // (_ROWS_PER_NODE * forest.getMinInstancesPerNode()),
        )
    return max(1, room // nodes)


def class_probability(label: int) -> Column:
    """One class's probability in the output of a classifier."""
    return vector_to_array(F.col("probability"))[label]


def predict(model: Model, users: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The `keep` columns of each user, and `convert_prob`, the probability of `success` 1."""
    return model.transform(users).select(
        *keep, class_probability(1).alias(CONVERT_PROB)
    )


def get_input_columns(model: PipelineModel) -> list[str]:
    """The feature list that a `TrainingSet` froze into a model."""
    return model.stages[0].getInputCols()
