"""Spark ML estimator factories, using the hyperparameter names that appear in job reports."""

from collections.abc import Mapping

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.regression import LinearRegression

from trialtide.domain import DEFAULT_SEED
from trialtide.learning.ensembles import Boosted, Forest

FOREST_BINS = 16
MAX_NETWORK_WEIGHTS = 10_000_000
NETWORK_ITERATIONS, NETWORK_TOLERANCE = 200, 0.05
_SPARK_PARAM_NAMES = {
    "max_depth": "maxDepth",
    "min_leaf": "minInstancesPerNode",
    "learning_rate": "stepSize",
}


def copy_with_params(estimator: Estimator, params: Mapping[str, object]) -> Estimator:
    """Return a copy of `estimator` with `params` applied. Native Spark parameter names are also accepted."""
    spark_names = _SPARK_PARAM_NAMES | {
        "n_trees": "numTrees" if estimator.hasParam("numTrees") else "maxIter"
    }
    return estimator.copy(
        {
            estimator.getParam(spark_names.get(key, key)): value
            for key, value in params.items()
        }
    )


def forest(
    n_trees: int = 100,
    max_depth: int = 7,
    min_leaf: int = 1,
    seed: int = DEFAULT_SEED,
    bins: int = FOREST_BINS,
) -> RandomForestClassifier:
    """Build a random forest classifier.

    Per-node split histograms dominate the training cost. Averaging over trees compensates for
    coarse thresholds, so it uses few `bins` per feature. Each row's node ID is cached per tree.
    """
    return Forest(
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf,
        seed=seed,
        maxBins=bins,
        cacheNodeIds=True,
    )


def get_forest_params(model: Model) -> dict[str, int]:
    """Return the `n_trees`, `max_depth` and `min_leaf` of a fitted forest."""
    return {
        "n_trees": model.getNumTrees,
        "max_depth": model.getMaxDepth(),
        "min_leaf": model.getMinInstancesPerNode(),
    }


def tree(
    max_depth: int, min_leaf: int = 1, seed: int = DEFAULT_SEED
) -> DecisionTreeClassifier:
    """Build a decision tree classifier that splits on Gini impurity."""
    return DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=min_leaf, seed=seed
    )


def boosted(
    n_trees: int = 100,
    max_depth: int = 3,
    learning_rate: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> GBTClassifier:
    """Build a gradient-boosted tree classifier with log loss."""
    return Boosted(
        maxIter=n_trees, maxDepth=max_depth, stepSize=learning_rate, seed=seed
    )


def logistic(rows: int) -> LogisticRegression:
    """Build a logistic regression that minimises total log loss plus half the squared L2 norm of the weights.

    Spark averages the loss, so the penalty is divided by the number of training `rows`.
    """
    return LogisticRegression(regParam=1 / rows, standardization=False, maxIter=200)


def build_mlp(
    inputs: int,
    hidden_units: int = 100,
    tolerance: float = NETWORK_TOLERANCE,
    max_iterations: int = NETWORK_ITERATIONS,
    max_weights: int = MAX_NETWORK_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> MultilayerPerceptronClassifier:
    """Build a multilayer perceptron with one sigmoid hidden layer.

    There is no weight penalty; a loose relative `tolerance` regularises the model through early stopping.
    The weights are broadcast to every task, so exceeding `max_weights` raises `ValueError`.
    """
    if inputs * hidden_units > max_weights:
        raise ValueError(
            f"{inputs} inputs give over {max_weights} weights; group rare values or raise max_weights"
        )
    return MultilayerPerceptronClassifier(
        layers=[inputs, hidden_units, 2],
        tol=tolerance,
        maxIter=max_iterations,
        seed=seed,
    )


def build_lasso(reg_param: float) -> LinearRegression:
    """Build an L1-regularised linear regression, solved from the normal equations after one pass over the data."""
    return LinearRegression(
        regParam=reg_param,
        elasticNetParam=1.0,
        standardization=False,
        solver="normal",
        maxIter=1000,
        tol=1e-12,
    )


# Model kinds supported for production scoring.
MODEL_KINDS = {"forest": forest, "boosted": boosted}


def get_model_kind(estimator: Estimator) -> str:
    """Return the name under which an estimator's models are saved."""
    kinds = {RandomForestClassifier: "forest", GBTClassifier: "boosted"}
    return next(
        (kind for base, kind in kinds.items() if isinstance(estimator, base)),
        type(estimator).__name__,
    )
