"""Conversion models based on user behaviour during the trial, beyond the production features."""

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.domain import (
    CHANNEL,
    DAY_COLUMNS,
    DEFAULT_SEED,
    LABEL,
    MONTH_OFFER,
    OFFER,
    USER,
)
from trialtide.learning import estimators, trees
from trialtide.learning.training_set import (
    CONVERT_PROB,
    FEATURES,
    TrainingSet,
    empty_on_insufficient_users,
    predict,
    unit_range,
)
from trialtide.operators import encoding, graph, watch
from trialtide.operators.activity import ACTIVITY_COLUMNS
from trialtide.operators.evaluation import (
    SUMMARY_SCHEMA,
    summarize_model,
    with_prediction,
)
from trialtide.operators.frames import (
    filter_by,
    project,
    union_all,
    collect_vocabularies,
    collect_vocabulary,
)
from trialtide.operators.joins import attach_features
from trialtide.operators.profiling import value_counts
from trialtide.operators.sampling import (
    get_holdout_rows,
    mark_holdout,
    mark_holdout_by_id,
    get_training_rows,
)
from trialtide.plans.combined import CODE_COLUMNS, combined_table
from trialtide.plans.inputs import load_cohort, load_daily_watch
from trialtide.runtime import checkpoint_df, run_concurrently, new_shared_path, stored
from trialtide.sources.sinks import write_reports
from trialtide.sources.warehouse import Warehouse

BASELINE_CHANNEL = "Other"
_BEHAVIOUR_COLUMNS = ("cancelled", *DAY_COLUMNS, *ACTIVITY_COLUMNS)
_SCORED_COLUMNS = (USER, LABEL, "is_test")
_SCORES_SCHEMA = (
    "user_uid bigint, success int, is_test boolean, convert_prob double, prediction int"
)


def _build_combined_features(tables: Warehouse) -> DataFrame:
    combined, _ = combined_table(tables)
    return stored(
        project(
            combined, keep=[USER, LABEL, *_BEHAVIOUR_COLUMNS], containing=["_code"]
        ).fillna(0)
    )


def _score_with_oversampling(
    tables: Warehouse,
    estimator_factory: Callable[[int], Estimator],
    output_dir: str | None,
    seed: int,
) -> DataFrame:
    """Score users on daily watch time, offer and channel, training with the minority class oversampled.

    A 20% holdout is split off before scaling and oversampling to avoid train/test leakage.
    `estimator_factory` is called with the number of training rows.
    """
    daily_watch = load_daily_watch(tables, keep=[LABEL, OFFER, CHANNEL, "payment_ux"])
    users = mark_holdout(
        stored(daily_watch.filter(F.isnotnull("payment_ux"))), 0.2, seed
    )
    channels = collect_vocabulary(get_training_rows(users), CHANNEL)
    indicator_cols = encoding.one_hot_encode(
        OFFER, [MONTH_OFFER]
    ) | encoding.dummy_encode(CHANNEL, channels, BASELINE_CHANNEL)
    users = users.withColumns(indicator_cols)

    training = TrainingSet.of(
        get_training_rows(users), DAY_COLUMNS, unscaled=list(indicator_cols)
    ).oversampled(seed)
    model = training.fit(estimator_factory(training.size))
    scored = checkpoint_df(
        with_prediction(predict(model, users, _SCORED_COLUMNS), CONVERT_PROB)
    )
    metrics = summarize_model(get_holdout_rows(scored), CONVERT_PROB)
    write_reports(
        output_dir or new_shared_path(tables.spark, "oversampled"), test_metrics=metrics
    )
    return scored


@empty_on_insufficient_users(_SCORES_SCHEMA)
def logistic_conversion_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score users with logistic regression on daily watch time, offer and channel.

    Oversamples the minority class for training and writes `test_metrics` for a 20% holdout.
    """
    return _score_with_oversampling(
        Warehouse(spark, data_dir), estimators.logistic, output_dir, seed
    )


@empty_on_insufficient_users(_SCORES_SCHEMA)
def oversampled_tree_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = 6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the `logistic_conversion_model` pipeline with a decision tree to test if feature interactions help."""
    tree = estimators.tree(max_depth, seed=seed)
    return _score_with_oversampling(
        Warehouse(spark, data_dir), lambda num_rows: tree, output_dir, seed
    )


@empty_on_insufficient_users(f"model_name string, {SUMMARY_SCHEMA}")
def combined_table_baselines(
    spark: SparkSession,
    data_dir: str,
    region: str | None = None,
    max_depth: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return holdout metrics for logistic and tree baselines on the combined table, optionally for one region."""
    tables = Warehouse(spark, data_dir)
    users = mark_holdout(_build_combined_features(tables), 0.2, seed)
    if region is not None:
        region_users = (
            filter_by(tables["subs_meta"], "signup_geo_region", region)
            .select(USER)
            .distinct()
        )
        users = users.join(region_users, USER)
    training = TrainingSet.of(
        get_training_rows(users), [*CODE_COLUMNS, *_BEHAVIOUR_COLUMNS]
    )
    candidates = {
        "logistic": estimators.logistic(training.size),
        "tree": estimators.tree(max_depth, seed=seed),
    }

    def fit_and_score(name: str) -> DataFrame:
        scores = predict(
            training.fit(candidates[name]), get_holdout_rows(users), [LABEL]
        )
        return scores.withColumn("model_name", F.lit(name))

    return summarize_model(
        union_all(run_concurrently(spark, fit_and_score, candidates)),
        CONVERT_PROB,
        ["model_name"],
    )


@empty_on_insufficient_users(trees.RULES_SCHEMA)
def decision_tree_rules(
    spark: SparkSession, data_dir: str, max_depth: int = 3
) -> DataFrame:
    """Extract readable rules from a shallow tree fitted on the combined table, evaluated on a 20% holdout."""
    users = mark_holdout_by_id(
        _build_combined_features(Warehouse(spark, data_dir)), one_in=5
    )
    return trees.tree_rules(users, [*CODE_COLUMNS, *_BEHAVIOUR_COLUMNS], max_depth)


@empty_on_insufficient_users(_SCORES_SCHEMA)
def neural_conversion_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = estimators.NETWORK_TOLERANCE,
    max_iterations: int = estimators.NETWORK_ITERATIONS,
    max_weights: int = estimators.MAX_NETWORK_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score users with a single-hidden-layer MLP on the combined table, one-hot encoding its category codes.

    Writes a `class_balance` report and `test_metrics` for a 25% holdout.
    """
    combined = mark_holdout(
        _build_combined_features(Warehouse(spark, data_dir)), 0.25, seed
    )
    # OneHotEncoder expects zero-based indices, so shift the codes to give missing values their own category.
    shifted = combined.withColumns(
        {name: F.col(name) - encoding.MISSING_CODE for name in CODE_COLUMNS}
    )
    one_hot_cols = [f"{name}_flags" for name in CODE_COLUMNS]
    encoder = OneHotEncoder(
        inputCols=list(CODE_COLUMNS), outputCols=one_hot_cols, dropLast=False
    )
    users = encoder.fit(shifted).transform(shifted)

    # Use fewer rows per task, because the per-row cost is much higher than for the other models.
    training = TrainingSet.of(
        get_training_rows(users),
        [*one_hot_cols, *_BEHAVIOUR_COLUMNS],
        unit_range,
        min_rows_per_task=200,
    )
    mlp_params = {
        "tolerance": tolerance,
        "max_iterations": max_iterations,
        "max_weights": max_weights,
    }
    mlp = estimators.build_mlp(
        inputs=len(training.rows.first()[FEATURES]), seed=seed, **mlp_params
    )
    scored = checkpoint_df(
        with_prediction(
            predict(training.fit(mlp), users, _SCORED_COLUMNS), CONVERT_PROB
        )
    )
    write_reports(
        output_dir or new_shared_path(spark, "network"),
        class_balance=value_counts(scored, LABEL),
        test_metrics=summarize_model(get_holdout_rows(scored), CONVERT_PROB),
    )
    return scored


def _compute_forest_importance(
    tables: Warehouse,
    extra_features: Sequence[DataFrame],
    k: int,
    max_depth: int,
    seed: int,
) -> DataFrame:
    """Rank daily and total watch time, one-hot signup attributes and per-user `extra_features` by importance."""
    attributes = [OFFER, CHANNEL, "payment_provider", "payment_ux"]
    spans = watch.single_day_spans() | watch.WHOLE_TRIAL
    watch_features = watch.aggregate_watch_by_span(
        load_cohort(tables), tables["video_views"], spans, [LABEL, *attributes]
    )
    users = stored(attach_features(watch_features, *extra_features).fillna(0))
    for attribute, values in collect_vocabularies(users, attributes).items():
        users = users.withColumns(encoding.one_hot_encode(attribute, values)).drop(
            attribute
        )
    training = TrainingSet.of(
        users,
        project(users, types=["int", "double"], drop=[LABEL]).columns,
        scaling=None,
    )
    # Fully grown trees would overfit noise and inflate the importance of high-cardinality features.
    model = training.fit(estimators.forest(max_depth=max_depth, min_leaf=5, seed=seed))
    return trees.feature_importance(tables.spark, model, k)


@empty_on_insufficient_users(trees.IMPORTANCE_SCHEMA)
def watch_feature_importance(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    max_depth: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the top `k` watch time and signup features by importance in a random forest conversion model."""
    return _compute_forest_importance(
        Warehouse(spark, data_dir), [], k, max_depth, seed
    )


@empty_on_insufficient_users(trees.IMPORTANCE_SCHEMA)
def graph_feature_importance(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    max_depth: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the random forest's top `k` features after adding follow-graph centrality and hub scores."""
    tables = Warehouse(spark, data_dir)
    degrees = graph.compute_degree_centrality(tables["user_follows"]).select(
        USER, "out_centrality", "in_centrality"
    )
    hubs = graph.compute_hits_scores(tables["user_follows"]).select(USER, "hub")
    return _compute_forest_importance(tables, [degrees, hubs], k, max_depth, seed)
