"""Clustering and principal component analysis (PCA) of trial users."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.domain import (
    CHANNEL,
    DAY_COLUMNS,
    DEFAULT_SEED,
    LABEL,
    OFFER,
    TRIAL_DAYS,
    USER,
)
from trialtide.learning.components import fit_components
from trialtide.learning.kmeans import RESTARTS, cluster_ids, fit_kmeans
from trialtide.learning.prototypes import fit_k_prototypes
from trialtide.learning.silhouette import mean_silhouettes
from trialtide.learning.training_set import TrainingSet, empty_on_insufficient_users
from trialtide.operators.conversion import compute_conversion_rate
from trialtide.operators.features import get_feature_columns
from trialtide.operators.joins import join_group_aggregates
from trialtide.operators.profiling import compute_daily_profile, profile_groups
from trialtide.operators.scaling import apply_scaling, fit_scaling
from trialtide.operators.watch import aggregate_watch_by_span
from trialtide.plans.features import build_model_features
from trialtide.plans.inputs import load_cohort, load_daily_watch
from trialtide.runtime import checkpoint_df, create_local_df, new_shared_path
from trialtide.sources.sinks import write_reports
from trialtide.sources.warehouse import Warehouse

# Absolute loading above which a trial day counts as major, for PC1 and PC2 respectively.
MAJOR_LOADING_THRESHOLDS = (0.2, 0.25)
_LOADINGS_SCHEMA = "component_no int, trial_day int, loading double, variance_ratio double, is_major boolean"
_VARIANCE_SCHEMA = "component_no int, variance_ratio double, cumulative_ratio double"


def _build_segmentation_features(tables: Warehouse) -> DataFrame:
    """Return daily watch time for cohort users with a non-null `payment_ux`."""
    daily_watch = load_daily_watch(tables, keep=[LABEL, "payment_ux"])
    return checkpoint_df(
        daily_watch.filter(F.isnotnull("payment_ux")).drop("payment_ux")
    )


@empty_on_insufficient_users("user_uid bigint, pc1 double, pc2 double, cluster_id int")
def segment_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 2,
    restarts: int = RESTARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster users by standardised daily watch time and project them onto two principal components for plotting.

    Writes the `centroids` (including PCA coordinates) and `day_profiles` (daily mean and median) reports.
    """
    users = _build_segmentation_features(Warehouse(spark, data_dir))
    training = TrainingSet.of(users, DAY_COLUMNS)
    model = fit_kmeans(training, [k], restarts, seed)[k]
    pca = fit_components(training, 2)

    projection = vector_to_array(F.col("place"))
    projected = pca.project(training.vectorize(users), "place").withColumns(
        {
            "pc1": projection[0],
            "pc2": projection[1],
            "cluster_id": cluster_ids([model.anchors])[0],
        }
    )
    segmented = checkpoint_df(
        projected.select(USER, "pc1", "pc2", "cluster_id", *DAY_COLUMNS)
    )

    centroids = np.hstack([model.centres @ pca.loadings, model.centres]).tolist()
    fields = ", ".join(f"{name} double" for name in ("pc1", "pc2", *DAY_COLUMNS))
    write_reports(
        output_dir or new_shared_path(spark, "segments"),
        centroids=create_local_df(
            spark,
            ([i, *c] for i, c in enumerate(centroids)),
            f"cluster_id int, {fields}",
        ),
        day_profiles=profile_groups(segmented, ["cluster_id"], DAY_COLUMNS),
    )
    return segmented.drop(*DAY_COLUMNS)


@empty_on_insufficient_users(
    "k int, user_uid bigint, cluster_id int, silhouette double, is_best boolean"
)
def choose_cluster_count(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = range(2, 7),
    restarts: int = RESTARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster users as in `segment_users` for each `k`, and flag the `k` with the highest mean silhouette score."""
    training = TrainingSet.of(
        _build_segmentation_features(Warehouse(spark, data_dir)), DAY_COLUMNS
    )
    ks = sorted(ks)
    models = list(fit_kmeans(training, ks, restarts, seed).values())
    silhouettes = mean_silhouettes(training, models)
    best_k = ks[int(np.argmax(silhouettes))]

    assignments = training.rows.select(
        USER, cluster_ids([model.anchors for model in models]).alias("ids")
    )
    per_k = F.inline(F.arrays_zip(F.lit(ks), "ids", F.lit(silhouettes))).alias(
        "k", "cluster_id", "silhouette"
    )
    is_best = (F.col("k") == best_k).alias("is_best")
    return assignments.select(USER, per_k).select(
        "k", USER, "cluster_id", "silhouette", is_best
    )


@empty_on_insufficient_users(
    "user_uid bigint, success int, cluster_id int, cluster_users bigint, cluster_rate double"
)
def watch_pattern_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 4,
    restarts: int = RESTARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster all trial users by unscaled daily watch time and compute each cluster's conversion rate.

    Writes each cluster's mean watch time per day to the `cluster_days` report.
    """
    users = checkpoint_df(load_daily_watch(Warehouse(spark, data_dir), keep=[LABEL]))
    training = TrainingSet.of(users, DAY_COLUMNS, scaling=None)
    cluster_id = cluster_ids([fit_kmeans(training, [k], restarts, seed)[k].anchors])[0]
    clustered = checkpoint_df(
        training.vectorize(users).select(*users.columns, cluster_id.alias("cluster_id"))
    )
    daily_profiles = compute_daily_profile(
        clustered, ["cluster_id"], dict(zip(TRIAL_DAYS, DAY_COLUMNS))
    )
    write_reports(
        output_dir or new_shared_path(spark, "patterns"), cluster_days=daily_profiles
    )

    rates = compute_conversion_rate(clustered, ["cluster_id"])
    return join_group_aggregates(clustered, rates, ["cluster_id"]).selectExpr(
        USER,
        LABEL,
        "cluster_id",
        "trials AS cluster_users",
        "conversion_rate AS cluster_rate",
    )


@empty_on_insufficient_users(
    "user_uid bigint, day_1_z double, cluster_id int, distance double"
)
def mixed_type_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 2,
    restarts: int = RESTARTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster users with k-prototypes on channel, payment screen, offer and first-day watch time.

    Writes the `prototypes` and `cost` reports. Cost is the sum of each user's distance to their prototype.
    """
    tables = Warehouse(spark, data_dir)
    categorical_cols = [CHANNEL, "payment_ux", OFFER]
    cohort = load_cohort(tables).dropna(subset=categorical_cols)
    first_day_watch = checkpoint_df(
        aggregate_watch_by_span(
            cohort, tables["video_views"], {"day_1": (1, 1)}, [LABEL, *categorical_cols]
        )
    )
    scaled = apply_scaling(
        first_day_watch, "day_1", fit_scaling(first_day_watch, "day_1")
    )
    users = scaled.select(
        USER, LABEL, *categorical_cols, F.col("z_score").alias("day_1_z")
    )
    clusters = fit_k_prototypes(
        users, ["day_1_z"], categorical_cols, k, restarts=restarts, seed=seed
    )
    assignments = checkpoint_df(
        clusters.members.select(USER, "day_1_z", "cluster_id", "distance")
    )
    write_reports(
        output_dir or new_shared_path(spark, "prototypes"),
        prototypes=clusters.prototypes,
        cost=assignments.agg(F.sum("distance").alias("total_cost")),
    )
    return assignments


@empty_on_insufficient_users(_LOADINGS_SCHEMA)
def watch_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial day's loading on the first two principal components of standardised watch time."""
    training = TrainingSet.of(
        _build_segmentation_features(Warehouse(spark, data_dir)), DAY_COLUMNS
    )
    pca = fit_components(training, len(MAJOR_LOADING_THRESHOLDS))
    rows = (
        (i + 1, day, loading, float(pca.variance_ratios[i]), abs(loading) > threshold)
        for i, threshold in enumerate(MAJOR_LOADING_THRESHOLDS)
        for day, loading in zip(TRIAL_DAYS, pca.loadings[:, i].tolist())
    )
    return create_local_df(spark, rows, _LOADINGS_SCHEMA)


@empty_on_insufficient_users(_VARIANCE_SCHEMA)
def feature_variance_explained(
    spark: SparkSession, data_dir: str, components: int = 20
) -> DataFrame:
    """Return the leading PCA explained variance ratios of the model features, or no rows if all are constant."""
    features = build_model_features(Warehouse(spark, data_dir))
    columns = get_feature_columns(features)
    ratios = fit_components(
        TrainingSet.of(features, columns), min(components, len(columns))
    ).variance_ratios
    rows = zip(
        range(1, len(ratios) + 1), ratios.tolist(), ratios.cumsum().clip(max=1).tolist()
    )
    return create_local_df(spark, rows if ratios.any() else [], _VARIANCE_SCHEMA)
