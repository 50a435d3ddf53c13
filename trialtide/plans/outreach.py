"""Conversion scoring, cutoff selection and list exports for the outreach team."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.domain import DEFAULT_SEED, LABEL, MONTH_OFFER, OFFER, USER, WEEK_OFFER
from trialtide.functions.buckets import bucket_flags
from trialtide.learning import estimators
from trialtide.learning.training_set import (
    CONVERT_PROB,
    TooFewUsers,
    TrainingSet,
    predict,
)
from trialtide.operators import decisions, evaluation, watch
from trialtide.operators.activity import ACTIVITY_COLUMNS, flag_engagement
from trialtide.operators.cohort import drop_conflicting_outcomes
from trialtide.operators.conversion import compute_histogram_by_outcome
from trialtide.operators.frames import filter_by, union_all
from trialtide.operators.joins import attach_features, join_group_aggregates
from trialtide.operators.sampling import (
    get_holdout_rows,
    mark_holdout,
    get_training_rows,
)
from trialtide.plans.combined import build_enriched_cohort, signup_flags
from trialtide.plans.inputs import load_trial_activity
from trialtide.plans.viewing import FLAG_HORIZONS
from trialtide.runtime import run_concurrently, new_shared_path, stored
from trialtide.sources.sinks import write_csv, write_reports
from trialtide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _build_engagement_features(tables: Warehouse) -> tuple[DataFrame, list[str]]:
    """Build signup, watch-time bucket and activity features for users without conflicting outcomes."""
    cohort = drop_conflicting_outcomes(build_enriched_cohort(tables))
    spans = watch.cumulative_day_spans(FLAG_HORIZONS)
    watch_totals = watch.aggregate_watch_by_span(
        cohort, tables["video_views"], spans | watch.WHOLE_TRIAL
    )
    users = flag_engagement(
        attach_features(cohort, watch_totals, load_trial_activity(tables, cohort))
    )
    flags = signup_flags(cohort)
    for span in spans:
        flags |= bucket_flags(span, prefix=f"{span}_minutes")
    features = stored(users.fillna(0, list(ACTIVITY_COLUMNS))).withColumns(flags)
    return features, [*flags, *ACTIVITY_COLUMNS, "engaged"]


def _score_by_rule_or_model(tables: Warehouse, seed: int) -> DataFrame:
    features, feature_cols = _build_engagement_features(tables)
    period = F.when(F.col(OFFER) == WEEK_OFFER, "weekly").otherwise("monthly")
    status = F.when(F.col("cancelled") == 1, "cancel").otherwise("eligible")
    users = mark_holdout(features, 0.2, seed).withColumn(
        "group_name", F.concat_ws("-", period, status)
    )
    passthrough_cols = (
        USER,
        OFFER,
        "cancelled",
        "total_watch",
        "group_name",
        LABEL,
        "is_test",
    )
    estimators_by_offer = {
        WEEK_OFFER: estimators.tree(max_depth=7, min_leaf=10, seed=seed),
        MONTH_OFFER: estimators.forest(n_trees=100, max_depth=7, seed=seed),
    }

    def score_with_constant(group: DataFrame, probability: float | None) -> DataFrame:
        return group.select(
            *passthrough_cols, F.lit(probability).cast("double").alias(CONVERT_PROB)
        )

    def score_with_model(offer: str) -> DataFrame:
        group = filter_by(filter_by(users, "cancelled", 0), OFFER, offer)
        try:
            training = TrainingSet.of(
                get_training_rows(group), feature_cols, scaling=None
            )
        except TooFewUsers:
            rate = (
                filter_by(get_training_rows(users), "cancelled", 0)
                .agg(F.avg(LABEL))
                .first()[0]
            )
            log.warning(
                "%r has no users to train on; its score is the other offer's conversion rate, %s",
                offer,
                rate,
            )
            return score_with_constant(group, rate)
        return predict(
            training.fit(estimators_by_offer[offer]), group, passthrough_cols
        )

    cancelled_scores = score_with_constant(filter_by(users, "cancelled", 1), 0.0)
    return stored(
        union_all(
            [
                cancelled_scores,
                *run_concurrently(tables.spark, score_with_model, estimators_by_offer),
            ]
        )
    )


def rule_and_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score each trial: 0 if cancelled, otherwise with a decision tree (weekly) or random forest (monthly).

    The 20% holdout is assigned before users are split into scoring groups, so the `test_results` and
    `test_metrics` reports reflect the true proportion of cancellations. If an offer has no training
    users, logs a warning and falls back to the other offer's training conversion rate, or null if unavailable.
    """
    scores = _score_by_rule_or_model(Warehouse(spark, data_dir), seed)
    scored = evaluation.with_prediction(
        scores.select(USER, "group_name", LABEL, "is_test", CONVERT_PROB), CONVERT_PROB
    )
    write_reports(
        output_dir or new_shared_path(spark, "rules"),
        test_results=get_holdout_rows(scored),
        test_metrics=evaluation.summarize_model(get_holdout_rows(scored), CONVERT_PROB),
    )
    return scored


def model_cutoff_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate 20 probability cutoffs for `rule_and_model_scores` on each model's holdout set.

    Also writes the `roc_curve`, `calibration` and `score_histogram` reports for the same users.
    """
    holdout = get_holdout_rows(
        _score_by_rule_or_model(Warehouse(spark, data_dir), seed)
    )
    model_scores = filter_by(holdout, "cancelled", 0)
    group_cols = ["group_name"]
    write_reports(
        output_dir or new_shared_path(spark, "cutoffs"),
        roc_curve=evaluation.compute_roc_curve(model_scores, CONVERT_PROB, group_cols),
        calibration=evaluation.compute_calibration(
            model_scores, CONVERT_PROB, group_cols
        ),
        score_histogram=compute_histogram_by_outcome(
            model_scores, CONVERT_PROB, bins=20
        ),
    )
    return evaluation.sweep_cutoffs(model_scores, CONVERT_PROB, group_cols)


def export_outreach_list(
    scored: DataFrame,
    output_dir: str,
    score: str = CONVERT_PROB,
    bounds: tuple[float, float] = decisions.TIER_BOUNDS,
) -> DataFrame:
    """Export `outreach.csv`: each user's tier and outreach segment, and that segment's mean viewing.

    `scored` is any table with a probability of converting, `cancelled` and `watch_seconds`.
    """
    tiered = stored(decisions.assign_tiers(scored, score, bounds).drop("cancelled"))
    segment_means = tiered.groupBy("outreach_segment").agg(
        F.avg("watch_seconds").alias("segment_mean_seconds")
    )
    outreach = join_group_aggregates(tiered, segment_means, ["outreach_segment"])
    write_csv(outreach, f"{output_dir}/outreach.csv")
    return outreach


def model_outreach_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bounds: tuple[float, float] = decisions.TIER_BOUNDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Export the outreach list for `rule_and_model_scores`, using in-trial watch time."""
    scores = _score_by_rule_or_model(Warehouse(spark, data_dir), seed)
    scored = scores.select(
        USER,
        OFFER,
        "cancelled",
        F.col("total_watch").alias("watch_seconds"),
        CONVERT_PROB,
    )
    return export_outreach_list(
        scored, output_dir or new_shared_path(spark, "outreach"), bounds=bounds
    )
