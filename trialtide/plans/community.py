"""Community activity jobs: posts, comments and the follow graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.domain import LABEL, USER
from trialtide.operators import graph, watch
from trialtide.operators.activity import flag_engagement, count_rows_per_user
from trialtide.operators.frames import to_long
from trialtide.operators.joins import attach_features
from trialtide.operators.profiling import value_counts
from trialtide.operators.text import (
    SENTIMENT_SCORES,
    compute_mean_sentiment,
    score_sentiment,
)
from trialtide.plans.inputs import load_trial_activity, load_cohort, load_subscribers
from trialtide.sources.warehouse import Warehouse


def in_trial_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial user's community activity during the trial, with an engagement flag."""
    warehouse = Warehouse(spark, data_dir)
    cohort_df = load_cohort(warehouse)
    return flag_engagement(
        attach_features(
            cohort_df.select(USER), load_trial_activity(warehouse, cohort_df)
        )
    )


def _get_contribution_logs(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        "total_comments": warehouse["user_comments"].select("user_id"),
        "post_count": warehouse["discussions"].select("user_id"),
        "review_posts": warehouse["reviews"].select("uid"),
    }


def lifetime_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each subscriber's lifetime comments, posts, reviews and views. Only `post_count` is zero-filled."""
    warehouse = Warehouse(spark, data_dir)
    counts_df = count_rows_per_user(
        {
            "starts": warehouse["trial_starts"].select(USER),
            **_get_contribution_logs(warehouse),
            "view_count": warehouse["video_views"].select("uid"),
        }
    )
    return (
        counts_df.filter(F.isnotnull("starts")).drop("starts").fillna({"post_count": 0})
    )


def comment_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of comments per user across all subscribers and commenters."""
    warehouse = Warehouse(spark, data_dir)
    user_counts_df = count_rows_per_user(
        {
            "starts": warehouse["trial_starts"].select(USER),
            "total_comments": warehouse["user_comments"].select("user_id"),
        }
    )
    non_subscriber_count = F.count_if(F.isnull("starts")).alias("people_without_start")
    distribution_df = value_counts(
        user_counts_df, "total_comments", also=[non_subscriber_count]
    )
    return distribution_df.withColumnsRenamed(
        {"count": "people", "share": "people_share"}
    )


def comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each comment's negative, neutral and positive sentiment using the `lexicon` table."""
    warehouse = Warehouse(spark, data_dir)
    return score_sentiment(warehouse["user_comments"], warehouse["lexicon"]).drop(
        "copies"
    )


def user_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sentiment and outcome for trial users who commented, one row per user and score type."""
    warehouse = Warehouse(spark, data_dir)
    sentiment_df = compute_mean_sentiment(
        score_sentiment(warehouse["user_comments"], warehouse["lexicon"])
    )
    users_df = load_cohort(warehouse).join(
        sentiment_df.withColumnRenamed("user_id", USER), USER
    )
    long_df = to_long(
        users_df,
        [USER, LABEL, "comment_count"],
        SENTIMENT_SCORES,
        "score_type",
        "mean_score",
    )
    return long_df.select(USER, "score_type", LABEL, "comment_count", "mean_score")


def follow_degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in- and out-degree centrality per subscriber, with 0 for those not in the follow graph."""
    warehouse = Warehouse(spark, data_dir)
    degrees_df = graph.compute_degree_centrality(warehouse["user_follows"])
    return attach_features(load_subscribers(warehouse), degrees_df).fillna(0)


def follow_hubs_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for the follow graph."""
    return graph.compute_hits_scores(Warehouse(spark, data_dir)["user_follows"])


def community_and_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trial user's outcome and watch time with lifetime activity and centrality in the full follow graph.

    As in `lifetime_activity_counts`, missing comment and review counts stay null; other metrics default to 0.
    """
    warehouse = Warehouse(spark, data_dir)
    spans = {"day_1": (1, 1)} | watch.WHOLE_TRIAL
    users_df = attach_features(
        watch.aggregate_watch_by_span(
            load_cohort(warehouse), warehouse["video_views"], spans, [LABEL]
        ),
        count_rows_per_user(_get_contribution_logs(warehouse)),
        graph.compute_degree_centrality(warehouse["user_follows"]).select(
            USER, "out_centrality", "in_centrality"
        ),
        graph.compute_hits_scores(warehouse["user_follows"]).select(USER, "hub"),
    )
    return users_df.fillna(0, ["post_count", "out_centrality", "in_centrality", "hub"])
