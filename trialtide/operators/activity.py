"""Community activity per user: comments, discussion posts, follows, projects and reviews."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.domain import USER
from trialtide.functions.dates import start_of_day
from trialtide.functions.numeric import flag
from trialtide.operators.frames import union_all
from trialtide.operators.joins import filter_trial_events

ACTIVITY_COLUMNS = (
    "comment_volume",
    "comment_score",
    "discussion_volume",
    "discussion_score",
    "follow_volume",
    "projects_volume",
    "projects_score",
    "review_volume",
    "rating_avg",
)


def union_community_events(
    comments: DataFrame,
    discussions: DataFrame,
    follows: DataFrame,
    projects: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Union the five event logs so that they need only one join and aggregation.

    Each row populates the `ACTIVITY_COLUMNS` of its source log and is null in the others.
    Comment timestamps are truncated to the day, so signup-day comments fall before the trial starts.
    """

    def to_events(
        log: DataFrame, user_col: str, event_time: Column, **metrics: Column
    ) -> DataFrame:
        metric_cols = (value.alias(name) for name, value in metrics.items())
        return log.select(
            F.col(user_col).alias(USER), event_time.alias("event_time"), *metric_cols
        )

    one = F.lit(1)
    create_time = F.col("create_time")
    score = F.zeroifnull("score")
    has_target = flag(F.isnotnull("target_uid"))
    up_votes = F.zeroifnull("num_up")
    comment_date = start_of_day("create_time")
    return union_all(
        [
            to_events(
                comments,
                "user_id",
                comment_date,
                comment_volume=one,
                comment_score=score,
            ),
            to_events(
                discussions,
                "user_id",
                create_time,
                discussion_volume=one,
                discussion_score=score,
            ),
            to_events(
                follows, "follower_uid", F.col("follow_time"), follow_volume=has_target
            ),
            to_events(
                projects,
                "uid",
                create_time,
                projects_volume=one,
                projects_score=up_votes,
            ),
            to_events(
                reviews,
                "uid",
                create_time,
                review_volume=one,
                rating_avg=F.col("rating"),
            ),
        ]
    )


def aggregate_trial_activity(cohort: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate `ACTIVITY_COLUMNS` for each user who was active during their trial.

    A metric is null if the user has no trial events in its source log.
    """
    agg_exprs = [
        (F.avg(name) if name == "rating_avg" else F.sum(name)).alias(name)
        for name in ACTIVITY_COLUMNS
    ]
    return (
        filter_trial_events(events, cohort, "event_time").groupBy(USER).agg(*agg_exprs)
    )


def flag_engagement(users: DataFrame) -> DataFrame:
    """Add `engaged`: 1 if any of the five activity volumes is above 0."""
    volume_cols = [name for name in ACTIVITY_COLUMNS if name.endswith("_volume")]
    return users.withColumn("engaged", flag(F.greatest(*volume_cols) > 0))


def count_rows_per_user(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count each user's rows in several logs with one shuffle. A count is null if the user has no rows in that log.

    `logs` maps each output column name to a single-column DataFrame of user ids. Every user in any
    log gets a row, as in a full outer join.
    """
    indicators = union_all(
        user_ids.toDF(USER).withColumn(name, F.lit(1))
        for name, user_ids in logs.items()
    )
    count_exprs = (F.sum(name).alias(name) for name in logs)
    return indicators.filter(F.isnotnull(USER)).groupBy(USER).agg(*count_exprs)
