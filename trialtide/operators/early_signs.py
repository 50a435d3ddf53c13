"""Early conversion indicators: three videos in three days and sixty minutes in thirty days.

Both windows are measured in calendar days from signup and can extend past the end of a short trial.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialtide.domain import USER
from trialtide.functions.dates import calendar_day
from trialtide.functions.numeric import flag, sum_or_zero
from trialtide.operators.frames import union_all
from trialtide.operators.joins import attach_features, lookup_join

VIDEO_GOAL, VIDEO_DAYS = 3, 3
SECONDS_GOAL, SECONDS_DAYS = 3600, 30
EARLY_INDICATOR_COLUMNS = ("three_in_three", "sixty_in_thirty")


def aggregate_early_views(
    cohort_df: DataFrame, views_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Aggregate watch time in the first `SECONDS_DAYS` days, with a null `lesson_id` after `VIDEO_DAYS`.

    Views are pre-aggregated by user, date and lesson before the cohort join, which adds the `keep` columns.
    """
    user_views_df = views_df.withColumns(
        {USER: F.col("uid"), "view_date": F.col("view_date").cast("date")}
    )
    totals_df = user_views_df.groupBy(USER, "view_date", "lesson_id").agg(
        F.sum("seconds_watched").alias("seconds_watched")
    )
    signups_df = cohort_df.select(
        USER, *keep, F.col("create_time").cast("date").alias("signup_date")
    )
    joined_df = lookup_join(totals_df, signups_df, [USER], origin=user_views_df)
    trial_day = calendar_day("view_date", "signup_date")
    return joined_df.filter(trial_day.between(1, SECONDS_DAYS)).select(
        USER,
        *keep,
        trial_day.alias("trial_day"),
        F.when(trial_day <= VIDEO_DAYS, F.col("lesson_id")).alias("lesson_id"),
        "seconds_watched",
    )


def sum_progress(progress: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Sum `aggregate_early_views` rows by user, trial day and lesson.

    Both indicators are preserved, and the output can safely be re-aggregated.
    """
    grouped = progress.groupBy(USER, *keep, "trial_day", "lesson_id")
    return grouped.agg(sum_or_zero("seconds_watched").alias("seconds_watched"))


def with_early_indicators(cohort_df: DataFrame, views_df: DataFrame) -> DataFrame:
    """Add both indicators as 0/1 flags, along with the underlying lesson count and watch time."""
    grouped = aggregate_early_views(cohort_df, views_df).groupBy(USER, "lesson_id")
    user_totals_df = (
        grouped.agg(F.sum("seconds_watched").alias("seconds"))
        .groupBy(USER)
        .agg(
            F.count("lesson_id").alias("lessons_3_days"),
            F.sum("seconds").alias("seconds_30_days"),
        )
    )
    users_df = attach_features(cohort_df, user_totals_df).fillna(
        0, ["lessons_3_days", "seconds_30_days"]
    )
    return users_df.withColumns(
        {
            "three_in_three": flag(F.col("lessons_3_days") >= VIDEO_GOAL),
            "sixty_in_thirty": flag(F.col("seconds_30_days") >= SECONDS_GOAL),
        }
    )


def compute_milestone_days(progress: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the first trial day on which each user reached each goal, or null if they never did.

    `progress` contains rows produced by `aggregate_early_views`.
    """
    first_views_df = (
        progress.filter(F.isnotnull("lesson_id"))
        .groupBy(USER, *keep, "lesson_id")
        .agg(F.min("trial_day").alias("trial_day"))
    )
    daily_df = (
        union_all([first_views_df, progress.drop("lesson_id")])
        .groupBy(USER, *keep, "trial_day")
        .agg(
            F.count("lesson_id").alias("lessons"),
            F.sum("seconds_watched").alias("seconds"),
        )
    )
    running_window = Window.partitionBy(USER).orderBy("trial_day")
    cumulative_df = daily_df.withColumns(
        {name: F.sum(name).over(running_window) for name in ("lessons", "seconds")}
    )
    trial_day = F.col("trial_day")
    return cumulative_df.groupBy(USER, *keep).agg(
        F.min(F.when(F.col("lessons") >= VIDEO_GOAL, trial_day)).alias(
            "three_videos_day"
        ),
        F.min(F.when(F.col("seconds") >= SECONDS_GOAL, trial_day)).alias(
            "sixty_minutes_day"
        ),
    )
