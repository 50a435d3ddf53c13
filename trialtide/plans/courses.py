"""Course viewing and completion reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.domain import LABEL, TRIAL_LENGTH, USER
from trialtide.operators import courses
from trialtide.operators.joins import attach_features
from trialtide.operators.profiling import profile_groups
from trialtide.plans.inputs import load_cohort
from trialtide.sources.warehouse import Warehouse

HABIT_METRICS = ("classes_watched", "lesson_completion", "review_mean", "quality_mean")


def subcategory_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subcategory's share of lifetime watch time per viewer."""
    warehouse = Warehouse(spark, data_dir)
    return courses.compute_subcategory_shares(
        warehouse["video_views"], warehouse["classes"]
    ).withColumnRenamed(USER, "uid")


def subcategory_share_in_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subcategory shares from in-trial views only, to avoid target leakage from post-payment views."""
    warehouse = Warehouse(spark, data_dir)
    cohort_df = load_cohort(warehouse, by=TRIAL_LENGTH)
    return courses.compute_subcategory_shares(
        warehouse["video_views"], warehouse["classes"], during=cohort_df
    )


def category_course_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each viewer's courses per category and subcategory, flagging the top one of each as preferred."""
    warehouse = Warehouse(spark, data_dir)
    return courses.count_courses_by_category(
        warehouse["video_views"], warehouse["classes"]
    )


def category_course_matrix(
    spark: SparkSession, data_dir: str, grain: str = "category", presence: bool = False
) -> DataFrame:
    """Pivot `category_course_counts` to one column per group, holding counts or presence flags."""
    return courses.pivot_category_counts(
        category_course_counts(spark, data_dir), grain, presence
    )


def first_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's first course with its quality, rating, level and lesson count."""
    warehouse = Warehouse(spark, data_dir)
    return courses.get_first_courses(warehouse["video_views"], warehouse["classes"])


def build_course_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trial user's outcome with their course count, completion and quality metrics."""
    warehouse = Warehouse(spark, data_dir)
    profiles_df = courses.course_profiles(
        warehouse["video_views"], warehouse["classes"]
    )
    users_df = load_cohort(warehouse).select(USER, LABEL)
    return attach_features(users_df, profiles_df.withColumnRenamed("uid", USER))


def course_habits_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median course viewing metrics for converters and non-converters."""
    viewers_df = build_course_profiles(spark, data_dir).filter(
        F.isnotnull("classes_watched")
    )
    return profile_groups(viewers_df, [LABEL], HABIT_METRICS)


def first_course_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-course attributes, such as quality, level and length, for converters and non-converters."""
    first_courses_df = first_course(spark, data_dir).withColumnRenamed("uid", USER)
    users_df = (
        load_cohort(Warehouse(spark, data_dir))
        .select(USER, LABEL)
        .join(first_courses_df, USER)
    )
    return profile_groups(
        users_df, [LABEL], ["began_with_trailer", *courses.FIRST_COURSE_ATTRIBUTES]
    )


def views_by_fraction_watched(
    spark: SparkSession,
    data_dir: str,
    uid: int | None = None,
    since: datetime | str | None = None,
    before: datetime | str | None = None,
    max_fraction: float | None = None,
) -> DataFrame:
    """Rank all views by the fraction of the lesson watched, to find replays and timing errors.

    The optional filters are applied after ranking, so they do not affect ranks.
    """
    warehouse = Warehouse(spark, data_dir)
    course_columns = ["category", "subcategory", "has_non_english_content"]
    ranked_df = courses.rank_by_fraction(warehouse["video_views"])
    filtered_df = courses.filter_ranked_views(
        ranked_df, uid, since, before, max_fraction
    )
    return courses.enrich_views(
        filtered_df,
        warehouse["classes"],
        course_columns,
        origin=warehouse["video_views"],
    ).select(
        "uid",
        "class_id",
        "lesson_id",
        "view_date",
        *course_columns,
        "fraction_watched",
        "fraction_rank"
    )
