"""Viewing features derived from the view log and the course catalogue."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialtide.domain import USER
from trialtide.functions.numeric import flag, nan_to_null, ratio_or_zero, sum_or_zero
from trialtide.operators.frames import filter_by, to_long, to_wide, collect_vocabulary
from trialtide.operators.joins import (
    ROW_COUNT,
    fits_broadcast,
    lookup_join,
    filter_trial_events,
)
from trialtide.operators.ordered import with_running_totals
from trialtide.runtime import stored

GRAINS = ("category", "subcategory")
FIRST_COURSE_ATTRIBUTES = (
    "quality_grade",
    "review_avg",
    "level_id",
    "n_lessons",
    "trailer_duration",
)
# Multiplier on the broadcast threshold. A larger catalogue broadcast is worthwhile to avoid shuffling the view log.
CATALOGUE_BROADCAST_FACTOR = 8


def enrich_views(
    views: DataFrame,
    classes: DataFrame,
    columns: Sequence[str],
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add course attributes with a left `lookup_join` on `class_id`. Unmatched rows get nulls."""
    catalogue = classes.select("class_id", *columns)
    if not fits_broadcast(catalogue):
        # Materialize the projection, or the planner's size estimate includes part of the long descriptions.
        catalogue = stored(catalogue)
    return lookup_join(
        views, catalogue, ["class_id"], "left", origin, CATALOGUE_BROADCAST_FACTOR
    )


def compute_subcategory_shares(
    views: DataFrame, classes: DataFrame, during: DataFrame | None = None
) -> DataFrame:
    """Compute each user's `watch_seconds` and `watch_share` per subcategory.

    Views without a known subcategory are excluded, including from the user's total. Pass a cohort
    as `during` to count only the views within its trial periods.
    """
    events = views.filter(F.isnotnull("uid")).select(
        F.col("uid").alias(USER), "view_date", "class_id", "seconds_watched"
    )
    if during is not None:
        events = filter_trial_events(events, during, "view_date")
    course_totals = events.groupBy(USER, "class_id").agg(
        F.sum("seconds_watched").alias("seconds_watched")
    )
    subcategory_totals = (
        enrich_views(course_totals, classes, ["subcategory"], origin=views)
        .filter(F.isnotnull("subcategory"))
        .groupBy(USER, "subcategory")
        .agg(sum_or_zero("seconds_watched").alias("watch_seconds"))
    )
    # Window partitions stay small: after aggregation, each user has at most one row per subcategory.
    user_total = F.sum("watch_seconds").over(Window.partitionBy(USER))
    return subcategory_totals.withColumn(
        "watch_share", ratio_or_zero("watch_seconds", user_total)
    )


def _drop_null_view_keys(views: DataFrame) -> DataFrame:
    return views.filter(F.isnotnull("uid") & F.isnotnull("class_id"))


def course_profiles(views: DataFrame, classes: DataFrame) -> DataFrame:
    """Aggregate count, completion and quality metrics over each viewer's distinct courses.

    Completion is the number of distinct lessons viewed divided by the course's lesson count. Trailers
    and stale lesson counts can push it above 1; it is not capped.
    """
    lesson_count = F.count_distinct("lesson_id").alias("lessons")
    courses = _drop_null_view_keys(views).groupBy("uid", "class_id").agg(lesson_count)
    attribute_cols = [
        "n_lessons",
        "review_avg",
        "quality_grade",
        "level_id",
        "is_top_teacher",
    ]
    completion = F.when(F.col("n_lessons") > 0, F.try_divide("lessons", "n_lessons"))
    return (
        enrich_views(courses, classes, attribute_cols, origin=views)
        .groupBy("uid")
        .agg(
            F.count("*").alias("classes_watched"),
            F.avg(completion).alias("lesson_completion"),
            F.avg("review_avg").alias("review_mean"),
            F.avg("quality_grade").alias("quality_mean"),
            F.avg("level_id").alias("level_mean"),
            F.max(flag(F.col("is_top_teacher"))).alias("watched_top_teacher"),
        )
    )


def count_courses_by_category(views: DataFrame, classes: DataFrame) -> DataFrame:
    """Count distinct courses per viewer, `grain` (category or subcategory) and `group_name`.

    `is_preferred` flags the viewer's group with the most courses at each grain, breaking ties by ascending name.
    """
    courses = _drop_null_view_keys(views).select("uid", "class_id").distinct()
    long_df = to_long(
        enrich_views(courses, classes, GRAINS, origin=views),
        ["uid"],
        GRAINS,
        "grain",
        "group_name",
    )
    counts = (
        long_df.filter(F.isnotnull("group_name"))
        .groupBy("uid", "grain", "group_name")
        .agg(F.count("*").alias("class_count"))
    )
    rank_window = Window.partitionBy("uid", "grain").orderBy(
        F.desc("class_count"), "group_name"
    )
    return counts.withColumn("is_preferred", F.row_number().over(rank_window) == 1)


def pivot_category_counts(
    counts: DataFrame, grain: str, binary: bool = False
) -> DataFrame:
    """Pivot one grain of `count_courses_by_category` to a column per group name. Missing combinations are null.

    If `binary` is true, non-null values are 1 instead of the course count.
    """
    grain_counts = filter_by(counts, "grain", grain)
    if binary:
        grain_counts = grain_counts.withColumn("class_count", F.lit(1))
    grain_counts = stored(grain_counts.select("uid", "group_name", "class_count"))
    pivot_values = collect_vocabulary(grain_counts, "group_name")
    return to_wide(
        grain_counts, ["uid"], "group_name", "class_count", pivot_values, prefix=grain
    )


def get_first_courses(views: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each viewer's first view with its course attributes.

    Views are ordered by time, then course id, then trailers before lessons, with nulls last for each key.
    """
    sort_key = F.struct(
        F.isnull("view_date"),
        F.col("view_date"),
        F.isnull("class_id"),
        F.col("class_id"),
        F.isnull("is_trailer"),
        (~F.col("is_trailer")).alias("is_lesson"),
    )
    earliest = (
        views.filter(F.isnotnull("uid"))
        .groupBy("uid")
        .agg(F.min(sort_key).alias("play"))
    )
    first_views = earliest.select(
        "uid", "play.view_date", "play.class_id", "play.is_lesson"
    )
    return enrich_views(
        first_views, classes, FIRST_COURSE_ATTRIBUTES, origin=views
    ).select(
        "uid",
        F.col("view_date").alias("first_view_date"),
        F.col("class_id").alias("first_class_id"),
        (~F.col("is_lesson")).alias("began_with_trailer"),
        *FIRST_COURSE_ATTRIBUTES,
    )


def rank_by_fraction(views: DataFrame) -> DataFrame:
    """Add `fraction_watched` and its global rank, in descending order with nulls last. Ties share a rank.

    Only the distinct fractions are sorted; their ranks are then joined back to the views.
    """
    fraction = nan_to_null(F.try_divide("seconds_watched", "video_duration"))
    df = views.withColumn("fraction_watched", fraction)
    counts = df.groupBy("fraction_watched").agg(F.count("*").alias("views"))
    running_totals = with_running_totals(
        counts, [F.desc_nulls_last("fraction_watched")], ["views"]
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("fraction_watched").alias("_fraction")
    rank = (F.col("views_running") - F.col("views") + 1).alias("fraction_rank")
    ranks = stored(
        running_totals.select(join_key, rank, F.col("views").alias(ROW_COUNT))
    )
    return lookup_join(
        df.select("*", join_key), ranks.drop(ROW_COUNT), ["_fraction"], origin=ranks
    ).drop("_fraction")


def filter_ranked_views(
    ranked_views: DataFrame,
    uid: int | None = None,
    since: datetime | str | None = None,
    before: datetime | str | None = None,
    max_fraction: float | None = None,
) -> DataFrame:
    """Filter ranked views by user, time range or fraction watched. Global ranks are not recomputed."""
    if uid is not None:
        ranked_views = filter_by(ranked_views, "uid", uid)
    if since is not None:
        ranked_views = ranked_views.filter(
            F.col("view_date") >= F.lit(str(since)).cast("timestamp_ntz")
        )
    if before is not None:
        ranked_views = ranked_views.filter(
            F.col("view_date") < F.lit(str(before)).cast("timestamp_ntz")
        )
    if max_fraction is not None:
        ranked_views = ranked_views.filter(F.col("fraction_watched") <= max_fraction)
    return ranked_views
