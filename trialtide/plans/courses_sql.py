"""The course jobs in plain SQL."""

from trialtide.plans.inputs_sql import DAYS_COHORT, OFFER_COHORT


def _subcategory_shares_sql(views_table: str, user_column: str) -> str:
    return f"""
    SELECT *, coalesce(watch_seconds / nullif(sum(watch_seconds) OVER (PARTITION BY {user_column}), 0), 0)
        AS watch_share
    FROM (
        SELECT {user_column}, subcategory, coalesce(sum(seconds_watched), 0) AS watch_seconds
        FROM {views_table} JOIN classes USING (class_id)
        WHERE {user_column} IS NOT NULL AND subcategory IS NOT NULL GROUP BY ALL
    )"""


SUBCATEGORY_SHARE = _subcategory_shares_sql("video_views", "uid")

SUBCATEGORY_SHARE_IN_TRIAL = f"""
    WITH {DAYS_COHORT},
    trial_views AS (
        SELECT user_uid, class_id, seconds_watched
        FROM cohort JOIN video_views
            ON uid = user_uid AND view_date > create_time AND view_date < original_trial_end
    )
    {_subcategory_shares_sql("trial_views", "user_uid")}"""

CATEGORY_COURSE_COUNTS = """
    SELECT *, row_number() OVER (PARTITION BY uid, grain ORDER BY class_count DESC, group_name) = 1
        AS is_preferred
    FROM (
        SELECT uid, grain, group_name, count(DISTINCT class_id) AS class_count
        FROM video_views JOIN (
            SELECT class_id, 'category' AS grain, category AS group_name FROM classes
            UNION ALL SELECT class_id, 'subcategory', subcategory FROM classes
        ) USING (class_id)
        WHERE uid IS NOT NULL AND group_name IS NOT NULL GROUP BY ALL
    )"""

FIRST_COURSE = """
    SELECT uid, view_date AS first_view_date, class_id AS first_class_id,
        is_trailer AS began_with_trailer,
        quality_grade, review_avg, level_id, n_lessons, trailer_duration
    FROM video_views LEFT JOIN classes USING (class_id)
    WHERE uid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY uid ORDER BY view_date NULLS LAST, class_id NULLS LAST, is_trailer DESC NULLS LAST
    ) = 1"""

COURSE_PROFILES = f"""
    WITH {OFFER_COHORT},
    taken AS (
        SELECT uid AS user_uid, class_id, count(DISTINCT lesson_id) AS lessons
        FROM video_views WHERE class_id IS NOT NULL GROUP BY ALL
    ),
    profiles AS (
        SELECT user_uid, count(*) AS classes_watched,
            avg(lessons / n_lessons) FILTER (n_lessons > 0) AS lesson_completion,
            avg(review_avg) AS review_mean, avg(quality_grade) AS quality_mean,
            avg(level_id) AS level_mean,
            coalesce(bool_or(is_top_teacher), false)::INT AS watched_top_teacher
        FROM taken LEFT JOIN classes USING (class_id) GROUP BY user_uid
    )
    SELECT * FROM (SELECT user_uid, success FROM cohort) LEFT JOIN profiles USING (user_uid)"""


def _profile_by_outcome_sql(users_query: str, metrics: list[str]) -> str:
    values = ", ".join(f"{metric}::DOUBLE" for metric in metrics)
    return f"""
    SELECT success, metric, count(*) AS user_count, avg(x) AS mean_value, median(x) AS median_value
    FROM (SELECT success, unnest({metrics}) AS metric, unnest([{values}]) AS x FROM ({users_query}))
    WHERE x IS NOT NULL GROUP BY ALL"""


COURSE_HABITS_BY_OUTCOME = _profile_by_outcome_sql(
    COURSE_PROFILES,
    ["classes_watched", "lesson_completion", "review_mean", "quality_mean"],
)

FIRST_COURSE_BY_OUTCOME = _profile_by_outcome_sql(
    f"WITH {OFFER_COHORT} SELECT * FROM cohort JOIN ({FIRST_COURSE}) ON uid = user_uid",
    [
        "began_with_trailer",
        "quality_grade",
        "review_avg",
        "level_id",
        "n_lessons",
        "trailer_duration",
    ],
)

VIEWS_BY_FRACTION_WATCHED = """
    SELECT uid, class_id, lesson_id, view_date, category, subcategory, has_non_english_content,
        seconds_watched / nullif(video_duration, 0) AS fraction_watched,
        rank() OVER (ORDER BY fraction_watched DESC NULLS LAST) AS fraction_rank
    FROM video_views LEFT JOIN classes USING (class_id)"""
