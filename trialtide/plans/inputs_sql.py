"""Common table expressions shared by the jobs' SQL implementations (DuckDB dialect)."""

from trialtide.domain import TRIAL_DAYS

STANDARD_TRIAL_FILTER = """
    plan_length = 12 AND had_trial AND NOT is_team AND NOT is_scholarship AND NOT is_direct_to_paid"""
OFFER_FILTER = "trial_length_offer IN ('One Week', 'One Month')"
TRIAL_DAYS_FILTER = "trial_length_days IN (7, 31)"
SUCCESS = "(first_payment_time IS NOT NULL AND is_refunded IS NOT TRUE)::INT"


def build_cohort_ctes(condition: str) -> str:
    """Build the `eligible` (trial starts matching `condition`) and `cohort` (latest per user) CTEs."""
    return f"""
    eligible AS (
        SELECT *, {SUCCESS} AS success,
            coalesce(cancellation_time <= original_trial_end, false)::INT AS cancelled
        FROM trial_starts
        WHERE user_uid IS NOT NULL AND create_time IS NOT NULL AND {condition}
    ),
    cohort AS (
        SELECT * FROM eligible
        QUALIFY row_number() OVER (PARTITION BY user_uid ORDER BY create_time DESC, id DESC) = 1
    )"""


OFFER_COHORT = build_cohort_ctes(
    f"{STANDARD_TRIAL_FILTER} AND NOT was_upgraded AND {OFFER_FILTER}"
)
DAYS_COHORT = build_cohort_ctes(
    f"{STANDARD_TRIAL_FILTER} AND NOT was_upgraded AND {TRIAL_DAYS_FILTER}"
)

ENRICHED_COHORT = """
    described AS (
        SELECT * FROM cohort LEFT JOIN (SELECT DISTINCT * FROM subs_meta) USING (user_uid)
    )"""

CALENDAR_VIEWS = """
    calendar_views AS (
        SELECT c.user_uid, v.lesson_id, v.seconds_watched,
            (v.view_date::DATE - c.create_time::DATE + 1)::INT AS trial_day,
            v.view_date::DATE < c.original_trial_end::DATE AS before_end
        FROM cohort c JOIN video_views v ON v.uid = c.user_uid
    )"""

# One row per cohort user and calendar day.
WATCH_DAYS = f"""{CALENDAR_VIEWS},
    watched AS (
        SELECT user_uid, trial_day, count(*) AS view_count,
            coalesce(sum(seconds_watched), 0) AS watch_seconds
        FROM calendar_views WHERE before_end AND trial_day BETWEEN 1 AND 31 GROUP BY ALL
    ),
    days AS (
        SELECT user_uid, trial_length_offer, success, cancelled, trial_day,
            coalesce(w.watch_seconds, 0) AS watch_seconds,
            sum(coalesce(w.watch_seconds, 0)) OVER (PARTITION BY user_uid ORDER BY trial_day)
                AS cumulative_seconds
        FROM (SELECT *, unnest(range(1, 32))::INT AS trial_day FROM cohort)
        LEFT JOIN watched w USING (user_uid, trial_day)
    )"""

DAY_PIVOT = ", ".join(
    f"sum(watch_seconds) FILTER (trial_day = {day}) AS day_{day}" for day in TRIAL_DAYS
)

ELAPSED_VIEWS = """
    elapsed_views AS (
        SELECT c.*, v.seconds_watched, v.video_duration,
            floor((epoch_us(v.view_date) - epoch_us(c.create_time)) / 86400e6)::INT AS trial_day
        FROM cohort c JOIN video_views v ON v.uid = c.user_uid
        WHERE trial_day BETWEEN 1 AND 30
    )"""


def edge_day_sums(last_day: str) -> str:
    """Build the watch time and video duration sums over `elapsed_views` for each of the first and last three days."""
    days = {
        "1": 1,
        "2": 2,
        "3": 3,
        "m3": f"{last_day} - 2",
        "m2": f"{last_day} - 1",
        "m1": last_day,
    }
    return ", ".join(
        f"coalesce(sum({measure}) FILTER (trial_day = {day}), 0) AS {prefix}_day_{suffix}"
        for prefix, measure in (
            ("watch", "seconds_watched"),
            ("length", "video_duration"),
        )
        for suffix, day in days.items()
    )


WATCH_BUCKET = """
    CASE WHEN cumulative_seconds = 0 THEN '0' WHEN cumulative_seconds < 60 THEN '0-1'
        WHEN cumulative_seconds < 300 THEN '1-5' WHEN cumulative_seconds < 900 THEN '5-15'
        WHEN cumulative_seconds < 1800 THEN '15-30' WHEN cumulative_seconds < 3600 THEN '30-60'
        WHEN cumulative_seconds < 7200 THEN '60-120' ELSE '120+' END"""

EARLY_INDICATORS = f"""{CALENDAR_VIEWS},
    signs AS (
        SELECT user_uid, trial_length_offer, success,
            count(DISTINCT lesson_id) FILTER (trial_day BETWEEN 1 AND 3) AS lessons_3_days,
            coalesce(sum(seconds_watched) FILTER (trial_day BETWEEN 1 AND 30), 0) AS seconds_30_days,
            (lessons_3_days >= 3)::INT AS three_in_three,
            (seconds_30_days >= 3600)::INT AS sixty_in_thirty
        FROM cohort LEFT JOIN calendar_views USING (user_uid)
        GROUP BY user_uid, trial_length_offer, success
    )"""


def _trial_activity_join_sql(
    table: str, user_col: str, time_expr: str, aggregates: str
) -> str:
    return f"""
        LEFT JOIN (
            SELECT c.user_uid, {aggregates}
            FROM cohort c JOIN {table} e
                ON e.{user_col} = c.user_uid AND {time_expr} > c.create_time AND {time_expr} < c.original_trial_end
            GROUP BY c.user_uid
        ) USING (user_uid)"""


def _volume_and_score_sql(prefix: str, score_col: str) -> str:
    return f"count(*) AS {prefix}_volume, coalesce(sum({score_col}), 0)::BIGINT AS {prefix}_score"


_ACTIVITY_LOGS = (
    (
        "user_comments",
        "user_id",
        "e.create_time::DATE",
        _volume_and_score_sql("comment", "score"),
    ),
    (
        "discussions",
        "user_id",
        "e.create_time",
        _volume_and_score_sql("discussion", "score"),
    ),
    (
        "user_follows",
        "follower_uid",
        "e.follow_time",
        "count(target_uid) AS follow_volume",
    ),
    ("projects", "uid", "e.create_time", _volume_and_score_sql("projects", "num_up")),
    (
        "reviews",
        "uid",
        "e.create_time",
        "count(*) AS review_volume, avg(rating) AS rating_avg",
    ),
)

ACTIVITY = f"""
    activity AS (
        SELECT *, coalesce(greatest(comment_volume, discussion_volume, follow_volume,
            projects_volume, review_volume) > 0, false)::INT AS engaged
        FROM (SELECT user_uid FROM cohort) {"".join(_trial_activity_join_sql(*log) for log in _ACTIVITY_LOGS)}
    )"""

CONVERSION_AGGREGATES = "count(*) AS trials, sum(success)::BIGINT AS conversions, avg(success) AS conversion_rate"
