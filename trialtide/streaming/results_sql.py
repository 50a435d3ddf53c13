"""Batch SQL queries that define the expected final output of the streaming jobs."""

from trialtide.plans.inputs_sql import (
    CALENDAR_VIEWS,
    DAYS_COHORT,
    OFFER_COHORT,
    WATCH_DAYS,
)

DAILY_VISIT_SIGNUPS = """
    SELECT visit_date::DATE AS visit_day, platform, count(*) AS visit_count,
        count(*) FILTER (has_signup) AS signups, signups / nullif(count(has_signup), 0) AS signup_rate
    FROM visits WHERE visit_date IS NOT NULL AND platform IS NOT NULL GROUP BY visit_day, platform"""

LATEST_STARTS = f"""
    WITH {DAYS_COHORT}
    SELECT user_uid, id AS start_id, create_time, trial_length_days, sub_utm_channel, success FROM cohort"""

WATCHED_DAYS = f"WITH {OFFER_COHORT}, {WATCH_DAYS} SELECT * FROM watched"

WATCH_MILESTONES = f"""
    WITH {OFFER_COHORT}, {CALENDAR_VIEWS},
    so_far AS (
        SELECT user_uid, through, count(DISTINCT lesson_id) AS lessons, sum(seconds_watched) AS watched
        FROM (
            SELECT *, unnest(range(trial_day, 31))::INT AS through FROM calendar_views WHERE trial_day >= 1
        ) GROUP BY ALL
    )
    SELECT user_uid, min(through) FILTER (lessons >= 3 AND through <= 3) AS three_videos_day,
        min(through) FILTER (watched >= 3600) AS sixty_minutes_day
    FROM so_far GROUP BY user_uid HAVING coalesce(three_videos_day, sixty_minutes_day) IS NOT NULL"""

IN_TRIAL_POSTS = """
    SELECT DISTINCT s.id AS start_id, d.id AS post_id, user_uid, d.create_time AS post_time, score
    FROM trial_starts s JOIN discussions d
        ON user_id = user_uid AND d.create_time > s.create_time AND d.create_time < original_trial_end"""
