"""Plain SQL implementations of the viewing jobs."""

from trialtide.plans.inputs_sql import (
    OFFER_FILTER,
    DAY_PIVOT,
    DAYS_COHORT,
    EARLY_INDICATORS,
    ELAPSED_VIEWS,
    OFFER_COHORT,
    STANDARD_TRIAL_FILTER,
    WATCH_BUCKET,
    WATCH_DAYS,
    build_cohort_ctes,
    edge_day_sums,
)

DAILY_WATCH = f"""
    WITH {DAYS_COHORT}, {ELAPSED_VIEWS}
    SELECT user_uid, trial_day, coalesce(sum(seconds_watched), 0) AS watch_seconds,
        coalesce(sum(video_duration), 0) AS video_seconds
    FROM elapsed_views GROUP BY ALL"""

CUMULATIVE_WATCH = f"""
    WITH {OFFER_COHORT}, {WATCH_DAYS}
    SELECT user_uid, trial_day, watch_seconds, cumulative_seconds FROM days"""

WATCH_MATRIX = f"""
    WITH {build_cohort_ctes(f"{STANDARD_TRIAL_FILTER} AND {OFFER_FILTER}")}, {WATCH_DAYS}
    SELECT user_uid, {DAY_PIVOT}
    FROM days WHERE user_uid IN (SELECT user_uid FROM watched) GROUP BY user_uid"""

OFFER_EDGE_DAYS = f"""{build_cohort_ctes(OFFER_FILTER)}, {ELAPSED_VIEWS},
    edges AS (
        SELECT user_uid, trial_length_offer, success,
            {edge_day_sums("if(trial_length_offer = 'One Week', 7, 30)")}
        FROM elapsed_views GROUP BY user_uid, trial_length_offer, success
    )"""

EDGE_DAY_WATCH = f"""
    WITH {OFFER_EDGE_DAYS}
    SELECT * EXCLUDE (success),
        (watch_day_1 + watch_day_2 + watch_day_3) / 3 AS mean_first_3_days,
        (watch_day_m3 + watch_day_m2 + watch_day_m1) / 3 AS mean_last_3_days
    FROM edges"""

SURROGATE_KPIS = f"""
    WITH {OFFER_COHORT}, {EARLY_INDICATORS}
    SELECT * EXCLUDE (trial_length_offer) FROM signs"""

WATCH_BUCKET_FLAGS = f"""
    WITH {OFFER_COHORT}, {WATCH_DAYS}
    SELECT user_uid, trial_day AS horizon_days, cumulative_seconds,
        (bucket = '0')::INT AS minutes_0, (bucket = '0-1')::INT AS minutes_0_1,
        (bucket = '1-5')::INT AS minutes_1_5, (bucket = '5-15')::INT AS minutes_5_15,
        (bucket = '15-30')::INT AS minutes_15_30, (bucket = '30-60')::INT AS minutes_30_60,
        (bucket = '60-120')::INT AS minutes_60_120, (bucket = '120+')::INT AS minutes_120_up
    FROM (SELECT *, {WATCH_BUCKET} AS bucket FROM days WHERE trial_day IN (1, 3, 7, 30))"""

SCALED_WATCH_DAYS = f"""
    WITH {OFFER_COHORT}, {WATCH_DAYS},
    fitted AS (
        SELECT trial_day, avg(watch_seconds) AS mean, stddev_pop(watch_seconds) AS deviation,
            min(watch_seconds) AS low, max(watch_seconds) AS high
        FROM days GROUP BY trial_day
    )
    SELECT user_uid, trial_day, watch_seconds,
        if(low = high, 0, (watch_seconds - mean) / deviation) AS z_score,
        if(low = high, 0, (watch_seconds - low) / (high - low)) AS min_max
    FROM days JOIN fitted USING (trial_day)"""
