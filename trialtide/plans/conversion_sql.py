"""The conversion reports in plain SQL."""

from trialtide.operators.activity import ACTIVITY_COLUMNS
from trialtide.plans.courses_sql import CATEGORY_COURSE_COUNTS
from trialtide.plans.inputs_sql import (
    ACTIVITY,
    OFFER_FILTER,
    ENRICHED_COHORT,
    EARLY_INDICATORS,
    OFFER_COHORT,
    STANDARD_TRIAL_FILTER,
    CONVERSION_AGGREGATES,
    SUCCESS,
    WATCH_BUCKET,
    WATCH_DAYS,
)
from trialtide.plans.viewing_sql import OFFER_EDGE_DAYS

CONVERSION_BY_DIMENSION = f"""
    WITH {OFFER_COHORT}, {ENRICHED_COHORT},
    cells AS (
        SELECT success,
            unnest(['overall', 'trial_length_offer', 'sub_utm_channel', 'payment_provider',
                'signup_country_name', 'signup_platform']) AS dimension_name,
            unnest(['all', trial_length_offer, sub_utm_channel, payment_provider,
                signup_country_name, signup_platform]) AS dimension_value
        FROM described
    )
    SELECT dimension_name, dimension_value, count(*) AS trials, sum(success)::BIGINT AS conversions,
        sum(1 - success)::BIGINT AS non_conversions, avg(success) AS conversion_rate
    FROM cells WHERE dimension_value IS NOT NULL GROUP BY ALL"""

OUTCOME_CROSSTAB = f"""
    WITH {OFFER_COHORT}
    SELECT sub_utm_channel, count(*) FILTER (success = 0) AS "success=0",
        count(*) FILTER (success = 1) AS "success=1"
    FROM cohort WHERE sub_utm_channel IS NOT NULL GROUP BY ALL"""

CONVERSION_FUNNEL = f"""
    WITH {OFFER_COHORT}, {ACTIVITY},
    members AS (
        SELECT success, unnest(CASE WHEN cancelled = 1 THEN ['all', 'cancelled']
            WHEN engaged = 1 THEN ['all', 'not_cancelled', 'not_cancelled_engaged']
            ELSE ['all', 'not_cancelled', 'not_cancelled_unengaged'] END) AS stage
        FROM cohort JOIN activity USING (user_uid)
    )
    SELECT stage, count(success) AS trials, coalesce(sum(success), 0)::BIGINT AS conversions,
        avg(success) AS conversion_rate
    FROM (
        SELECT unnest(['all', 'cancelled', 'not_cancelled', 'not_cancelled_engaged',
            'not_cancelled_unengaged']) AS stage
    ) LEFT JOIN members USING (stage) GROUP BY stage"""

WATCH_THRESHOLD_SWEEP = f"""
    WITH {OFFER_COHORT}, {WATCH_DAYS},
    sides AS (
        SELECT success, cumulative_seconds AS x, unnest(range(0, 301, 10))::INT AS threshold_seconds
        FROM days WHERE trial_day = 14 AND cancelled = 0
    )
    SELECT threshold_seconds,
        count(*) FILTER (x <= threshold_seconds) AS below_trials,
        avg(success) FILTER (x <= threshold_seconds) AS below_rate,
        count(*) FILTER (x > threshold_seconds) AS above_trials,
        avg(success) FILTER (x > threshold_seconds) AS above_rate
    FROM (SELECT unnest(range(0, 301, 10))::INT AS threshold_seconds)
    LEFT JOIN sides USING (threshold_seconds) GROUP BY threshold_seconds"""

CONVERSION_BY_WATCH_BUCKET = f"""
    WITH {OFFER_COHORT}, {WATCH_DAYS}
    SELECT trial_length_offer, trial_day AS horizon_days, {WATCH_BUCKET} AS watch_bucket, {CONVERSION_AGGREGATES}
    FROM days WHERE trial_day <= 30 GROUP BY ALL"""

BUCKET_CORRELATION_BY_DAY = f"""
    WITH {OFFER_COHORT}, {WATCH_DAYS},
    buckets AS (
        SELECT trial_day AS horizon_days, {WATCH_BUCKET} AS bucket, avg(success) AS rate
        FROM days WHERE trial_day <= 30 GROUP BY ALL
    )
    SELECT horizon_days, count(rate) AS bucket_count,
        if(count(DISTINCT bound) > 1 AND count(DISTINCT rate) > 1, corr(bound, rate), NULL)
            AS correlation
    FROM (SELECT unnest(range(1, 31))::INT AS horizon_days)
    LEFT JOIN (SELECT *, regexp_extract(bucket, '[0-9]+')::INT AS bound FROM buckets) USING (horizon_days)
    GROUP BY horizon_days"""

DAILY_WATCH_BY_OUTCOME = f"""
    WITH {OFFER_COHORT}, {WATCH_DAYS}
    SELECT success, trial_day, count(*) AS user_count, avg(watch_seconds) AS mean_seconds
    FROM days GROUP BY ALL"""

EDGE_DAY_WATCH_BY_OUTCOME = f"""
    WITH {OFFER_EDGE_DAYS}
    SELECT trial_length_offer, success, trial_day, count(*) AS user_count, avg(x) AS mean_seconds
    FROM (
        SELECT *, unnest([1, 2, 3, -3, -2, -1]) AS trial_day,
            unnest([watch_day_1, watch_day_2, watch_day_3, watch_day_m3, watch_day_m2, watch_day_m1])
                AS x
        FROM edges
    ) GROUP BY ALL"""

CONVERSION_BY_PREFERRED_CATEGORY = f"""
    WITH {OFFER_COHORT}
    SELECT grain, group_name, {CONVERSION_AGGREGATES}
    FROM cohort JOIN ({CATEGORY_COURSE_COUNTS}) ON uid = user_uid WHERE is_preferred GROUP BY ALL"""

TOP_REFERRAL_SOURCES = f"""
    SELECT referral_source,
        row_number() OVER (ORDER BY count(*) DESC, referral_source)::INT AS source_rank,
        count(*) AS trials, avg({SUCCESS}) AS conversion_rate, stddev_samp({SUCCESS}) AS rate_std,
        conversion_rate - rate_std / 2 AS band_low, conversion_rate + rate_std / 2 AS band_high
    FROM trial_starts WHERE {STANDARD_TRIAL_FILTER} AND {OFFER_FILTER} AND referral_source IS NOT NULL
    GROUP BY referral_source QUALIFY source_rank <= 20"""

SURROGATE_KPI_ACCURACY = f"""
    WITH {OFFER_COHORT}, {EARLY_INDICATORS}
    SELECT trial_length_offer, kpi,
        count(*) FILTER (flagged = 1 AND success = 1) AS tp,
        count(*) FILTER (flagged = 1 AND success = 0) AS fp,
        count(*) FILTER (flagged = 0 AND success = 1) AS fn,
        count(*) FILTER (flagged = 0 AND success = 0) AS tn,
        coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
        (tp + tn) / count(*) AS accuracy
    FROM (
        SELECT *, unnest(['three_in_three', 'sixty_in_thirty']) AS kpi,
            unnest([three_in_three, sixty_in_thirty]) AS flagged
        FROM signs
    ) GROUP BY trial_length_offer, kpi"""

_VARIABLES = ["success", "cancelled", "total_watch", *ACTIVITY_COLUMNS]

FEATURE_CORRELATION_MATRIX = f"""
    WITH {OFFER_COHORT}, {WATCH_DAYS}, {ACTIVITY},
    cells AS (
        SELECT user_uid, unnest({_VARIABLES}) AS name,
            unnest([{", ".join(f"{name}::DOUBLE" for name in _VARIABLES)}]) AS x
        FROM (SELECT *, cumulative_seconds AS total_watch FROM days WHERE trial_day = 31)
        JOIN activity USING (user_uid)
    ),
    pairs AS (
        SELECT a.name AS variable_a, b.name AS variable_b, count(*) AS users,
            if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), round(corr(a.x, b.x), 2), NULL)
                AS correlation
        FROM cells a JOIN cells b USING (user_uid)
        WHERE a.x IS NOT NULL AND b.x IS NOT NULL GROUP BY a.name, b.name
    )
    SELECT variable_a, variable_b, coalesce(users, 0) AS pair_count, correlation
    FROM (SELECT *, unnest({_VARIABLES}) AS variable_b FROM (SELECT unnest({_VARIABLES}) AS variable_a))
    LEFT JOIN pairs USING (variable_a, variable_b)"""

WATCH_TIME_HISTOGRAM = f"""
    WITH {OFFER_COHORT}, {WATCH_DAYS},
    totals AS (
        SELECT success, cumulative_seconds AS x, min(x) OVER () AS lo, max(x) OVER () AS hi
        FROM days WHERE trial_day = 31
    ),
    binned AS (
        SELECT success, if(hi = lo, 0, least(floor(40 * (x - lo) / (hi - lo)), 39))::INT AS bin_no
        FROM totals
    )
    SELECT bin_no, lo + bin_no * (hi - lo) / 40 AS bin_low,
        lo + (bin_no + 1) * (hi - lo) / 40 AS bin_high,
        count(*) FILTER (success = 1) AS conversions, count(*) FILTER (success = 0) AS non_conversions
    FROM (SELECT *, unnest(range(40))::INT AS bin_no FROM (SELECT DISTINCT lo, hi FROM totals))
    LEFT JOIN binned USING (bin_no) GROUP BY ALL"""

CANCELLATION_TIMING = f"""
    WITH {OFFER_COHORT}
    SELECT trial_length_offer,
        floor((epoch_us(cancellation_time) - epoch_us(create_time)) / 86400e6)::INT AS days_to_cancel,
        count(first_payment_time) AS paid, count(first_payment_time) FILTER (is_refunded) AS refunded,
        {CONVERSION_AGGREGATES}
    FROM cohort WHERE cancellation_time IS NOT NULL GROUP BY ALL"""
