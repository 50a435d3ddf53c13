"""SQL implementations of the data cleaning and feature engineering stages."""

from trialtide.operators.features import FIXED_FEATURES
from trialtide.plans.courses_sql import SUBCATEGORY_SHARE
from trialtide.plans.inputs_sql import DAYS_COHORT, ELAPSED_VIEWS, edge_day_sums

_CLEANED = f"""{DAYS_COHORT}, {ELAPSED_VIEWS},
    shares AS ({SUBCATEGORY_SHARE}),
    viewers AS (
        SELECT user_uid, create_time, is_active, trial_length_days, sub_utm_channel, success,
            {edge_day_sums("trial_length_days - 1")}
        FROM elapsed_views WHERE user_uid IN (SELECT uid FROM shares)
        GROUP BY user_uid, create_time, is_active, trial_length_days, sub_utm_channel, success
    ),
    countries AS (
        SELECT DISTINCT user_uid,
            if(signup_country_name = 'United States', 1, 0) AS country_us,
            if(signup_country_name = 'United Kingdom', 1, 0) AS country_uk,
            if(signup_country_name = 'Canada', 1, 0) AS country_ca,
            if(signup_country_name = 'India', 1, 0) AS country_in
        FROM subs_meta
    ),
    cleaned AS (SELECT * FROM viewers LEFT JOIN countries USING (user_uid))"""

_FEATURES = f"""{_CLEANED},
    features AS (
        SELECT user_uid, unnest({list(FIXED_FEATURES)}) AS feature, success,
            unnest([{", ".join(f"coalesce({name}, 0)::DOUBLE" for name in FIXED_FEATURES)}])
                AS feature_value
        FROM cleaned
        UNION ALL
        SELECT user_uid, 'channel=' || channel, success, if(channel = sub_utm_channel, 1, 0)
        FROM (SELECT *, unnest(list(DISTINCT sub_utm_channel) OVER ()) AS channel FROM cleaned)
        WHERE channel IS NOT NULL
        UNION ALL
        SELECT user_uid, 'subcategory=' || subject, success, coalesce(watch_share, 0)
        FROM (SELECT *, unnest((SELECT list(DISTINCT subcategory) FROM classes)) AS subject FROM cleaned)
        LEFT JOIN shares ON uid = user_uid AND subcategory = subject
        WHERE subject IS NOT NULL
    )"""

CLEANED_DATASET = f"WITH {_CLEANED} SELECT * FROM cleaned"

FEATURE_SET = f"WITH {_FEATURES} SELECT * FROM features"

ALIGNED_SCORING_FEATURES = f"""
    WITH {_FEATURES},
    dated AS (
        SELECT * FROM features JOIN (
            SELECT user_uid, max(create_time::DATE) OVER () - create_time::DATE < 14 AS is_new
            FROM cleaned
        ) USING (user_uid)
    ),
    frozen AS (
        SELECT feature, (row_number() OVER (ORDER BY feature) - 1)::INT AS feature_no
        FROM dated GROUP BY feature
        HAVING NOT starts_with(feature, 'channel=') OR bool_or(NOT is_new AND feature_value = 1)
    )
    SELECT user_uid, feature_no, feature, feature_value
    FROM dated JOIN frozen USING (feature) WHERE is_new"""
