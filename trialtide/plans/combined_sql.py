"""The combined table and the attribute encodings in plain SQL."""

from trialtide.plans.combined import CODED_ATTRIBUTES, SIGNUP_ATTRIBUTES
from trialtide.plans.inputs_sql import (
    ACTIVITY,
    DAY_PIVOT,
    ENRICHED_COHORT,
    OFFER_COHORT,
    WATCH_DAYS,
)

_LOOKUPS = " UNION ALL ".join(f"""
    SELECT '{name}' AS attribute_name, {name} AS attribute_value,
        (row_number() OVER (ORDER BY {name}) - 1)::INT AS code, count(*) AS volume
    FROM {"described" if name in SIGNUP_ATTRIBUTES else "eligible"}
    WHERE {name} IS NOT NULL GROUP BY {name}""" for name in CODED_ATTRIBUTES)

_CODES = ", ".join(f"""
    coalesce((SELECT code FROM lookups WHERE attribute_name = '{name}' AND attribute_value = {name}), -1)
        AS {name}_code""" for name in CODED_ATTRIBUTES)

CATEGORY_LOOKUPS = f"WITH {OFFER_COHORT}, {ENRICHED_COHORT} {_LOOKUPS}"

COMBINED_TABLE = f"""
    WITH {OFFER_COHORT}, {ENRICHED_COHORT}, {WATCH_DAYS}, {ACTIVITY},
    lookups AS ({_LOOKUPS}),
    coded AS (
        SELECT user_uid, create_time, original_trial_end, cancellation_time, success, cancelled,
            {_CODES}
        FROM described
    )
    SELECT * EXCLUDE (engaged)
    FROM coded
    JOIN (SELECT user_uid, {DAY_PIVOT} FROM days GROUP BY user_uid) USING (user_uid)
    JOIN activity USING (user_uid)"""

_DUMMIES = " UNION ALL ".join(f"""
    SELECT user_uid, '{name}' AS prefix, {name} AS own,
        (SELECT list(DISTINCT {name} ORDER BY {name})[2:] FROM described WHERE {name} IS NOT NULL)
            AS choices
    FROM described""" for name in ("payment_provider", "payment_ux", "signup_platform"))

SIGNUP_ATTRIBUTE_FLAGS = f"""
    WITH {OFFER_COHORT}, {ENRICHED_COHORT},
    grouped AS (
        SELECT user_uid, 'channel' AS prefix, sub_utm_channel AS own,
            ['Video Influencer', 'Paid Search (Brand)', 'Paid Search (Non-brand)', 'Organic Search',
                'Direct', 'rest'] AS choices
        FROM described
        UNION ALL
        SELECT user_uid, 'country',
            if(signup_country_name IN
                ('Spain', 'France', 'Germany', 'Italy', 'Portugal', 'Denmark', 'Netherlands'),
                'Western Europe', nullif(signup_country_name, 'Western Europe')),
            ['United States', 'United Kingdom', 'Canada', 'India', 'Western Europe', 'rest']
        FROM described
    ),
    attributes AS (
        {_DUMMIES}
        UNION ALL
        SELECT user_uid, prefix, if(list_contains(choices, own), own, 'rest'), choices FROM grouped
    )
    SELECT user_uid, prefix || '=' || choice AS feature, (own IS NOT DISTINCT FROM choice)::INT AS flag
    FROM (SELECT *, unnest(choices) AS choice FROM attributes)"""
