"""Reference SQL implementation of the cohort job."""

from trialtide.plans.inputs_sql import OFFER_COHORT

TRIAL_COHORT = f"""
    WITH {OFFER_COHORT}
    SELECT user_uid, id AS start_id, create_time, trial_length_offer, success, cancelled,
        success = 1 AND cancelled = 1 AS is_contradiction,
        floor((epoch_us(cancellation_time) - epoch_us(create_time)) / 86400e6)::INT AS days_to_cancel
    FROM cohort"""
