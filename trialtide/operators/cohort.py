"""Build a cohort with one labelled trial per user from subscription starts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.domain import (
    ANNUAL_PLAN_MONTHS,
    LABEL,
    OFFER,
    OFFERS,
    TRIAL_LENGTH,
    TRIAL_LENGTHS,
    USER,
)
from trialtide.functions.numeric import flag
from trialtide.operators.frames import filter_by, last_per_key
from trialtide.operators.joins import attach_features

# The offer's name and the trial's length in days sometimes disagree; either can define a cohort.
_ELIGIBLE_TRIAL_LENGTHS = {OFFER: OFFERS, TRIAL_LENGTH: TRIAL_LENGTHS}


def filter_eligible_trials(
    starts: DataFrame, by: str = OFFER, keep_upgraded: bool = False
) -> DataFrame:
    """Keep one-week and one-month trials of a standard, individual annual plan.

    Rows with a null in any filtered column are dropped.
    `by` names the trial length column: `trial_length_offer` or `trial_length_days`.
    """
    standard_trials = starts.filter(
        (F.col("plan_length") == ANNUAL_PLAN_MONTHS)
        & F.col("had_trial")
        & ~F.col("is_team")
        & ~F.col("is_scholarship")
        & ~F.col("is_direct_to_paid")
    )
    if not keep_upgraded:
        standard_trials = standard_trials.filter(~F.col("was_upgraded"))
    return filter_by(standard_trials, by, _ELIGIBLE_TRIAL_LENGTHS[by])


def get_latest_starts(starts: DataFrame) -> DataFrame:
    """Return each user's latest subscription start, breaking ties by highest id.

    Rows with a null user or `create_time` are dropped.
    """
    valid_starts = starts.filter(F.isnotnull(USER) & F.isnotnull("create_time"))
    return last_per_key(valid_starts, [USER], ["create_time", "id"])


def label_conversion(starts: DataFrame) -> DataFrame:
    """Add `success`: 1 for a first payment that was not refunded. Drop its source columns to avoid label leakage."""
    is_converted = F.isnotnull("first_payment_time") & ~F.col("is_refunded").eqNullSafe(
        True
    )
    return starts.withColumn(LABEL, flag(is_converted)).drop(
        "first_payment_time", "is_refunded"
    )


def flag_trial_cancel(starts: DataFrame) -> DataFrame:
    """Add `cancelled`: 1 if the user cancelled at or before the end of the trial."""
    cancelled_in_trial = F.col("cancellation_time") <= F.col("original_trial_end")
    return starts.withColumn("cancelled", flag(cancelled_in_trial))


def has_conflicting_outcome() -> Column:
    """Return whether a user cancelled during the trial but is still recorded as paying."""
    return (F.col("cancelled") == 1) & (F.col(LABEL) == 1)


def drop_conflicting_outcomes(users: DataFrame) -> DataFrame:
    """Remove users whose cancellation and payment contradict each other."""
    return users.filter(~has_conflicting_outcome())


def select_cohort(
    starts: DataFrame, by: str = OFFER, keep_upgraded: bool = False
) -> DataFrame:
    """Return each user's latest eligible subscription start, with `success` and `cancelled` flags.

    The eligibility filter runs before deduplication, so a later ineligible start cannot replace an eligible one.
    """
    eligible_trials = filter_eligible_trials(starts, by, keep_upgraded)
    return get_latest_starts(flag_trial_cancel(label_conversion(eligible_trials)))


def with_signup_details(
    users: DataFrame, signups: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join `columns` from the signup table, which may have duplicate or missing rows for a user."""
    return attach_features(users, signups.select(USER, *columns).dropDuplicates([USER]))
