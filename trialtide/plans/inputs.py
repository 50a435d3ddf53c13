"""Input loaders shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialtide.domain import OFFER, USER
from trialtide.operators.activity import (
    union_community_events,
    aggregate_trial_activity,
)
from trialtide.operators.cohort import select_cohort
from trialtide.operators.watch import watch_matrix
from trialtide.sources.warehouse import Warehouse


def load_cohort(tables: Warehouse, by: str = OFFER) -> DataFrame:
    """Load each user's latest eligible trial with its outcome labels."""
    return select_cohort(tables["trial_starts"], by)


def load_subscribers(tables: Warehouse) -> DataFrame:
    """Load the distinct non-null user IDs in `trial_starts`, regardless of eligibility."""
    return tables["trial_starts"].filter(F.isnotnull(USER)).select(USER).distinct()


def load_daily_watch(tables: Warehouse, keep: Sequence[str] = ()) -> DataFrame:
    """Load every cohort user's watch time for each calendar day of the trial."""
    return watch_matrix(load_cohort(tables), tables["video_views"], keep)


def load_trial_activity(tables: Warehouse, cohort: DataFrame) -> DataFrame:
    """Aggregate in-trial community activity per cohort user, omitting users with no activity."""
    events = union_community_events(
        comments=tables["user_comments"],
        discussions=tables["discussions"],
        follows=tables["user_follows"],
        projects=tables["projects"],
        reviews=tables["reviews"],
    )
    return aggregate_trial_activity(cohort, events)
