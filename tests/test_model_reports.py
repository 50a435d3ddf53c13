"""Test model reports by trial length and shared training behaviour on synthetic data with a known signal."""

import random
from datetime import datetime

import numpy as np
import pytest

from tests.made_up_tables import start, write_warehouse
from tests.support import to_sorted_pandas, rows
from trialtide.operators.sampling import mark_holdout
from trialtide.plans import outreach

USERS = range(1, 401)
TEACHER = 9999
SIGNUP = datetime(2024, 1, 1)
FOREST_GRID = {"n_trees": (4, 8), "max_depth": (3,), "min_leaf": (2,)}
BOOSTED_GRID = {"n_trees": (1, 3), "max_depth": (1,), "learning_rate": (0.3,)}
STAGES = {
    "trees": FOREST_GRID,
    "depth": {"n_trees": (8,), "max_depth": (0, 3), "min_leaf": (2,)},
}


def write_warehouse_with_signal(
    output_dir, flipped_label_users=(), trial_lengths=(7, 31)
):
    """Write a warehouse where users with even IDs convert, follow a teacher and tend to watch more on day 2."""
    rng = random.Random(0)

    def make_trial_start(user):
        payment_time = (
            SIGNUP if (user % 2 == 0) != (user in flipped_label_users) else None
        )
        trial_days = trial_lengths[user // 2 % len(trial_lengths)]
        return start(
            user,
            user,
            SIGNUP,
            trial_days,
            first_payment_time=payment_time,
            payment_ux="web",
            sub_utm_channel="Direct",
        )

    def make_view(user, day):
        seconds = rng.uniform(0, 1000) + 700 * (day == 3 and user % 2 == 0)
        return {
            "uid": user,
            "class_id": 1,
            "view_date": SIGNUP.replace(day=day),
            "seconds_watched": seconds,
        }

    return write_warehouse(
        output_dir,
        trial_starts=list(map(make_trial_start, USERS)),
        video_views=[make_view(user, day) for user in USERS for day in (2, 3)],
        classes=[{"class_id": 1, "subcategory": "Drawing"}],
        user_follows=[
            {"follower_uid": user, "target_uid": TEACHER} for user in USERS[1::2]
        ],
        reviews=[{"review_id": 1, "uid": 2}] * 2,
    )


@pytest.fixture(scope="module")
def reports(tmp_path_factory):
    return tmp_path_factory.mktemp("reports")


def test_offer_without_training_users_falls_back_to_overall_training_rate(
    spark, tmp_path, caplog
):
    is_holdout = dict(rows(mark_holdout(spark.range(20).toDF("user_uid"), 0.2)))
    payment_times = {user: SIGNUP if user % 3 == 0 else None for user in is_holdout}
    starts = [
        start(
            user,
            user,
            SIGNUP,
            31 if is_holdout[user] else 7,
            first_payment_time=payment_times[user],
        )
        for user in is_holdout
    ]
    scores = to_sorted_pandas(
        outreach.rule_and_model_scores(
            spark, write_warehouse(tmp_path, trial_starts=starts)
        )
    )
    assert set(scores.query("is_test")["convert_prob"]) == {
        scores.query("not is_test")["success"].mean()
    }
    assert "no users to train on" in caplog.text
