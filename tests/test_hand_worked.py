"""Tests on small synthetic warehouses with hand-computed expected results, independent of the reference SQL."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.made_up_tables import LEXICON, start, write_warehouse
from tests.support import to_sorted_pandas, rows
from trialtide.operators import profiling
from trialtide.plans import community, conversion, topics, trends
from trialtide.runtime import create_local_df

FIRST_SIGNUP = datetime(2024, 1, 1, 12)
LEXICON_ROWS = [
    dict(zip(("word", "word_kind", "valence", "is_stop_word"), entry))
    for entry in LEXICON
]
NAN = math.nan


def write_signups(data_dir, outcomes_per_day):
    signups = [
        (FIRST_SIGNUP + timedelta(day), paid)
        for day, outcomes in enumerate(outcomes_per_day)
        for paid in outcomes
    ]
    starts = [
        start(i, i, time, first_payment_time=time if paid else None)
        for i, (time, paid) in enumerate(signups)
    ]
    return write_warehouse(data_dir, trial_starts=starts)


def test_sentiment(spark, tmp_path):
    texts = ["<b>Very</b> good", "not very bad at all", "not a b c good", None]
    comments = [{"id": i, "comment_text": text} for i, text in enumerate(texts)]
    data_dir = write_warehouse(tmp_path, user_comments=comments, lexicon=LEXICON_ROWS)
    scores = to_sorted_pandas(community.comment_sentiment(spark, data_dir), "id")
    # The adjusted valences are 2.3, -2.3 * -0.74 = 1.702, and 2 (outside the negation window).
    np.testing.assert_allclose(scores["pos"], [3.3 / 4.3, 2.702 / 6.702, 3 / 7, 0])
    np.testing.assert_allclose(scores["neu"], [1 / 4.3, 4 / 6.702, 4 / 7, 0])
    np.testing.assert_allclose(
        scores["compound"], [0.5106, 0.4023, 0.4588, 0], atol=5e-5
    )


def test_tfidf(spark, tmp_path):
    texts = ["The ink, ink pen", "<p>pen</p>", None]
    classes = [{"class_id": i, "description": text} for i, text in enumerate(texts)]
    weights_df = topics.course_tfidf(
        spark, write_warehouse(tmp_path, classes=classes, lexicon=LEXICON_ROWS)
    )
    # Before normalization, the weights are 2 * (1 + ln 2) = 3.3863 for "ink" and 1 + ln (4/3) = 1.2877 for "pen".
    ink_weight, pen_weight, single_term_weight = (
        pytest.approx(value, abs=5e-5) for value in (0.9347, 0.3554, 1)
    )
    assert rows(weights_df) == [
        (0, "ink", 2, 1, ink_weight),
        (0, "pen", 1, 2, pen_weight),
        (1, "pen", 1, 2, single_term_weight),
    ]


def test_rolling_signups_and_conversion(spark, tmp_path):
    data_dir = write_signups(tmp_path, [[1, 0], [], [1], [0], [0], [1, 1, 1]])
    volume = to_sorted_pandas(
        trends.rolling_signup_volume(spark, data_dir), "signup_date"
    )
    np.testing.assert_allclose(volume["volume_mean"], [NAN] * 4 + [1, 1.2])
    np.testing.assert_allclose(
        volume["band_high"], [NAN] * 4 + [1 + math.sqrt(0.4), 1.2 + math.sqrt(0.96)]
    )
    rates = to_sorted_pandas(
        trends.rolling_conversion_bands(spark, data_dir), "signup_date"
    )
    # The first day's two signups are exactly 120 hours before the last day's, so they fall just outside its window.
    np.testing.assert_allclose(
        rates["rolling_rate"], [1 / 2, NAN, 2 / 3, 2 / 4, 2 / 5, 4 / 6]
    )
    np.testing.assert_allclose(
        rates["rolling_std"] ** 2, [1 / 4, NAN, 2 / 9, 1 / 4, 6 / 25, 2 / 9]
    )


def test_rolling_visits(spark, tmp_path):
    signup_flags_per_day = [
        [True, False],
        [True, None],
        [False],
        [True, True],
        [],
        [True],
    ]
    visits = [
        {
            "visit_date": FIRST_SIGNUP + timedelta(day),
            "platform": "web",
            "has_signup": has_signup,
        }
        for day, signup_flags in enumerate(signup_flags_per_day)
        for has_signup in signup_flags
    ]
    data_dir = write_warehouse(tmp_path, visits=visits)
    rates = to_sorted_pandas(
        trends.rolling_visit_signup_rate(spark, data_dir), "visit_day"
    )
    np.testing.assert_allclose(rates["moving_rate"], [NAN, NAN, NAN, 2.5 / 4, NAN, NAN])
    assert rows(trends.rolling_signups_by_platform(spark, data_dir).dropna()) == [
        ("web", date(2024, 1, 6), 1, 1.0)
    ]


def test_pure_weekly_seasonality_has_zero_residual(spark, tmp_path):
    weekly_pattern = [1, 0, 0, 0, 0, 0, 1]
    components = to_sorted_pandas(
        trends.conversion_seasonality(
            spark, write_signups(tmp_path, zip(weekly_pattern * 3))
        ),
        "signup_date",
    )
    np.testing.assert_allclose(
        components["trend"], [NAN] * 3 + [2 / 7] * 15 + [NAN] * 3
    )
    np.testing.assert_allclose(
        components["seasonal"], np.array(weekly_pattern * 3) - 2 / 7
    )
    np.testing.assert_allclose(components["residual"][3:-3], 0, atol=1e-12)


def test_quartiles_and_histogram(spark):
    df = create_local_df(spark, zip([0.0, 1.0, 1.0, 4.0, 6.0, 12.0, None]), "x double")
    assert profiling.describe(df, "x", []).first() == pytest.approx(
        (6, 4, math.sqrt(20.4), 0, 1, 2.5, 5.5, 12)
    )
    histogram_df = profiling.histogram(df, "x", 3, {"n": df.x >= 0})
    assert rows(histogram_df) == [(0, 0, 4, 3), (1, 4, 8, 2), (2, 8, 12, 1)]


def test_refunded_cancellation_counts_as_paid_but_not_converted(spark, tmp_path):
    paid = {"first_payment_time": FIRST_SIGNUP}
    refunded = {"is_refunded": True}
    payment_overrides = [{}, paid, paid | refunded, refunded]
    starts = [
        start(
            i,
            i,
            FIRST_SIGNUP,
            cancellation_time=FIRST_SIGNUP + timedelta(9.5),
            **overrides
        )
        for i, overrides in enumerate(payment_overrides)
    ]
    (row,) = conversion.cancellation_timing(
        spark, write_warehouse(tmp_path, trial_starts=starts)
    ).collect()
    assert (
        row.days_to_cancel,
        row.trials,
        row.paid,
        row.refunded,
        row.conversions,
    ) == (9, 4, 2, 1, 1)
