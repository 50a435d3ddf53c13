import threading
import time

import numpy as np
import pandas as pd
import pytest

from tests.support import to_sorted_pandas, to_spark_df
from trialtide.learning import estimators
from trialtide.learning.training_set import TrainingSet, predict, unit_range

COLUMNS = ["signal", "noise", "constant"]


@pytest.fixture(scope="module")
def planted():
    rng = np.random.default_rng(6)
    users = pd.DataFrame(
        {"signal": rng.normal(size=300), "noise": rng.normal(size=300), "constant": 0.1}
    )
    return users.assign(
        user_uid=users.index,
        success=np.int32(users["signal"] + rng.normal(size=300) > 0.5),
    )


@pytest.fixture(scope="module")
def training(spark, planted):
    return TrainingSet.of(to_spark_df(spark, planted), COLUMNS)


def test_scaling_uses_population_stddev_and_zeroes_constant_features(
    spark, training, planted
):
    new_user_df = to_spark_df(spark, planted.head(1).assign(constant=9.0))
    signal = planted["signal"]
    standardized = training.vectorize(new_user_df).first().features
    assert (standardized[0], standardized[2]) == (
        pytest.approx((signal[0] - signal.mean()) / signal.std(ddof=0)),
        0,
    )
    min_max_scaled = (
        TrainingSet.of(to_spark_df(spark, planted), COLUMNS, unit_range)
        .vectorize(new_user_df)
        .first()
        .features
    )
    assert (min_max_scaled[0], min_max_scaled[2]) == (
        pytest.approx((signal[0] - signal.min()) / np.ptp(signal)),
        0,
    )


def test_seeded_fit_is_independent_of_row_order_and_partitioning(
    spark, training, planted
):
    shuffled = TrainingSet.of(
        to_spark_df(spark, planted.sample(frac=1, random_state=1)).repartition(5),
        COLUMNS,
    )
    scores = [
        to_sorted_pandas(
            predict(
                training_set.fit(estimators.forest(5, 3)),
                to_spark_df(spark, planted),
                ["user_uid"],
            )
        )
        for training_set in (training, shuffled)
    ]
    assert scores[0].equals(scores[1])
