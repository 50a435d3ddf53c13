import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import to_sorted_pandas, rows, run_sql
from trialtide.operators import sampling
from trialtide.plans import cohorts
from trialtide.plans.cohorts_sql import TRIAL_COHORT


def make_users_df(spark, num_positive: int, num_negative: int, num_partitions: int = 3):
    label = (F.col("id") < num_positive).cast("int").alias("success")
    return spark.range(
        num_positive + num_negative, numPartitions=num_partitions
    ).select(F.col("id").alias("user_uid"), label)


def test_sample_contains_about_ten_percent_of_cohort(spark, sample_dir):
    cohort = to_sorted_pandas(run_sql(sample_dir, TRIAL_COHORT))
    sample = to_sorted_pandas(cohorts.sample_cohort(spark, sample_dir))
    assert sample.index.is_unique and sample["create_time"].equals(
        cohort.loc[sample.index, "create_time"]
    )
    for offer, size in cohort["trial_length_offer"].value_counts().items():
        assert (
            abs((sample["trial_length_offer"] == offer).sum() - size / 10)
            <= 1.2 * math.sqrt(size) + 1
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def sample_rows(num_partitions, seed):
        return rows(
            sampling.sample_users(
                make_users_df(spark, 0, 2000, num_partitions), 0.1, seed
            )
        )

    assert sample_rows(1, seed=1) == sample_rows(7, seed=1) != sample_rows(7, seed=2)


def test_holdout_is_quarter_of_each_class_and_weights_balance_training_set(
    spark, sample_dir
):
    split = to_sorted_pandas(cohorts.holdout_split_with_weights(spark, sample_dir))
    for _, group in split.groupby("success"):
        assert (
            abs(group["is_test"].sum() - len(group) / 4)
            <= math.sqrt(3 * len(group)) + 1
        )
    training = split[~split["is_test"]]
    assert training.groupby("success")["class_weight"].sum().tolist() == pytest.approx(
        [len(training) / 2] * 2
    )
    assert split.loc[split["is_test"], "class_weight"].isna().all()


def test_oversampling_balances_classes_exactly(spark, cluster_like, sample_dir):
    result_df = cohorts.oversample_minority(spark, sample_dir)
    oversampled = to_sorted_pandas(result_df)
    assert oversampled["success"].value_counts().nunique() == 1
    per_user = oversampled.groupby(["success", "user_uid"])["copy_no"].agg(
        ["size", "max", "nunique"]
    )
    assert per_user.nunique(axis=1).eq(1).all() and per_user.loc[0, "size"].eq(1).all()
    assert (
        (per_user.loc[1, "size"] - len(per_user.loc[0]) / len(per_user.loc[1]))
        .abs()
        .lt(1)
        .all()
    )
    assert rows(result_df) == rows(
        cohorts.oversample_minority(cluster_like, sample_dir)
    )


@pytest.mark.parametrize(
    ("converters", "others", "total"), [(0, 5, 5), (4, 4, 8), (9, 2, 18), (0, 0, 0)]
)
def test_oversampling_handles_class_distribution_edge_cases(
    spark, converters, others, total
):
    assert (
        sampling.oversample(make_users_df(spark, converters, others)).count() == total
    )


def test_stratified_folds_distribute_each_class_evenly(cluster_like):
    folds_df = sampling.assign_stratified_folds(make_users_df(cluster_like, 23, 101), 5)
    sizes = Counter((row.success, row.fold_no) for row in folds_df.collect())
    assert sorted(sizes.values()) == [4, 4, 5, 5, 5, 20, 20, 20, 20, 21]
