"""Jobs that build the trial cohort and deterministically sample, split and rebalance it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.domain import CHANNEL, DEFAULT_SEED, LABEL, OFFER, USER
from trialtide.functions.dates import elapsed_days
from trialtide.operators import sampling
from trialtide.operators.cohort import has_conflicting_outcome
from trialtide.plans.inputs import load_cohort
from trialtide.runtime import checkpoint_df
from trialtide.sources.warehouse import Warehouse


def trial_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one eligible trial per user, with conversion and cancellation flags and days to cancellation."""
    return load_cohort(Warehouse(spark, data_dir)).select(
        USER,
        F.col("id").alias("start_id"),
        "create_time",
        OFFER,
        LABEL,
        "cancelled",
        has_conflicting_outcome().alias("is_contradiction"),
        elapsed_days("cancellation_time", "create_time").alias("days_to_cancel"),
    )


def sample_cohort(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of the cohort for expensive analyses."""
    sampled = sampling.sample_users(
        load_cohort(Warehouse(spark, data_dir)), fraction, seed
    )
    return sampled.select(USER, "create_time", OFFER, CHANNEL, "payment_ux")


def holdout_split_with_weights(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Mark a random holdout split of the cohort and add balanced class weights to the training rows."""
    users = checkpoint_df(load_cohort(Warehouse(spark, data_dir)).select(USER, LABEL))
    split = sampling.mark_holdout(users, test_share, seed)
    weight = sampling.balanced_weight(
        sampling.class_sizes(sampling.get_training_rows(split))
    )
    return split.withColumn("class_weight", F.when(~F.col("is_test"), weight))


def oversample_minority(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build a balanced training set from the cohort by oversampling the minority class."""
    users = checkpoint_df(
        load_cohort(Warehouse(spark, data_dir)).select(USER, OFFER, LABEL)
    )
    return sampling.oversample(users, seed).select(USER, "copy_no", OFFER, LABEL)
