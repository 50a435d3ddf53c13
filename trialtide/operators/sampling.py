"""Deterministic user sampling, splitting and class balancing.

Randomness comes from hashing the user ID with a seed. A user's hash is independent of row order,
partitioning and task retries, and does not change when other users are added.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.domain import DEFAULT_SEED, LABEL, USER
from trialtide.functions.numeric import flag
from trialtide.operators.ordered import number_rows

_HASH_BUCKETS = 2**32


def random_key(salt: str, seed: int, key_col: str = USER) -> Column:
    """Hash each key to a pseudo-random long. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}/{seed}"), key_col)


def _is_sampled(fraction: float, salt: str, seed: int) -> Column:
    return F.pmod(random_key(salt, seed), F.lit(_HASH_BUCKETS)) < int(
        fraction * _HASH_BUCKETS
    )


def sample_users(
    users: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each user with probability `fraction`, without replacement."""
    return users.filter(_is_sampled(fraction, "sample", seed))


def mark_holdout(
    users: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `is_test`, true for a random `fraction` of users. The split is not stratified."""
    return users.withColumn("is_test", _is_sampled(fraction, "holdout", seed))


def mark_holdout_by_id(users: DataFrame, one_in: int) -> DataFrame:
    """Add `is_test`, true for user IDs divisible by `one_in`, so other tools can reproduce the split."""
    return users.withColumn("is_test", F.col(USER) % one_in == 0)


def get_training_rows(users: DataFrame) -> DataFrame:
    """Return the training split: rows where `is_test` is false."""
    return users.filter(~F.col("is_test"))


def get_holdout_rows(users: DataFrame) -> DataFrame:
    """Return the holdout split: rows where `is_test` is true."""
    return users.filter("is_test")


def assign_stratified_folds(
    users: DataFrame, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign `fold_no` round-robin in random order per class, so a class's fold sizes differ by at most 1."""
    numbered = number_rows(
        users, [random_key("folds", seed), USER], "fold_no", by=[LABEL]
    )
    return numbered.withColumn(
        "fold_no", ((F.col("fold_no") - 1) % num_folds).cast("int")
    )


def class_sizes(users: DataFrame) -> dict[int, int]:
    """Return the user count per label, omitting empty classes."""
    counts = users.agg(*(F.count_if(F.col(LABEL) == label) for label in (0, 1))).first()
    return {label: count for label, count in enumerate(counts) if count}


def balanced_weight(class_counts: dict[int, int]) -> Column:
    """Return row weights that average 1 and give each class in `class_counts` the same total weight."""
    weight = F.lit(None).cast("double")
    for label, count in class_counts.items():
        class_weight = sum(class_counts.values()) / (len(class_counts) * count)
        weight = F.when(F.col(LABEL) == label, class_weight).otherwise(weight)
    return weight


def oversample(users: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Oversample the minority class to exactly the size of the majority class, adding `copy_no`.

    Minority rows are replicated evenly, and a random subset gets one extra copy to cover the remainder.
    Split off any holdout first to avoid train/test leakage. `users` is scanned three times, so pass a
    materialised DataFrame.
    """
    class_counts = class_sizes(users)
    originals = users.withColumn("copy_no", F.lit(1))
    if len(set(class_counts.values())) < 2:
        return originals
    minority_label, majority_label = sorted(class_counts, key=class_counts.get)
    num_copies, remainder = divmod(
        class_counts[majority_label], class_counts[minority_label]
    )
    random_order = [random_key("oversample", seed), USER]
    minority_rows = number_rows(
        users.filter(F.col(LABEL) == minority_label), random_order, "_draw"
    )
    copy_numbers = F.sequence(F.lit(1), num_copies + flag(F.col("_draw") <= remainder))
    oversampled = minority_rows.withColumn("copy_no", F.explode(copy_numbers)).drop(
        "_draw"
    )
    return originals.filter(F.col(LABEL) == majority_label).unionByName(oversampled)
