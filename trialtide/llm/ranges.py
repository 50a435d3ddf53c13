"""Range partitioning with sampled bounds embedded in the query plan.

Unlike `repartitionByRange`, this exposes the partition id as a column. A window over it needs no second shuffle,
and a retried task assigns every row to the same partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.llm.expressions import constant_array

SAMPLES_PER_RANGE = 100
MAX_SAMPLES = 1_000_000


def sample_range_bounds(df: DataFrame, key: Column, num_ranges: int) -> list:
    """Return up to `num_ranges` - 1 ascending values of `key` that split `df` into ranges of similar row counts.

    Collects up to roughly `MAX_SAMPLES` keys to the driver. The sample affects only task balance, never results.
    """
    sample_size = min(num_ranges * SAMPLES_PER_RANGE, MAX_SAMPLES)
    sampled = df.sample(sample_size / max(df.count(), sample_size), seed=0).select(key)
    keys = sorted(value for value, in sampled.collect() if value is not None)
    return (
        sorted({keys[len(keys) * i // num_ranges] for i in range(1, num_ranges)})
        if keys
        else []
    )


def range_partition_id(key: Column, bounds: Sequence, key_type: str) -> Column:
    """Return the number of bounds less than or equal to `key` using binary search, or 0 for a null key."""
    bounds_array = constant_array(bounds, key_type)
    steps = constant_array(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
