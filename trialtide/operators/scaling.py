"""Standardisation and min-max scaling of long-format tables, using statistics that can be persisted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialtide.operators.joins import join_group_aggregates


def fit_scaling(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean, population standard deviation, min and max of each feature, keyed on `by`."""
    return df.groupBy(*by).agg(
        F.avg(value_col).alias("mean"),
        F.stddev_pop(value_col).alias("deviation"),
        F.min(value_col).alias("minimum"),
        F.max(value_col).alias("maximum"),
    )


def apply_scaling(
    df: DataFrame, value_col: str, statistics: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add `z_score` and `min_max` using the fitted statistics. Both are 0 for a constant feature."""
    x = F.col(value_col)
    value_range = F.col("maximum") - F.col("minimum")
    zero_if_constant = F.when(value_range == 0, 0.0)
    return join_group_aggregates(df, statistics, by).select(
        *df.columns,
        zero_if_constant.otherwise(F.try_divide(x - F.col("mean"), "deviation")).alias(
            "z_score"
        ),
        zero_if_constant.otherwise(
            F.try_divide(x - F.col("minimum"), value_range)
        ).alias("min_max"),
    )
