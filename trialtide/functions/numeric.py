"""Numeric expressions that handle nulls, division by zero and constant inputs."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 where `condition` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(column: Column | str) -> Column:
    """Return the group's sum, or 0 if all its values are null."""
    return F.coalesce(F.sum(column), F.lit(0))


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    return F.nanvl(column, F.lit(None))


def round_half_even(column: Column, decimals: int = 2) -> Column:
    """Round to `decimals` places by scaling, rounding half to even and scaling back."""
    scale = 10.0**decimals
    # Adding zero turns -0.0 into 0.0.
    return F.rint(column * scale) / scale + 0.0


def has_multiple_values(column: Column | str) -> Column:
    """Return whether the group has at least two distinct values.

    Checking the variance is unreliable: merging partial aggregates leaves it slightly above zero on constant input.
    """
    return F.min(column) < F.max(column)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return the group's Pearson correlation of two columns without nulls, or null if either is constant."""
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_multiple_values(x) & has_multiple_values(y), r)


def argmax_label(columns: Mapping[str, str]) -> Column:
    """Return the label of the column with the largest value (the first on ties), or null if none is positive.

    `columns` maps labels to column names. On 0/1 columns this reverses a one-hot encoding.
    """
    if not columns:
        return F.lit(None).cast("string")
    values = F.array(*columns.values())
    max_value = F.array_max(values)
    position = F.array_position(values, max_value).cast("int")
    return F.when(max_value > 0, F.element_at(F.lit(list(columns)), position))
