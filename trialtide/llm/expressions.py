"""Helpers for operators built entirely from SQL expressions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    An expression referenced directly inside a lambda is re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a large array literal. It is sent to the JVM as one JSON string, which the optimiser constant-folds."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def positions(count: Column) -> Column:
    """Return the indices from 0 to `count` - 1, or an empty array if `count` is 0."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def to_hex64(number: Column) -> Column:
    """Format a 64-bit integer as 16 lowercase hex digits."""
    return F.lpad(F.lower(F.hex(number)), 16, "0")
