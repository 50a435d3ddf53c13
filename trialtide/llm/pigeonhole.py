"""Split oversized cells (candidate buckets) using the pigeonhole principle, without losing any similar pair."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_cells(
    df: DataFrame, value_at: Callable[[Column], Column], max_differences: Column
) -> DataFrame:
    """Replicate each row into `max_differences` + 1 smaller cells.

    Rows in a `cell` may still differ at its `open` positions, which are split round-robin into `max_differences` + 1
    parts. Two rows within that distance must match on at least one whole part, so they share the cell keyed by that
    part's `values`.
    """
    num_parts = max_differences + 1
    replicated = df.withColumn("part", F.explode(F.sequence(F.lit(0), max_differences)))
    key_positions = F.filter(
        "open", lambda _, index: index % num_parts == F.col("part")
    )
    remaining_positions = F.filter(
        "open", lambda _, index: index % num_parts != F.col("part")
    )
    keyed = replicated.withColumns(
        {"values": F.transform(key_positions, value_at), "open": remaining_positions}
    )
    return keyed.withColumn("cell", F.xxhash64("cell", "part", "values")).drop("part")
