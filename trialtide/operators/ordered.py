"""Running totals and row numbers over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialtide.operators.joins import lookup_join
from trialtide.runtime import checkpoint_df, stored


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `<column>_running` (the cumulative sum) and `<column>_total` (the group total).

    A plain window would sort each group in one task. Instead, rows are range-partitioned, summed
    within each partition, and offset by the totals of preceding partitions. `order_by` must be unique
    within a group, so aggregate ties first; this also removes skew from frequent values.
    """
    # Range boundaries are randomly sampled, so checkpoint to keep them the same for both uses below.
    partition_key = F.struct(*by, F.spark_partition_id().alias("_range"))
    partitioned_df = checkpoint_df(
        df.repartitionByRange(*by, *order_by).withColumn("_part", partition_key)
    )

    partition_window = Window.partitionBy("_part")
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_exprs = {}
    for name in columns:
        offset = F.coalesce(f"_before_{name}", F.lit(0))
        total_exprs[f"{name}_running"] = F.sum(name).over(running_window) + offset
        total_exprs[f"{name}_total"] = F.coalesce(
            f"_all_{name}", F.sum(name).over(partition_window)
        )
    offsets_df = F.broadcast(_compute_partition_offsets(partitioned_df, columns, by))
    return (
        partitioned_df.join(offsets_df, "_part", "left")
        .withColumns(total_exprs)
        .select(*df.columns, *total_exprs)
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute preceding-partition sums and group totals for groups that span multiple partitions.

    Only the first and last group in a range partition can cross its boundaries, so the result has at
    most two rows per partition, regardless of the number of groups.
    """
    group_window = Window.partitionBy(*(F.col("_part")[name] for name in by))
    preceding_window = group_window.orderBy("_part._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = partitioned_df.groupBy("_part").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    return subtotals_df.select(
        "_part",
        F.count("*").over(group_window).alias("_parts"),
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in columns
        ),
        *(F.sum(name).over(group_window).alias(f"_all_{name}") for name in columns),
    ).filter(F.col("_parts") > 1)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Assign 1-based row numbers within groups of any size. `order_by` must be unique within a group.

    Rows are shuffled once, then numbered by their position in the sorted range partition plus an
    offset for their group and partition.
    """
    partition_key = F.struct(*by, F.spark_partition_id().alias("_range"))
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    indexed_df = checkpoint_df(
        sorted_df.withColumns(
            {"_part": partition_key, "_place": F.monotonically_increasing_id()}
        )
    )

    stats_df = indexed_df.groupBy("_part").agg(
        F.count("*").alias("rows"), F.max("_place").alias("last")
    )
    running_window = Window.partitionBy(*(F.col("_part")[key] for key in by)).orderBy(
        "_part._range"
    )
    offsets_df = stats_df.select(
        "_part", (F.sum("rows").over(running_window) - F.col("last")).alias("_offset")
    )
    joined_df = lookup_join(indexed_df, stored(offsets_df), ["_part"])
    return joined_df.select(
        *df.columns, (F.col("_place") + F.col("_offset")).alias(output_col)
    )
