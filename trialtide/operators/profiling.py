"""Data-quality checks and descriptive statistics for any table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.functions.names import quoted
from trialtide.functions.numeric import pearson, round_half_even
from trialtide.operators.frames import to_long, to_wide, union_all, collect_vocabulary
from trialtide.operators.ordered import number_rows, with_running_totals
from trialtide.runtime import checkpoint_df, stored

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def count_nulls(df: DataFrame) -> DataFrame:
    """Return the count and fraction of missing values (null or NaN) in each column."""

    def count_missing(name: str, sql_type: str) -> Column:
        nan_clause = (
            f" OR isnan({quoted(name)})" if sql_type in ("float", "double") else ""
        )
        return F.expr(f"count_if({quoted(name)} IS NULL{nan_clause})").alias(name)

    counts = df.agg(
        F.count("*").alias("_rows"), *(count_missing(*column) for column in df.dtypes)
    )
    return to_long(counts, ["_rows"], df.columns, "field_name", "null_count").select(
        "field_name",
        F.col("_rows").alias("total_rows"),
        "null_count",
        F.try_divide("null_count", "_rows").alias("null_share"),
    )


def summarize_log(log: DataFrame, user_col: str, time_col: str) -> DataFrame:
    """Return a single row with a log's row count, exact distinct user count and time range."""
    return log.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct(user_col).alias("distinct_users"),
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
    )


def find_duplicate_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rank each table's duplicate keys by row count. `tables` maps a name to (DataFrame, key column).

    `distinct_rows` is 1 if a key's rows are exact duplicates, and greater if they conflict.
    """

    def count_rows_per_key(name: str, df: DataFrame, key_col: str) -> DataFrame:
        row_counts = df.groupBy(*map(quoted, df.columns)).agg(
            F.count("*").alias("_copies")
        )
        return row_counts.groupBy(
            F.lit(name).alias("source_table"), F.col(key_col).alias("key_value")
        ).agg(F.sum("_copies").alias("key_rows"), F.count("*").alias("distinct_rows"))

    key_counts = stored(
        union_all(count_rows_per_key(name, *table) for name, table in tables.items())
    )
    totals = key_counts.groupBy("source_table").agg(
        F.sum("key_rows").alias("table_rows"), F.count("key_value").alias("table_keys")
    )
    duplicates = key_counts.filter(F.isnotnull("key_value") & (F.col("key_rows") > 1))
    ranked = number_rows(
        duplicates, [F.desc("key_rows"), "key_value"], "repeat_rank", ["source_table"]
    )
    # Safe to broadcast: `totals` has one row per input table.
    return ranked.join(F.broadcast(totals), "source_table")


def value_counts(
    df: DataFrame, column: str, also: Sequence[Column] = (), drop_null: bool = False
) -> DataFrame:
    """Return each value's `count` and `share` of all rows, plus any extra aggregates in `also`."""
    rows = df.filter(F.isnotnull(column)) if drop_null else df
    counts = checkpoint_df(rows.groupBy(column).agg(F.count("*").alias("count"), *also))
    return counts.withColumn(
        "share", F.col("count") / counts.agg(F.sum("count")).scalar()
    )


def crosstab(
    df: DataFrame, row_col: str, pivot_col: str, values: Sequence[str] | None = None
) -> DataFrame:
    """Build a contingency table of row counts for `row_col` by `pivot_col`, ignoring nulls.

    Passing the pivot `values` as strings avoids an extra scan and gives a fixed output schema.
    """
    pairs = df.select(row_col, F.col(pivot_col).cast("string").alias("_value")).dropna()
    values = collect_vocabulary(pairs, "_value") if values is None else values
    return to_wide(
        pairs.groupBy(row_col, "_value").count(),
        [row_col],
        "_value",
        "count",
        values,
        pivot_col,
    ).fillna(0)


def unpivot_measures(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into `metric` and `value`, dropping null values."""
    double_cols = {name: F.col(name).cast("double") for name in columns}
    return to_long(df, keep, double_cols, "metric", "value").filter(
        F.isnotnull("value")
    )


def describe(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per group, ignoring nulls.

    Spark's exact `percentile` buffers a group's values in a single task's memory. To avoid that,
    the quartiles are derived from cumulative counts over the sorted distinct values.
    """
    x = F.col(value_col)
    counts = (
        df.filter(x.isNotNull()).groupBy(*by, value_col).agg(F.count("*").alias("n"))
    )
    cumulative = with_running_totals(
        counts.withColumn("sum", x * F.col("n")), [value_col], ["n", "sum"], by
    )
    value_count = F.sum("n")
    sum_of_squares = F.sum(
        F.col("n") * (x - F.col("sum_total") / F.col("n_total")) ** 2
    )
    return cumulative.groupBy(*by).agg(
        value_count.alias("value_count"),
        (F.sum("sum") / value_count).alias("mean_value"),
        F.sqrt(F.try_divide(sum_of_squares, value_count - 1)).alias("std_value"),
        F.min(x).alias("min_value"),
        *(
            _interpolate_quantile(x, quantile).alias(name)
            for name, quantile in QUARTILES.items()
        ),
        F.max(x).alias("max_value"),
    )


def _interpolate_quantile(x: Column, quantile: float) -> Column:
    """Return an aggregate expression that linearly interpolates a quantile from cumulative counts."""
    position = (F.col("n_total") - 1) * quantile
    lower = F.min(F.when(F.col("n_running") > F.floor(position), x))
    upper = F.min(F.when(F.col("n_running") > F.ceil(position), x))
    return F.when(upper == lower, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )


def profile_groups(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the count, mean and exact median of each column per group, ignoring nulls."""
    summary = describe(unpivot_measures(df, columns, by), "value", [*by, "metric"])
    user_count = F.col("value_count").alias("user_count")
    median = F.col("p50").alias("median_value")
    return summary.select(*by, "metric", user_count, "mean_value", median)


def compute_daily_profile(
    users: DataFrame, by: Sequence[str], day_cols: Mapping[int, str]
) -> DataFrame:
    """Compute mean watch time per group and trial day. `day_cols` maps each day to its column name."""
    means = (F.avg(name).alias(name) for name in day_cols.values())
    wide = users.groupBy(*by).agg(F.count("*").alias("user_count"), *means)
    long = to_long(wide, [*by, "user_count"], day_cols, "trial_day", "mean_seconds")
    return long.select(*by, "trial_day", "user_count", "mean_seconds")


def approximate_quartiles(
    df: DataFrame, value_col: str, by: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute exact count, min and max and approximate quartiles in one pass, using a fixed-size sketch."""
    quartiles = F.percentile_approx(
        value_col, list(QUARTILES.values()), int(1 / rank_error)
    )
    return (
        df.filter(F.isnotnull(value_col))
        .groupBy(*by)
        .agg(
            F.count("*").alias("value_count"),
            F.min(value_col).alias("min_value"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max(value_col).alias("max_value"),
        )
    )


def approximate_cardinality(
    df: DataFrame, columns: Sequence[str], period_col: str
) -> DataFrame:
    """Compute each column's non-null and approximate distinct counts, per period and overall ("all").

    The overall estimate merges the per-period HyperLogLog sketches, whose standard error is about 0.8%.
    """
    # Append an all-null row so that empty input still produces totals. It does not affect the counts.
    padded = union_all(
        [
            df.select(period_col, *columns),
            df.sparkSession.range(1, numPartitions=1).select(),
        ]
    )
    unpivoted = to_long(padded, [period_col], columns, "field_name", "value")
    # Hash the values first, because the sketch ignores empty strings.
    value_hash = F.when(F.isnotnull("value"), F.xxhash64("value"))
    sketches = unpivoted.groupBy("field_name", period_col).agg(
        F.count("value").alias("filled"),
        F.hll_sketch_agg(value_hash, 14).alias("sketch"),
    )
    return (
        sketches.withColumn(
            period_col, F.explode(F.array_compact(F.array(period_col, F.lit("all"))))
        )
        .groupBy("field_name", period_col)
        .agg(
            F.sum("filled").alias("filled_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str], decimals: int = 2
) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair, using rows where both are non-null."""
    num_cols = len(columns)
    names = F.lit(list(columns))
    values = F.array(*(F.col(name).cast("double") for name in columns)).alias("values")
    value_pairs = (
        df.select(values)
        .select("values", F.posexplode("values").alias("a", "x"))
        .filter(F.isnotnull("x"))
        .select("a", "x", F.posexplode("values").alias("b", "y"))
        .filter(F.isnotnull("y"))
        .select((F.col("a") * num_cols + F.col("b")).alias("id"), "x", "y")
    )
    # Add a placeholder row per column pair so that pairs with no complete observations still appear.
    all_pair_ids = df.sparkSession.range(num_cols * num_cols, numPartitions=1)
    grouped = union_all([value_pairs, all_pair_ids]).groupBy("id")
    return grouped.agg(
        F.count("x").alias("pair_count"), pearson("x", "y").alias("r")
    ).select(
        F.get(names, (F.col("id") / num_cols).cast("int")).alias("variable_a"),
        F.get(names, (F.col("id") % num_cols).cast("int")).alias("variable_b"),
        "pair_count",
        round_half_even(F.col("r"), decimals).alias("correlation"),
    )


def histogram(
    df: DataFrame, value_col: str, num_bins: int, conditions: Mapping[str, Column]
) -> DataFrame:
    """Compute an equal-width histogram from the minimum to the maximum. The last bin includes the maximum.

    `conditions` maps output column names to the conditions counted in each bin. Empty bins are included.
    """
    count_exprs = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    counts_by_value = checkpoint_df(
        df.filter(F.isnotnull(value_col)).groupBy(value_col).agg(*count_exprs)
    )
    low, high = counts_by_value.agg(F.min(value_col), F.max(value_col)).first()
    num_output_bins = 0 if low is None else num_bins
    low, value_range = (
        (float(low), float(high - low)) if num_output_bins else (0.0, 0.0)
    )
    bin_index = (
        F.floor(num_bins * (F.col(value_col) - low) / value_range)
        if value_range
        else F.lit(0)
    )
    binned = counts_by_value.select(
        F.least(bin_index, F.lit(num_bins - 1)).alias("id"), *conditions
    )
    all_bins = df.sparkSession.range(num_output_bins, numPartitions=1)
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in conditions)
    return (
        union_all([binned, all_bins])
        .groupBy(F.col("id").cast("int").alias("bin_no"))
        .agg(*totals)
        .select(
            "bin_no",
            (low + F.col("bin_no") * value_range / num_bins).alias("bin_low"),
            (low + (F.col("bin_no") + 1) * value_range / num_bins).alias("bin_high"),
            *conditions,
        )
    )
