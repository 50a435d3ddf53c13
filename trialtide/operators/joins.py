"""Join helpers that handle skewed keys by broadcasting or salting."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.domain import USER
from trialtide.functions.names import quoted
from trialtide.runtime import stored

ROWS_PER_SALT_BUCKET = 10_000
MAX_SALT_BUCKETS = 50_000
MAX_HOT_KEYS = 10_000
ROW_COUNT = "_row_count"


def fits_broadcast(df: DataFrame, allowance: int = 1) -> bool:
    """Whether the planner's size for `df` is within `allowance` times `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold * allowance
    )


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
    allowance: int = 1,
) -> DataFrame:
    """Inner- or left-join potentially skewed facts to a lookup table with one or a few rows per key.

    Broadcasts the table if it passes `fits_broadcast`; otherwise uses a shuffle join with salted hot keys.
    Detecting hot keys requires a scan of the keys in `facts`, or in `origin`, a cheaper upstream DataFrame.
    """
    if fits_broadcast(table, allowance):
        return facts.join(F.broadcast(table), list(keys), how)
    return salted_join(
        facts, table, find_hot_keys(facts if origin is None else origin, keys), how
    )


def find_hot_keys(
    facts: DataFrame, keys: Sequence[str], rows_per_slice: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return keys with more than `rows_per_slice` rows and the salt bucket count (`_slices`) for each.

    Pre-aggregated facts are weighted by their `ROW_COUNT` column.
    The result is capped at the `MAX_HOT_KEYS` largest keys so it can always be broadcast. Any key
    beyond the cap holds less than 1 / `MAX_HOT_KEYS` of the rows and is joined without salting.
    """
    row_count = F.sum(ROW_COUNT) if ROW_COUNT in facts.columns else F.count("*")
    key_counts_df = (
        facts.dropna(subset=list(keys)).groupBy(*keys).agg(row_count.alias("count"))
    )
    hot_keys_df = key_counts_df.filter(F.col("count") > rows_per_slice).orderBy(
        F.desc("count"), *keys
    )
    num_buckets = F.least(
        F.ceil(F.col("count") / rows_per_slice), F.lit(MAX_SALT_BUCKETS)
    )
    return hot_keys_df.limit(MAX_HOT_KEYS).select(
        *keys, num_buckets.cast("int").alias("_slices")
    )


def explode_salts(num_buckets: Column) -> Column:
    """Explode into one row per salt value, from 0 to `num_buckets` - 1."""
    return F.explode(F.sequence(F.lit(0), num_buckets - 1))


def salted_join(
    facts: DataFrame, table: DataFrame, hot_keys_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Shuffle-join, salting the keys from `find_hot_keys` and replicating their lookup rows to each bucket.

    The salt is a hash of the fact columns, so pass only those needed, and of the input partition ID,
    which spreads duplicate rows. Floating-point columns are excluded: a recomputed sum may differ
    in its last digit, and a retried task must assign every row the same salt as the original attempt.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    keys = hot_keys_df.drop("_slices").columns
    hot_keys_df = F.broadcast(hot_keys_df)
    num_buckets = F.coalesce("_slices", F.lit(1))
    # Null join keys never match, so spread those rows across all buckets to avoid skew.
    has_null_key = reduce(Column.__or__, map(F.isnull, keys))
    hash_cols = (
        quoted(name)
        for name, sql_type in facts.dtypes
        if "double" not in sql_type and "float" not in sql_type
    )
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *hash_cols),
        F.when(has_null_key, MAX_SALT_BUCKETS).otherwise(num_buckets),
    )
    salted_df = (
        facts.join(hot_keys_df, keys, "left").withColumn("_salt", salt).drop("_slices")
    )
    replicated_df = (
        table.join(hot_keys_df, keys, "left")
        .withColumn("_salt", explode_salts(num_buckets))
        .drop("_slices")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_group_aggregates(
    df: DataFrame, aggregates_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each group's aggregates back to its rows. A window would process the whole group in one task."""
    # A struct join key is null-safe and also works when `by` is empty.
    group_key = F.struct(*by, F.lit(0).alias("_any")).alias("_group")
    lookup_df = stored(aggregates_df.select("*", group_key).drop(*by))
    return lookup_join(df.select("*", group_key), lookup_df, ["_group"], "left").drop(
        "_group"
    )


def attach_features(users_df: DataFrame, *feature_dfs: DataFrame) -> DataFrame:
    """Left-join feature tables that have one row per user. All joins share the same partitioning."""
    return reduce(
        lambda acc, table: acc.join(table, USER, "left"), feature_dfs, users_df
    )


def is_within_trial(time_col: str) -> Column:
    """Check if `time_col` is strictly between the trial's `create_time` and `original_trial_end`."""
    return (F.col(time_col) > F.col("create_time")) & (
        F.col(time_col) < F.col("original_trial_end")
    )


def filter_trial_events(
    events_df: DataFrame, cohort_df: DataFrame, time_col: str
) -> DataFrame:
    """Keep events, keyed by `user_uid`, that occurred during the user's trial."""
    trials_df = cohort_df.select(USER, "create_time", "original_trial_end")
    return (
        lookup_join(events_df, trials_df, [USER])
        .filter(is_within_trial(time_col))
        .select(*events_df.columns)
    )
