"""Single-pass conversion reports over a table with one labelled row per trial."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.domain import LABEL
from trialtide.functions.buckets import WATCH_BUCKETS, bucket_lower_bound, bucket_index
from trialtide.functions.numeric import pearson
from trialtide.operators.frames import to_long, top_k
from trialtide.operators.profiling import histogram


def _with_conversion_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("conversion_rate", F.try_divide("conversions", "trials"))


def compute_conversion_rate(
    users: DataFrame, by: Sequence[str | Column] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Compute `trials`, `conversions`, `conversion_rate` and any aggregates in `also`, overall or per group."""
    conversions = F.count_if(F.col(LABEL) == 1).alias("conversions")
    return _with_conversion_rate(
        users.groupBy(*by).agg(*also, F.count("*").alias("trials"), conversions)
    )


def compute_conversion_by_dimension(
    users: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the conversion rate overall and by each dimension. A null excludes a row from that dimension only."""
    dimension_exprs = {"overall": F.lit("all")} | {
        name: F.col(name).cast("string") for name in dimensions
    }
    group_cols = ["dimension_name", "dimension_value"]
    long_df = to_long(users, [LABEL], dimension_exprs, *group_cols)
    return compute_conversion_rate(
        long_df.filter(F.isnotnull("dimension_value")), group_cols
    )


def compute_conversion_by_condition(
    users: DataFrame,
    conditions: Mapping[object, str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the conversion rate for groups defined by SQL conditions. Groups may overlap or be empty.

    Every row also has `all_trials` and `all_conversions`, so the group's complement can be derived.
    """
    count_exprs = [
        F.expr(
            f"struct(count_if({condition}) AS trials, count_if(({condition}) AND {LABEL} = 1) AS conversions)"
        )
        for condition in conditions.values()
    ]
    wide_df = users.groupBy(*by).agg(
        F.count("*").alias("all_trials"),
        F.count_if(F.col(LABEL) == 1).alias("all_conversions"),
        F.map_from_arrays(F.lit(list(conditions)), F.array(*count_exprs)).alias(
            "groups"
        ),
    )
    long_df = wide_df.select("*", F.explode("groups").alias(output_col, "counts"))
    return _with_conversion_rate(
        long_df.select(*by, output_col, "counts.*", "all_trials", "all_conversions")
    )


def build_funnel(users: DataFrame) -> DataFrame:
    """Compute conversion at five funnel stages. Requires the `cancelled` and `engaged` flags."""
    stages = {
        "all": "true",
        "cancelled": "cancelled = 1",
        "not_cancelled": "cancelled = 0",
        "not_cancelled_engaged": "cancelled = 0 AND engaged = 1",
        "not_cancelled_unengaged": "cancelled = 0 AND engaged = 0",
    }
    return compute_conversion_by_condition(users, stages, "stage").drop(
        "all_trials", "all_conversions"
    )


def sweep_thresholds(
    users: DataFrame, value_col: str, thresholds: Sequence[int], output_col: str
) -> DataFrame:
    """Compute trial counts and conversion rates on both sides (`<=` and `>`) of each threshold.

    `value_col` must not contain nulls.
    """
    below_df = compute_conversion_by_condition(
        users, {t: f"{value_col} <= {t}" for t in thresholds}, output_col
    )
    above_trials = F.col("all_trials") - F.col("trials")
    above_conversions = F.col("all_conversions") - F.col("conversions")
    return below_df.select(
        output_col,
        F.col("trials").alias("below_trials"),
        F.col("conversion_rate").alias("below_rate"),
        above_trials.alias("above_trials"),
        F.try_divide(above_conversions, above_trials).alias("above_rate"),
    )


def compute_conversion_by_bucket(
    users: DataFrame, seconds_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the conversion rate per non-empty watch-time bucket, identified by `bucket_no`."""
    return compute_conversion_rate(
        users, [*by, bucket_index(seconds_col).alias("bucket_no")]
    )


def compute_bucket_correlation(
    buckets: DataFrame, by: Sequence[str], drop_top: bool = False
) -> DataFrame:
    """Compute the unweighted Pearson correlation between bucket lower bounds and conversion rates.

    `buckets` is the output of `compute_conversion_by_bucket`. `drop_top` excludes the open-ended
    bucket, whose lower bound is a poor proxy for its users' watch time.
    """
    if drop_top:
        buckets = buckets.filter(F.col("bucket_no") < len(WATCH_BUCKETS) - 1)
    return buckets.groupBy(*by).agg(
        F.count("*").alias("bucket_count"),
        pearson(bucket_lower_bound("bucket_no"), "conversion_rate").alias(
            "correlation"
        ),
    )


def compute_histogram_by_outcome(
    users: DataFrame, value_col: str, bins: int
) -> DataFrame:
    """Count converters and non-converters in equal-width bins of a per-user value."""
    outcomes = {"conversions": F.col(LABEL) == 1, "non_conversions": F.col(LABEL) == 0}
    return histogram(users, value_col, bins, outcomes)


def get_top_sources(trials: DataFrame, source_col: str, k: int) -> DataFrame:
    """Return the top `k` sources by trial count, with a band one standard deviation wide around each rate."""
    source_stats = (
        trials.filter(F.isnotnull(source_col))
        .groupBy(source_col)
        .agg(
            F.count("*").alias("trials"),
            F.avg(LABEL).alias("conversion_rate"),
            F.stddev_samp(LABEL).alias("rate_std"),
        )
    )
    rate = F.col("conversion_rate")
    half_width = F.col("rate_std") / 2
    return top_k(
        source_stats, [F.desc("trials"), F.asc(source_col)], k, "source_rank"
    ).select(
        source_col,
        "source_rank",
        "trials",
        "conversion_rate",
        "rate_std",
        (rate - half_width).alias("band_low"),
        (rate + half_width).alias("band_high"),
    )
