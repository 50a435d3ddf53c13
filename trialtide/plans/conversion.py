"""Conversion reports by user segment and behaviour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.domain import CHANNEL, DAY_COLUMNS, LABEL, OFFER, TRIAL_DAYS, USER
from trialtide.functions.buckets import bucket_label
from trialtide.functions.dates import elapsed_days
from trialtide.functions.names import parse_day_number
from trialtide.operators import conversion, profiling
from trialtide.operators.activity import ACTIVITY_COLUMNS, flag_engagement
from trialtide.operators.cohort import (
    filter_eligible_trials,
    label_conversion,
    select_cohort,
    with_signup_details,
)
from trialtide.operators.courses import count_courses_by_category
from trialtide.operators.early_signs import (
    EARLY_INDICATOR_COLUMNS,
    with_early_indicators,
)
from trialtide.operators.evaluation import (
    PREDICTION,
    compute_confusion_counts,
    with_metrics,
)
from trialtide.operators.frames import to_long
from trialtide.operators.joins import attach_features
from trialtide.operators.watch import (
    EDGE_WATCH_COLUMNS,
    compute_total_watch,
    aggregate_watch_by_horizon,
    aggregate_watch_by_span,
)
from trialtide.plans.inputs import load_trial_activity, load_cohort, load_daily_watch
from trialtide.plans.viewing import aggregate_edge_days_by_offer
from trialtide.runtime import create_local_df
from trialtide.sources.warehouse import Warehouse

HORIZONS = range(1, 31)


def conversion_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates overall and by offer, channel, payment provider, country and platform."""
    warehouse = Warehouse(spark, data_dir)
    signup_columns = ["signup_country_name", "signup_platform"]
    users_df = with_signup_details(
        load_cohort(warehouse), warehouse["subs_meta"], signup_columns
    )
    dimensions = [OFFER, CHANNEL, "payment_provider", *signup_columns]
    return conversion.compute_conversion_by_dimension(users_df, dimensions).select(
        "dimension_name",
        "dimension_value",
        "trials",
        "conversions",
        (F.col("trials") - F.col("conversions")).alias("non_conversions"),
        "conversion_rate",
    )


def outcome_crosstab(
    spark: SparkSession, data_dir: str, by: str = CHANNEL
) -> DataFrame:
    """Cross-tabulate trial users by a trial start attribute (rows) and outcome (columns)."""
    return profiling.crosstab(
        load_cohort(Warehouse(spark, data_dir)), by, LABEL, values=["0", "1"]
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a five-stage conversion funnel based on cancellation and community engagement."""
    warehouse = Warehouse(spark, data_dir)
    cohort_df = load_cohort(warehouse)
    return conversion.build_funnel(
        flag_engagement(
            attach_features(cohort_df, load_trial_activity(warehouse, cohort_df))
        )
    )


def watch_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    horizon_days: int = 14,
    thresholds: Sequence[int] = range(0, 301, 10),
) -> DataFrame:
    """Compute conversion rates of non-cancelled users on either side of each watch-time threshold (seconds)."""
    warehouse = Warehouse(spark, data_dir)
    not_cancelled_df = load_cohort(warehouse).filter(F.col("cancelled") == 0)
    users_df = aggregate_watch_by_span(
        not_cancelled_df,
        warehouse["video_views"],
        {"seconds": (1, horizon_days)},
        [LABEL],
    )
    return conversion.sweep_thresholds(
        users_df, "seconds", thresholds, "threshold_seconds"
    )


def _compute_bucket_conversion_by_horizon(
    warehouse: Warehouse, horizons: Sequence[int], by: Sequence[str]
) -> DataFrame:
    totals_df = aggregate_watch_by_horizon(
        load_cohort(warehouse), warehouse["video_views"], horizons, [LABEL, *by]
    )
    return conversion.compute_conversion_by_bucket(
        totals_df, "cumulative_seconds", [*by, "horizon_days"]
    )


def conversion_by_watch_bucket(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute conversion rates by offer, horizon and bucket of cumulative minutes watched."""
    buckets_df = _compute_bucket_conversion_by_horizon(
        Warehouse(spark, data_dir), horizons, [OFFER]
    )
    labelled_df = buckets_df.withColumn("bucket_no", bucket_label(F.col("bucket_no")))
    return labelled_df.withColumnRenamed("bucket_no", "watch_bucket")


def bucket_correlation_by_day(
    spark: SparkSession, data_dir: str, drop_top: bool = False
) -> DataFrame:
    """Compute the correlation between watch-time bucket and conversion rate for each daily horizon."""
    buckets_df = _compute_bucket_conversion_by_horizon(
        Warehouse(spark, data_dir), HORIZONS, []
    )
    correlations_df = conversion.compute_bucket_correlation(
        buckets_df, ["horizon_days"], drop_top
    )
    horizons_df = create_local_df(spark, zip(HORIZONS), "horizon_days int")
    return horizons_df.join(correlations_df, "horizon_days", "left").fillna(
        {"bucket_count": 0}
    )


def daily_watch_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily watch time for converters and non-converters, including non-viewers."""
    users_df = load_daily_watch(Warehouse(spark, data_dir), keep=[LABEL])
    return profiling.compute_daily_profile(
        users_df, [LABEL], dict(zip(TRIAL_DAYS, DAY_COLUMNS))
    )


def edge_day_watch_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute viewers' mean watch time on the first (1 to 3) and last (-3 to -1) days, by offer and outcome."""
    warehouse = Warehouse(spark, data_dir)
    starts_df = label_conversion(warehouse["trial_starts"])
    viewers_df = aggregate_edge_days_by_offer(
        starts_df, warehouse["video_views"], keep=[LABEL]
    )
    columns_by_day = {parse_day_number(column): column for column in EDGE_WATCH_COLUMNS}
    return profiling.compute_daily_profile(viewers_df, [OFFER, LABEL], columns_by_day)


def conversion_by_preferred_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates by each user's top category and subcategory, ranked by course count."""
    warehouse = Warehouse(spark, data_dir)
    preferred_df = count_courses_by_category(
        warehouse["video_views"], warehouse["classes"]
    ).filter("is_preferred")
    users_df = load_cohort(warehouse).join(
        preferred_df.withColumnRenamed("uid", USER), USER
    )
    return conversion.compute_conversion_rate(users_df, ["grain", "group_name"])


def top_referral_sources(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Compute conversion rates for the top `k` referral sources by trial starts, including upgrades."""
    starts_df = filter_eligible_trials(
        Warehouse(spark, data_dir)["trial_starts"], keep_upgraded=True
    )
    return conversion.get_top_sources(label_conversion(starts_df), "referral_source", k)


def surrogate_kpi_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each early indicator as a predictor of conversion, by offer."""
    warehouse = Warehouse(spark, data_dir)
    users_df = with_early_indicators(load_cohort(warehouse), warehouse["video_views"])
    predictions_df = to_long(
        users_df, [OFFER, LABEL], EARLY_INDICATOR_COLUMNS, "kpi", PREDICTION
    )
    return with_metrics(compute_confusion_counts(predictions_df, [OFFER, "kpi"])).drop(
        "f1_score"
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of outcome, cancellation, total watch time and community activity."""
    warehouse = Warehouse(spark, data_dir)
    cohort_df = load_cohort(warehouse)
    total_watch_df = compute_total_watch(
        cohort_df, warehouse["video_views"], keep=[LABEL, "cancelled"]
    )
    users_df = attach_features(
        total_watch_df, load_trial_activity(warehouse, cohort_df)
    )
    return profiling.compute_correlation_matrix(
        users_df, [LABEL, "cancelled", "total_watch", *ACTIVITY_COLUMNS]
    )


def watch_time_histogram(
    spark: SparkSession, data_dir: str, bins: int = 40
) -> DataFrame:
    """Compute a histogram of total trial watch time by outcome."""
    warehouse = Warehouse(spark, data_dir)
    users_df = compute_total_watch(
        load_cohort(warehouse), warehouse["video_views"], keep=[LABEL]
    )
    return conversion.compute_histogram_by_outcome(users_df, "total_watch", bins)


def cancellation_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cancellations by offer and full days since signup, with `paid` and `refunded` counts."""
    has_paid = F.isnotnull("first_payment_time")
    payment_flags = {"paid": has_paid, "refunded": has_paid & F.col("is_refunded")}
    cohort_df = select_cohort(
        Warehouse(spark, data_dir)["trial_starts"].withColumns(payment_flags)
    )
    days_to_cancel = elapsed_days("cancellation_time", "create_time").alias(
        "days_to_cancel"
    )
    counts = [F.count_if(name).alias(name) for name in payment_flags]
    return conversion.compute_conversion_rate(
        cohort_df.filter(F.isnotnull("cancellation_time")),
        [OFFER, days_to_cancel],
        also=counts,
    )
