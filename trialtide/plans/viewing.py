"""Daily watch time aggregations and features for trial users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.domain import (
    DAY_COLUMNS,
    LABEL,
    OFFER,
    OFFERS,
    TRIAL_DAYS,
    TRIAL_LENGTH,
    USER,
    WEEK_OFFER,
)
from trialtide.functions.buckets import bucket_flags
from trialtide.operators import watch
from trialtide.operators.cohort import get_latest_starts, select_cohort
from trialtide.operators.early_signs import (
    EARLY_INDICATOR_COLUMNS,
    with_early_indicators,
)
from trialtide.operators.frames import filter_by, to_long
from trialtide.operators.scaling import apply_scaling, fit_scaling
from trialtide.plans.inputs import load_cohort, load_daily_watch
from trialtide.runtime import new_shared_path, stored
from trialtide.sources.sinks import export_csv, write_table
from trialtide.sources.warehouse import Warehouse

FLAG_HORIZONS = (1, 3, 7, 30)


def daily_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate watch time and lesson length by trial user and full days elapsed since signup."""
    tables = Warehouse(spark, data_dir)
    return watch.aggregate_watch_by_elapsed_day(
        load_cohort(tables, by=TRIAL_LENGTH), tables["video_views"]
    )


def cumulative_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial user's daily and cumulative watch time for all 31 calendar days."""
    tables = Warehouse(spark, data_dir)
    return watch.compute_cumulative_watch(load_cohort(tables), tables["video_views"])


def build_watch_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export `watch_matrix.csv`: seconds per calendar day for each viewer, upgraders included."""
    tables = Warehouse(spark, data_dir)
    cohort = select_cohort(tables["trial_starts"], keep_upgraded=True)
    matrix = watch.watch_matrix(cohort, tables["video_views"], viewers_only=True)
    return export_csv(
        matrix, f"{output_dir or new_shared_path(spark, 'exports')}/watch_matrix"
    )


def aggregate_edge_days_by_offer(
    starts: DataFrame, views: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Aggregate watch time on the first and last days of each user's latest week or month trial, eligible or not."""
    trials = get_latest_starts(filter_by(starts, OFFER, OFFERS))
    last_day = F.when(F.col(OFFER) == WEEK_OFFER, 7).otherwise(watch.LAST_ELAPSED_DAY)
    return watch.aggregate_edge_day_watch(trials, views, last_day, keep=[OFFER, *keep])


def export_edge_day_watch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export `edge_day_watch.csv` to compare watch time on the first and last days of each trial."""
    tables = Warehouse(spark, data_dir)
    edge_watch = watch.with_edge_means(
        aggregate_edge_days_by_offer(tables["trial_starts"], tables["video_views"])
    )
    return export_csv(
        edge_watch, f"{output_dir or new_shared_path(spark, 'exports')}/edge_day_watch"
    )


def surrogate_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trial users on the two early indicators used as proxy metrics for conversion."""
    tables = Warehouse(spark, data_dir)
    users = with_early_indicators(load_cohort(tables), tables["video_views"])
    return users.select(
        USER, LABEL, "lessons_3_days", "seconds_30_days", *EARLY_INDICATOR_COLUMNS
    )


def watch_bucket_flags(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = FLAG_HORIZONS
) -> DataFrame:
    """Encode cumulative watch time at each horizon as mutually exclusive bucket flags for use as model features."""
    tables = Warehouse(spark, data_dir)
    totals = watch.aggregate_watch_by_horizon(
        load_cohort(tables), tables["video_views"], horizons
    )
    return totals.withColumns(bucket_flags("cumulative_seconds"))


def scale_watch_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise and min-max scale each day's watch time across all trial users.

    Writes the statistics to `watch_scaling.parquet` so `apply_scaling` can scale new rows consistently.
    """
    matrix = stored(load_daily_watch(Warehouse(spark, data_dir)))
    watch_days = to_long(
        matrix, [USER], dict(zip(TRIAL_DAYS, DAY_COLUMNS)), "trial_day", "watch_seconds"
    )
    path = f"{output_dir or new_shared_path(spark, 'scaling')}/watch_scaling.parquet"
    statistics = write_table(
        fit_scaling(watch_days, "watch_seconds", ["trial_day"]), path
    )
    return apply_scaling(watch_days, "watch_seconds", statistics, ["trial_day"])
