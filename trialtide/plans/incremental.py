"""Incremental jobs that process video view streams for the warehouse's trial cohort."""

from pyspark.sql import DataFrame, SparkSession

from trialtide.domain import USER
from trialtide.plans.inputs import load_cohort
from trialtide.runtime import stored
from trialtide.sources.warehouse import Warehouse
from trialtide.streaming.views import update_milestones, update_watch_days


def get_trial_periods(tables: Warehouse) -> DataFrame:
    """Return each cohort user's trial start and end times, materialised for reuse across micro-batches."""
    return stored(load_cohort(tables).select(USER, "create_time", "original_trial_end"))


def refresh_watch_days(
    spark: SparkSession,
    data_dir: str,
    views_dir: str,
    target_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge new view files in `views_dir` into the cohort's watch time per trial day."""
    return update_watch_days(
        get_trial_periods(Warehouse(spark, data_dir)),
        views_dir,
        target_dir,
        files_per_batch,
    )


def refresh_milestones(
    spark: SparkSession,
    data_dir: str,
    views_dir: str,
    target_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the cohort's milestone days from new view files in `views_dir`."""
    return update_milestones(
        get_trial_periods(Warehouse(spark, data_dir)),
        views_dir,
        target_dir,
        files_per_batch,
    )
