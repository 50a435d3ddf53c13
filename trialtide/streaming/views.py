"""Incrementally update watch time and milestones for a fixed cohort as view shards arrive.

Each micro-batch is aggregated map-side before any shuffle or write. Per-user streaming state would
cause skew by sending all views from a shared login to one task. The tables are partitioned by signup
week, and only a user's first month counts, so a batch of recent views touches only a few partitions
regardless of table age. The cohort is read in every batch, so pass a materialized table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialtide.domain import USER
from trialtide.operators.early_signs import (
    aggregate_early_views,
    compute_milestone_days,
    sum_progress,
)
from trialtide.operators.watch import aggregate_watch_by_calendar_day
from trialtide.streaming.batch_table import KeyedTable
from trialtide.streaming.file_streams import run_available_now, read_table_stream

WEEK = "signup_week"
_MILESTONE_COLUMNS = ("three_videos_day", "sixty_minutes_day")


def _with_signup_week(cohort: DataFrame) -> DataFrame:
    return cohort.withColumn(WEEK, F.trunc(F.col("create_time").cast("date"), "week"))


def _aggregate_watch_days(days: DataFrame) -> DataFrame:
    return days.groupBy(USER, WEEK, "trial_day").agg(
        *(F.sum(name).alias(name) for name in ("view_count", "watch_seconds"))
    )


def watch_days_table(spark: SparkSession, target_dir: str) -> KeyedTable:
    """Return the watch time table, with one row per user and trial calendar day that has views."""
    schema = f"{USER} bigint, {WEEK} date, trial_day int, view_count bigint, watch_seconds double"
    return KeyedTable(
        spark, f"{target_dir}/table", schema, F.col(WEEK), _aggregate_watch_days
    )


def update_watch_days(
    cohort: DataFrame,
    views_dir: str,
    target_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge new view shards into the stored watch time per user and day."""
    spark = cohort.sparkSession
    table = watch_days_table(spark, target_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(
            aggregate_watch_by_calendar_day(
                _with_signup_week(cohort), batch_df, [WEEK]
            ),
            batch_id,
        )

    views_stream = read_table_stream(spark, views_dir, "video_views", files_per_batch)
    run_available_now(views_stream.writeStream.foreachBatch(process_batch), target_dir)
    return table.read().drop(WEEK)


def _progress_table(spark: SparkSession, target_dir: str) -> KeyedTable:
    schema = f"{USER} bigint, {WEEK} date, trial_day int, lesson_id bigint, seconds_watched double"
    return KeyedTable(
        spark,
        f"{target_dir}/progress",
        schema,
        F.col(WEEK),
        partial(sum_progress, keep=[WEEK]),
    )


def _milestone_table(spark: SparkSession, target_dir: str) -> KeyedTable:
    schema = f"{USER} bigint, {WEEK} date, three_videos_day int, sixty_minutes_day int"
    return KeyedTable(spark, f"{target_dir}/table", schema, F.col(WEEK))


def read_milestones(spark: SparkSession, target_dir: str) -> DataFrame:
    """Return the trial days of the three-video and sixty-minute milestones for users who reached either."""
    return (
        _milestone_table(spark, target_dir)
        .read()
        .drop(WEEK)
        .dropna("all", subset=_MILESTONE_COLUMNS)
    )


def update_milestones(
    cohort: DataFrame,
    views_dir: str,
    target_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge new views into user progress and recompute milestones for the affected signup weeks.

    A late-arriving view is attributed to its event date, so it can move a milestone earlier.
    """
    spark = cohort.sparkSession
    progress = _progress_table(spark, target_dir)
    milestones = _milestone_table(spark, target_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress.write(
            aggregate_early_views(_with_signup_week(cohort), batch_df, [WEEK]), batch_id
        )
        milestones.write(
            compute_milestone_days(progress.rewritten_by(batch_id), [WEEK]), batch_id
        )

    views_stream = read_table_stream(spark, views_dir, "video_views", files_per_batch)
    run_available_now(views_stream.writeStream.foreachBatch(process_batch), target_dir)
    return read_milestones(spark, target_dir)
